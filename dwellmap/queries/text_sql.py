"""DuckDB SQL for the queries that tokenize articles and build per-device documents."""

from dwellmap.queries.catalog_sql import ELIGIBLE_ARTICLES
from dwellmap.queries.common_sql import LATEST_ARTICLES, engaged
from dwellmap.queries.engagement_sql import ENGAGED_VIEWS
from dwellmap.queries.views_sql import TRAINING_VIEWS


def tokenize_sql(column: str) -> str:
    """Build a SQL expression that splits text into lowercase words without punctuation."""
    normalized = (
        f"lower(regexp_replace(coalesce({column}, ''), '[[:punct:]]', '', 'g'))"
    )
    return rf"regexp_extract_all({normalized}, '[^\t-\r\x1C-\x1F\x{{85}}\pZ]+')"


def cleaned_articles_sql(stop_list_name: str) -> str:
    """Build SQL that tokenizes each catalog row and removes the words in the named stop list."""
    return f"""
    SELECT hash_id,
           [w FOR w IN {tokenize_sql("title")} IF NOT list_contains(stops, w)] AS title_words,
           [w FOR w IN {tokenize_sql("content")} IF NOT list_contains(stops, w)] AS content_words
    FROM (
        SELECT *, ARRAY(SELECT word FROM stop_words WHERE list_name = '{stop_list_name}') AS stops
        FROM articles
    )
    """


ARTICLE_WORDS = cleaned_articles_sql("wide")

# Porter stemming rules as a table: step, suffix, replacement, and condition on the remaining stem.
# The condition is a regex over the stem's consonant (c) and vowel (v) pattern.
STEM_RULES = """
SELECT step, split_part(rule, '>', 1) AS suffix, split_part(rule, '>', 2) AS ending, needs
FROM (SELECT step, unnest(string_split(rules, ' ')) AS rule, needs FROM (VALUES
    (1, 'sses>ss ies>i ss>ss s>', ''),
    (2, 'eed>ee', 'vc'),
    (2, 'ed> ing>', 'v'),
    (4, 'y>i', 'v'),
    (5, 'ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent', 'vc'),
    (5, 'eli>e ousli>ous ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful', 'vc'),
    (5, 'ousness>ous aliti>al iviti>ive biliti>ble', 'vc'),
    (6, 'icate>ic ative> alize>al iciti>ic ical>ic ful> ness>', 'vc'),
    (7, 'al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ou> ism>', 'vc+v+c'),
    (7, 'ate> iti> ous> ive> ize>', 'vc+v+c'),
    (8, 'e>', 'vc'),
    (9, 'll>l', 'vc+v')
) AS steps(step, rules, needs))
"""


def _consonant_vowel_pattern(stem: str) -> str:
    return f"""list_reduce(string_split({stem}, ''), lambda shape, letter: shape || CASE
        WHEN letter IN ('a', 'e', 'i', 'o', 'u') OR (letter = 'y' AND shape LIKE '%c') THEN 'v'
        ELSE 'c' END, '')"""


def _is_one_short_syllable(stem: str) -> str:
    return f"(regexp_full_match({_consonant_vowel_pattern(stem)}, 'c+vc') AND {stem}[-1] NOT IN ('w', 'x', 'y'))"


# Each recursion applies one step. Step 3 fixes the stem's ending if step 2 removed "ed" or "ing".
STEM_DICTIONARY = f"""
WITH RECURSIVE words AS (
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest({tokenize_sql("title")} || {tokenize_sql("content")}) AS word FROM articles)
    GROUP BY word
), steps AS (
    SELECT step, list(rules ORDER BY length(suffix) DESC) AS choices
    FROM ({STEM_RULES}) AS rules
    GROUP BY step
), stems(word, step, stem, was_cut) AS (
    SELECT word, 1, word, false FROM words
    UNION ALL
    SELECT word, step + 1, CASE
        WHEN length(word) < 3 OR (step = 3 AND NOT was_cut) THEN stem
        WHEN step = 3 THEN CASE
            WHEN right(stem, 2) IN ('at', 'bl', 'iz') THEN stem || 'e'
            WHEN stem[-1] = stem[-2] AND {_consonant_vowel_pattern("stem")} LIKE '%c'
                THEN if(stem[-1] IN ('l', 's', 'z'), stem, left(stem, -1))
            ELSE if({_is_one_short_syllable("stem")}, stem || 'e', stem) END
        WHEN rule.suffix = 'ion' AND base[-1] NOT IN ('s', 't') THEN stem
        WHEN rule.suffix = 'e' AND {_is_one_short_syllable("base")} THEN stem
        ELSE if(applies, base || rule.ending, stem) END,
        applies AND rule.ending = ''
    FROM (
        SELECT *, [r FOR r IN choices IF ends_with(stem, r.suffix)][1] AS rule,
               left(stem, -length(rule['suffix'])) AS base
        FROM stems LEFT JOIN steps USING (step)
        WHERE step < 10
    ), LATERAL (SELECT coalesce(regexp_matches({_consonant_vowel_pattern("base")}, rule.needs), false) AS applies)
), lemmas AS (
    SELECT word_form AS stem, first(lemma ORDER BY length(lemma), lemma) AS lemma
    FROM lemma_forms
    GROUP BY word_form
)
SELECT word, occurrences, stem, coalesce(lemma, stem) AS lemma
FROM words JOIN stems USING (word) LEFT JOIN lemmas USING (stem)
WHERE step = 10
"""

VERSION_TOKENS = f"""
WITH lists AS ({cleaned_articles_sql("basic")}), placed AS (
    SELECT hash_id, unnest(title_words || content_words) AS word,
           generate_subscripts(title_words || content_words, 1) AS place
    FROM lists
), tokens AS (
    SELECT hash_id, list(lemma ORDER BY place) AS tokens
    FROM placed JOIN ({STEM_DICTIONARY}) USING (word)
    GROUP BY hash_id
)
SELECT hash_id, coalesce(tokens, []) AS tokens, len(title_words)::INT AS title_token_count
FROM lists LEFT JOIN tokens USING (hash_id)
"""

ARTICLE_TOKENS = f"""
SELECT item_id, hash_id, tokens, title_token_count
FROM ({LATEST_ARTICLES}) JOIN ({VERSION_TOKENS}) USING (hash_id)
"""

TRAINING_DOCUMENTS = f"""
SELECT cohort, device_id, term, count(term) AS term_count
FROM ({engaged(TRAINING_VIEWS)})
JOIN (SELECT DISTINCT * FROM cohort_devices WHERE device_id != '') USING (device_id)
JOIN ({ELIGIBLE_ARTICLES}) USING (item_id)
LEFT JOIN (SELECT hash_id, unnest(tokens) AS term FROM ({VERSION_TOKENS})) USING (hash_id)
GROUP BY cohort, device_id, term
QUALIFY term IS NOT NULL OR count(*) OVER (PARTITION BY cohort, device_id) = 1
"""

ENGAGED_WORDS = f"""
SELECT device_id, dwell, unnest(title_words || content_words) AS term
FROM ({ENGAGED_VIEWS})
JOIN ({LATEST_ARTICLES}) USING (item_id)
JOIN ({ARTICLE_WORDS}) USING (hash_id)
"""

DEVICE_DOCUMENTS = f"""
SELECT device_id, term, count(*) AS term_count FROM ({ENGAGED_WORDS}) GROUP BY ALL
"""

DWELL_WEIGHTED_DOCUMENTS = f"""
SELECT device_id, term, sum(floor(greatest(least(dwell, 100), 0) / 8) + 1)::BIGINT AS weighted_count
FROM ({ENGAGED_WORDS})
GROUP BY ALL
"""

FIT_VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY sum(term_count) DESC, term) - 1)::INT AS term_index,
       sum(term_count)::BIGINT AS total_count, count(*) AS device_count
FROM ({DEVICE_DOCUMENTS})
GROUP BY term
QUALIFY term_index < 262144
"""

DEVICE_COUNT_VECTORS = f"""
WITH vocabulary AS ({FIT_VOCABULARY}), vectors AS (
    SELECT device_id, list(term_index ORDER BY term_index) AS term_indexes,
           list(term_count ORDER BY term_index) AS term_counts
    FROM ({DEVICE_DOCUMENTS}) JOIN vocabulary USING (term)
    GROUP BY device_id
)
SELECT device_id, (SELECT count(*)::INT FROM vocabulary) AS vector_size,
       coalesce(term_indexes, []) AS term_indexes, coalesce(term_counts, []) AS term_counts
FROM (SELECT DISTINCT device_id FROM ({ENGAGED_VIEWS})) LEFT JOIN vectors USING (device_id)
"""

SEGMENT_TOP_TERMS = f"""
WITH usage AS (
    SELECT cluster_no, term, sum(term_count)::BIGINT AS term_count, count(*) AS device_count
    FROM ({DEVICE_DOCUMENTS}) JOIN device_clusters USING (device_id)
    GROUP BY ALL
)
SELECT cluster_no,
       row_number() OVER (PARTITION BY cluster_no ORDER BY term_count DESC, term)::INT AS term_rank,
       term, term_count, device_count,
       (term_count / sum(term_count) OVER (PARTITION BY cluster_no))
           / (sum(term_count) OVER (PARTITION BY term) / sum(term_count) OVER ()) AS lift
FROM usage
QUALIFY term_rank <= 20
"""
