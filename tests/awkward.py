"""Synthetic test tables dominated by boundary values and malformed data."""

import json
import random
from datetime import date, timedelta
from itertools import product
from pathlib import Path

from tests.samples import INF, NAN, RUN_TIME, article, entry, make_log_row, write_tables

ONE_MICROSECOND = timedelta(microseconds=1)

# The second ID hashes to the minimum signed 32-bit integer.
DEVICES = [
    *(
        "",
        "polygenelubricants",
        "abc",
        "abc ",
        " abc",
        "ABC",
        "é😀",
        'say "hi", ok',
        "two\nlines",
    ),
    *(
        "back\\slash",
        "#remark",
        "null",
        "00000000-0000-0000-0000-000000000000",
        "x" * 400,
    ),
    *(f"device{i}" for i in range(30)),
]

# U+FF5E sorts before an emoji by code point, but after it in UTF-16.
HASH_IDS = [
    *(
        "",
        "a",
        "-1",
        "abc",
        "abc-1",
        "abc-2",
        "abc-12",
        "abc-hi-1",
        "a-b-1",
        "uni-～",
        "uni-😀",
    ),
    *("😀-1", "～-1", "blank-1"),
    *(f"item{i}-1" for i in range(30)),
]
ITEMS = sorted({hash_id.split("-")[0] for hash_id in HASH_IDS} | {"abc-", "stale"})

EDGE_DWELLS = [None, NAN, INF, -INF, -40, -1, -0.0, 0, 1, 8, 30, 58, 60, 100, 900]
LOGGED_DWELLS = [
    *(None, True, "", "n/a", "NaN", "7.5", "1e1"),
    *(-7, -1, -0.875, 0, 31, 100.875, 101, [1]),
]
EVENT_TIMESTAMPS = [
    *(
        None,
        0,
        -1,
        14_999_999_999,
        15_000_000_000,
        1_562_900_000,
        1_562_900_000_000_000,
    ),
    *(1_562_673_600_000, 1_562_673_600_001, 1_562_932_799_999, 1_562_932_800_000),
    *(1_562_932_800_001, -62_135_596_800, -62_135_596_801, -12_219_724_800),
    *(253_402_300_799_999, 253_402_300_800_000, -(2**63), 2**63 - 1),
]
DAYS = [date(2018, 6, day) for day in (25, 26, 27)] + [
    date(2019, 6, 27) + timedelta(days=offset)
    for offset in (0, 1, 4, 5, 8, 8, 11, *range(12, 17))
]
WORDS = (
    "The of don't It's WELL-known $5 “ok” naïve ÉCOLE caresses ponies agreed hopping filing skies"
    " relational generalizations controlling mice geese yyyed byyed toying समाचार 🎉 ... a1 is"
).split()
WORD_SEPARATORS = [
    " ",
    " ",
    "  ",
    "\t",
    "\r\n",
    "\u00a0",
    "\u2009",
    "\u3000",
    "\u0085",
    "\u200b",
]
SUMS = [NAN, INF, -1.0, 0.0, 6.0, 20.5, 44.0]
SCORE_KEYS = ["0", "1", "9", "10", "-1", "01", "x", "", "1\n", "٣", "2147483647"]
MALFORMED_LINES = [
    *("", "  ", "not json", "7", "null", "[]", "{}", '{"batch":null}', '{"batch":[]}'),
    *(
        '{"batch":"retry"}',
        '{"batch":[null]}',
        '{"Batch":[{}]}',
        '{"batch":[{}]} trailing',
    ),
]


def _generate_events(rng: random.Random, count: int) -> list[dict]:
    def random_dwell() -> float | None:
        return rng.choice(EDGE_DWELLS) if rng.random() < 0.15 else rng.randrange(40) / 8

    rows = [
        {
            "device_id": rng.choice([None, *DEVICES]),
            "hash_id": rng.choice([None, "unknown-1", *HASH_IDS]),
            "overall_time_spent": random_dwell(),
            "short_time": random_dwell(),
            "app_name": rng.choice([None, "mini", "crux", "Mini", *["main"] * 8]),
            "tenant": rng.choice([None, "hi", "HINDI", "HI", "", *["en"] * 8]),
            "platform": rng.choice([None, "ANDROID", "ANDROID", "android", "IOS"]),
            "category": rng.choice([None, "", "my_feed", "trending", "sports"]),
            "event_timestamp": rng.choice(EVENT_TIMESTAMPS),
            "folder_day": rng.choice(DAYS),
        }
        for _ in range(count)
    ]
    return rows + rows[: count // 20]


def _generate_log_rows(rng: random.Random) -> list[dict]:
    def random_entry():
        if rng.random() < 0.05:
            return rng.choice([None, 5, "text", [], {}, {"event": "timespent-front"}])
        name = rng.choice(
            [None, 3, "App-Resume", "timespent-front ", *["TimeSpent-FRONT"] * 12]
        )
        dwell = (
            rng.choice(LOGGED_DWELLS) if rng.random() < 0.3 else rng.randrange(40) / 8
        )
        ids = rng.choice([None, 12, *DEVICES]), rng.choice([None, 345, *HASH_IDS])
        return entry(*ids, dwell, name)

    rows = []
    for line_no in range(1, 600):
        line = json.dumps(
            {"batch": [random_entry() for _ in range(4)]}, ensure_ascii=line_no % 2
        )
        line = rng.choice([line[:-1], rng.choice(MALFORMED_LINES), *[line] * 12])
        minutes = rng.choice(
            [-5, 0, 20, 30, 30.001, 60, 60.001, 120, 180, 199.999, 200, 420]
        )
        rows.append(
            make_log_row(line, rng.randrange(-5, 14), minutes) | {"line_no": line_no}
        )
    return rows


def _generate_articles(rng: random.Random) -> list[dict]:
    def random_text() -> str | None:
        words = "".join(
            rng.choice(WORDS) + rng.choice(WORD_SEPARATORS) for _ in range(8)
        )
        return rng.choice([None, "", " ", *[words] * 9])

    start = RUN_TIME - timedelta(days=3)
    edge_cases = [
        *(
            {"created_at": ts}
            for ts in (
                None,
                start,
                start + ONE_MICROSECOND,
                RUN_TIME - ONE_MICROSECOND,
                RUN_TIME,
            )
        ),
        {"created_at": RUN_TIME - timedelta(days=5)},
        *({"news_language": language} for language in (None, "English")),
        *(
            {"publish_groups": groups}
            for groups in (None, [], [None], [{"country_code": None}])
        ),
        {"publish_groups": [{"country_code": "US"}, {"country_code": "IN"}]},
        {"categories": ["b", None, "a"], "internal_categories": []},
    ]
    overrides = dict(zip(reversed(HASH_IDS), edge_cases)) | {
        "abc-hi-1": {"news_language": "hindi"}
    }
    overrides["blank-1"] = {"title": "The...", "content": None}
    return [
        article(hash_id, random_text(), random_text()) | overrides.get(hash_id, {})
        for hash_id in HASH_IDS
    ]


def _generate_vectors(rng: random.Random, keys: list[str]) -> list[tuple]:
    edge_cases = [
        None,
        [],
        [1.0],
        [0.0] * 10,
        [NAN] * 10,
        [None] * 20,
        [INF] + [0.0] * 19,
    ]
    edge_cases += [
        [200.0] + [0.0] * 19,
        [199.0] + [0.0] * 19,
        [1e150] * 20,
        [-0.0, 0.0] + [-1.0] * 8,
    ]
    valid = [
        [rng.randrange(5) / 4 for _ in range(rng.choice([10, 10, 20]))] for _ in keys
    ]
    return list(zip(rng.sample(keys, len(keys) - 3), edge_cases + valid))


def _generate_score_map(rng: random.Random) -> list[tuple]:
    keys = rng.sample(SCORE_KEYS, rng.choice([0, 8, 11]))
    return [(key, rng.choice([None, *SUMS])) for key in keys]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write a small version of every app table, covering each kind of row it may contain."""
    rng = random.Random(seed)
    timestamp = RUN_TIME - timedelta(days=4)
    empty_article_event = _generate_events(rng, 1)[0] | {
        "device_id": "wordless",
        "hash_id": "blank-1",
        "overall_time_spent": 5000.0,
        "app_name": "main",
        "tenant": "en",
        "folder_day": date(2019, 7, 10),
    }
    cohorts = ["a", "b", "c/d e"]
    memberships = [
        (rng.choice([None, *DEVICES]), rng.choice(cohorts)) for _ in range(70)
    ]
    return write_tables(
        folder,
        dwell_events=[*_generate_events(rng, 4000), empty_article_event],
        legacy_events=_generate_events(rng, 200),
        raw_log=_generate_log_rows(rng),
        articles=_generate_articles(rng),
        cohort_devices=[
            *memberships,
            ("wordless", "a"),
            ("wordless", "b"),
            ("lapsed", "b"),
        ],
        device_vectors=_generate_vectors(rng, DEVICES),
        article_vectors=_generate_vectors(rng, ITEMS),
        device_clusters=[
            (device, rng.choice([-1, 0, 1, 1, 9, 10, 13, 2**31 - 1]), timestamp)
            for device in DEVICES[:1] + DEVICES[4:]
        ],
        article_stats=[
            (item, cluster_no, rng.choice(SUMS), rng.choice([-2, 0, 1, 2, 7]))
            for item in ITEMS[:-4]
            for cluster_no in rng.sample(range(-1, 15), rng.choice([1, 5, 12]))
        ],
        article_scores=[
            (item, _generate_score_map(rng), timestamp) for item in ITEMS[2:]
        ],
        article_mixtures=[
            (i, *row)
            for i, row in enumerate(_generate_vectors(rng, [*ITEMS, *"0123"] * 3))
        ],
        stop_words=[
            *product(("the", "of", "of", "don't"), ("basic", "wide")),
            ("is", "wide"),
        ],
        lemma_forms=[
            *(("mice", "mouse"), ("mice", "mouse"), ("gees", "goose"), ("gees", "gus")),
            *(("gees", "gos"), ("gos", "chained"), ("poni", "éé"), ("poni", "abc")),
        ],
    )
