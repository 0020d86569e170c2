"""DOM node features for the extraction model, and ground-truth node states for labelled pages."""

import re
from collections import Counter
from enum import IntEnum

import numpy as np

from dwellmap.llm.dom import ROOT, TEXT, UNMARKED, Forest, Hint


class State(IntEnum):
    """Node label: boilerplate, an ancestor of the main content element, or main content."""

    FURNITURE = 0
    WRAPPER = 1
    MAIN = 2


class Kind(IntEnum):
    """Categories of HTML elements with similar roles."""

    BOX = 0
    TEXT = 1
    ROOT = 2
    HEADLINE = 3
    HEADING = 4
    PARAGRAPH = 5
    LIST = 6
    ITEM = 7
    TABLE = 8
    ARTICLE = 9
    MAIN = 10
    HEADER = 11
    FORM = 12
    FURNITURE = 13


# HTML tags for each kind. Unlisted tags default to Kind.BOX.
_TAGS = {
    Kind.TEXT: TEXT,
    Kind.ROOT: ROOT,
    Kind.HEADLINE: "h1",
    Kind.HEADING: "h2 h3 h4 h5 h6",
    Kind.PARAGRAPH: "p pre blockquote figure figcaption",
    Kind.LIST: "ul ol dl",
    Kind.ITEM: "li dt dd",
    Kind.TABLE: "table caption thead tbody tfoot tr td th",
    Kind.ARTICLE: "article",
    Kind.MAIN: "main",
    Kind.HEADER: "header",
    Kind.FORM: "form",
    Kind.FURNITURE: "nav aside footer menu dialog button label",
}
_KINDS = {tag: int(kind) for kind, tags in _TAGS.items() for tag in tags.split()}

# Keywords that identify short boilerplate notices.
_NOTICE = re.compile(
    "©|cookie|subscribe|newsletter|advertis|sponsored|sign up|log in|privacy"
)
_NOTICE_CHARS = 300

_RELATIONS = 6


def _node_kinds(forest: Forest) -> np.ndarray:
    return np.array([_KINDS.get(tag, 0) for tag in forest.tags])


def _boilerplate_depth(forest: Forest, kinds: np.ndarray) -> np.ndarray:
    """Count each node's ancestors, including itself, whose markup indicates boilerplate."""
    in_article = forest.sum_above(np.isin(kinds, (Kind.ARTICLE, Kind.MAIN))) > 0
    is_article_header = in_article & (forest.sum_below(kinds == Kind.HEADLINE) > 0)
    is_boilerplate = (kinds >= Kind.HEADER) | (forest.hints >= Hint.FURNITURE)
    return forest.sum_above(is_boilerplate & ~is_article_header)


def _relative_position(forest: Forest, is_anchor: np.ndarray) -> np.ndarray:
    """Encode each node's position relative to its page's anchor node.

    Codes 0 to 5 mean: the anchor itself, ancestor, descendant, after, before, and no anchor.
    """
    is_ancestor = forest.sum_below(is_anchor) > 0
    is_descendant = forest.sum_above(is_anchor) > 0
    running_count = np.cumsum(is_anchor)
    is_after = running_count > (running_count - is_anchor)[forest.roots][forest.pages]
    has_anchor = is_ancestor[forest.roots][forest.pages]
    return np.select(
        [is_anchor, is_ancestor, is_descendant, is_after, has_anchor], range(5), 5
    )


def node_features(forest: Forest) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each node's kind, its feature indices, and the total number of features.

    Position features are relative to two anchors on each page: the *core*, which directly contains
    the most body text, and the headline's container element.
    """
    kinds = _node_kinds(forest)
    is_text = forest.chars > 0
    parents = np.maximum(forest.parents, forest.roots[forest.pages])
    chars, link_chars, blocks = map(
        forest.sum_below, (forest.chars, forest.link_chars, is_text)
    )
    has_main_markup = np.isin(kinds, (Kind.ARTICLE, Kind.MAIN)) | (
        forest.hints == Hint.MAIN
    )
    in_main = forest.sum_above(has_main_markup) > 0
    boilerplate_depth = _boilerplate_depth(forest, kinds)
    weights = 1e-5 ** np.minimum(boilerplate_depth, 9) * np.where(in_main, 3, 1)

    # Assign each text block to the nearest element that has other blocks or changes the weight.
    containers = np.arange(len(forest))
    for level in forest.levels:
        single_block_nodes = level[
            (blocks[level] == 1) & (weights[level] == weights[parents[level]])
        ]
        containers[single_block_nodes] = containers[parents[single_block_nodes]]
    text_scores = (forest.chars - forest.link_chars) * weights
    is_headline = forest.best(
        (kinds == Kind.HEADLINE) * weights * np.where(link_chars < chars, 1, 0.1)
    )
    is_headline_container = (
        np.bincount(containers[is_headline], minlength=len(forest)) > 0
    )
    is_core = forest.best(
        np.bincount(containers, text_scores, len(forest))
        * np.where(is_headline_container, 3, 1)
    )
    to_core = _relative_position(forest, is_core)
    to_headline = _relative_position(forest, is_headline_container)

    sibling_keys = list(zip(forest.parents.tolist(), forest.tags, forest.classes))
    sibling_counts = Counter(sibling_keys)
    similar_siblings = np.minimum([sibling_counts[key] for key in sibling_keys], 3) - 1
    is_notice = [
        0 < len(t) < _NOTICE_CHARS and bool(_NOTICE.search(t.lower()))
        for t in forest.texts
    ]
    page_non_link_chars = np.maximum(chars - link_chars, 1)[forest.roots][forest.pages]

    kind = (kinds, len(Kind))
    core_position = (to_core, _RELATIONS)
    headline_position = (to_headline, _RELATIONS)
    hint = (forest.hints, len(Hint))
    text_length = (np.digitize(chars, [12, 30, 80, 200, 600]), 6)
    link_density = (
        np.digitize(link_chars / np.maximum(chars, 1), [0.01, 0.25, 0.5, 0.8]),
        5,
    )
    text_fraction = (
        np.digitize(
            (chars - link_chars) / page_non_link_chars, [0.02, 0.1, 0.3, 0.6, 0.999]
        ),
        6,
    )
    block_count = (np.digitize(blocks, [2, 3, 6]), 4)
    has_headline = (forest.sum_below(is_headline) > 0, 2)
    has_class = (np.array([bool(classes) for classes in forest.classes]), 2)
    notice = (2 * forest.sum_below(forest.chars * is_notice) > chars, 2)
    core_boilerplate_depth = np.bincount(forest.pages, boilerplate_depth * is_core)[
        forest.pages
    ]
    markup_role = (
        np.select(
            [
                boilerplate_depth > core_boilerplate_depth,
                boilerplate_depth > 0,
                in_main,
            ],
            [0, 1, 2],
            3,
        ),
        4,
    )
    feature_crosses = [
        (kind,),
        (markup_role,),
        (markup_role, core_position),
        (markup_role, headline_position),
        (hint,),
        (link_density,),
        (notice, block_count),
        (kind, hint, has_headline),
        (kind, text_length),
        (kind, text_fraction),
        (kind, link_density, block_count),
        (kind, core_position, has_headline),
        (kind, (kinds[parents], len(Kind))),
        (kind, (similar_siblings, 3), has_class),
        (core_position, headline_position, has_headline),
        (core_position, hint),
        (core_position, text_fraction),
    ]
    feature_indices, num_features = [], 0
    for feature_cross in feature_crosses:
        values, cardinalities = zip(*feature_cross)
        feature_indices.append(
            num_features + np.ravel_multi_index(values, cardinalities)
        )
        num_features += int(np.prod(cardinalities))
    return kinds, np.array(feature_indices), num_features


def true_states(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's ground-truth state and a mask of the labelled pages.

    Labels come from ``data-main-text="1"`` or ``"0"`` attributes, with the innermost taking
    precedence. Pages without them fall back to semantic markup if they have an ``article`` element:
    the main text is that of the largest article, excluding parts marked up as boilerplate.
    """
    kinds = _node_kinds(forest)
    labels = forest.marks.copy()
    for level in forest.levels:
        unlabelled = level[labels[level] == UNMARKED]
        labels[unlabelled] = labels[forest.parents[unlabelled]]
    has_labels = forest.sum_below(labels != UNMARKED)[forest.roots] > 0
    is_content = _boilerplate_depth(forest, kinds) == 0
    is_largest_article = forest.best(
        (kinds == Kind.ARTICLE) * forest.sum_below(forest.chars * is_content)
    )
    is_article_content = is_content & (forest.sum_above(is_largest_article) > 0)
    is_main = np.where(has_labels[forest.pages], labels == 1, is_article_content) & (
        forest.chars > 0
    )

    main_counts = forest.sum_below(is_main)
    contains_all_main = (main_counts == main_counts[forest.roots][forest.pages]) & (
        kinds != Kind.TEXT
    )
    is_wrapper = forest.sum_below(contains_all_main) > 1
    states = np.select(
        [main_counts == 0, is_wrapper], [State.FURNITURE, State.WRAPPER], State.MAIN
    )
    return states, has_labels | (forest.sum_below(is_largest_article)[forest.roots] > 0)
