"""The main text of web pages, by a graphical model over each page's tree.

Neighbouring nodes decide together: a two-word paragraph stays because it lies in the article, and
a long reader comment goes because its region does. Pages are handled where they lie, unshuffled.
"""

from dataclasses import dataclass
from itertools import compress
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    col,
    length,
    octet_length,
)

from dwellmap.functions.base import ColumnOrName
from dwellmap.functions.draws import uniform_draw
from dwellmap.llm.arrays import list_array
from dwellmap.llm.batches import apply_arrow_udf, struct_array, whole_text
from dwellmap.llm.dom import Forest
from dwellmap.llm.page_features import Kind, State, node_features, true_states
from dwellmap.llm.page_layouts import example_pages
from dwellmap.llm.tree_model import TreeModel, Trees

_BLOCKS_TYPE = pa.list_(pa.struct({"text": pa.string(), "probability": pa.float64()}))
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ExtractionSettings:
    """How the model is trained.

    It learns from about ``sample_pages`` distinct labelled pages of at most ``sample_page_bytes``
    each, chosen by hash, and from ``example_pages`` built-in layouts.
    """

    sample_pages: int = 150
    sample_page_bytes: int = 200_000
    example_pages: int = 500
    penalty: float = 0.5
    steps: int = 60
    seed: int = 1


def _build_trees(forest: Forest) -> tuple[Trees, int]:
    kinds, features, feature_count = node_features(forest)
    return (
        Trees(forest.parents, forest.roots, forest.levels, kinds, features),
        feature_count,
    )


@dataclass(frozen=True)
class Extractor:
    """A trained model, as column functions."""

    model: TreeModel

    @classmethod
    def fit(
        cls, pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
    ) -> Self:
        """Learn from the pages that are labelled, as ``page_features.true_states`` explains."""
        html = col("html")
        may_be_labelled = html.contains("<article") | html.contains("data-main-text")
        usable = pages.where(
            (octet_length(html) <= settings.sample_page_bytes) & may_be_labelled
        )
        (count,) = usable.select(approx_count_distinct(html)).first()
        drawn = usable.where(
            uniform_draw(settings.seed, html) * count < settings.sample_pages
        )
        sample = sorted(
            row[0] for row in drawn.select(whole_text(html)).distinct().collect()
        )
        return cls.learn([*sample, *example_pages(settings.example_pages)], settings)

    @classmethod
    def learn(
        cls, pages: list[str], settings: ExtractionSettings = ExtractionSettings()
    ) -> Self:
        """Learn from the labelled ones among some pages, of which there must be at least one."""
        labelled = list(compress(pages, true_states(Forest(pages))[1])) if pages else []
        if not labelled:
            raise ValueError("There is no labelled page to learn from")
        forest = Forest(labelled)
        trees, feature_count = _build_trees(forest)
        blank = TreeModel(
            np.zeros((feature_count, len(State))),
            np.zeros((len(Kind), len(State), len(State))),
        )
        return cls(
            blank.fitted(
                trees, true_states(forest)[0], settings.penalty, settings.steps
            )
        )

    def blocks(self, html: ColumnOrName) -> Column:
        """Every displayed block of a page in order, with the probability that it is main text."""
        return apply_arrow_udf(
            self.score_blocks, _BLOCKS_TYPE, whole_text(html), limit=_SLICE_BYTES
        )

    def main_text(self, html: ColumnOrName, min_probability: float = 0.5) -> Column:
        """The blocks that are likely enough to be main text, joined by single spaces."""
        kept = F.filter(
            self.blocks(html), lambda block: block["probability"] >= min_probability
        )
        return array_join(kept["text"], " ")

    def score_blocks(self, pages: pa.Array) -> pa.ListArray:
        """``blocks`` for a batch of pages."""
        forest = Forest(pages.to_pylist())
        leaves = np.flatnonzero(forest.chars)
        marginals = self.model.infer(_build_trees(forest)[0]).nodes[leaves, State.MAIN]
        blocks = struct_array(
            text=pc.take(pa.array(forest.texts), leaves), probability=marginals
        )
        return list_array(np.searchsorted(leaves, [*forest.roots, len(forest)]), blocks)


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """One row per page: page_id, url, text and n_chars, its code points.

    Character references are decoded, and white space inside a block becomes one space. The text is
    empty for null html and for a page that has nothing but furniture.
    """
    texts = pages.select("page_id", "url", extractor.main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))
