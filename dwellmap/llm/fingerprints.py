"""FracMinHash sketches: keep every shingle hash in a fixed lower fraction of the hash range.

All texts are sampled with the same threshold (Irber et al., "Lightweight compositional analysis of
metagenomes with FracMinHash", 2022). A sketch therefore grows with its text, and the sketch of a
union is the union of the sketches. Unlike fixed-size sketches, this supports containment queries
between texts of very different sizes, such as a paragraph and a book.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    concat_ws,
    explode,
    monotonically_increasing_id,
    size,
    transform,
    try_divide,
    zeroifnull,
)

from dwellmap.functions.base import ColumnOrName, to_column
from dwellmap.llm.arrays import list_array
from dwellmap.llm.batches import apply_arrow_udf, struct_array, whole_text
from dwellmap.llm.words import shingle_sets
from dwellmap.operators.keyed import lookup
from dwellmap.runtime import materialize

SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "checksum": pa.int64(), "hashes": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class SketchConfig:
    """Settings for sampling about one in ``scale`` distinct shingles.

    Sketches are comparable only if built with the same config. Text is tokenized on whitespace,
    and only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words yields
    one shingle, and a text with no words yields none.
    """

    shingle_words: int = 5
    scale: int = 8

    def sketch(self, text: ColumnOrName) -> Column:
        """Return a struct of sampled ``hashes`` plus the count and ``checksum`` of all shingles."""
        return apply_arrow_udf(self._sketch, SKETCH_TYPE, whole_text(text))

    def sketches(self, **texts: ColumnOrName) -> Column:
        """Return a struct of named sketches, using a single UDF to avoid one worker per column."""
        names = list(texts)

        def sketch_columns(*columns: pa.Array) -> pa.StructArray:
            return struct_array(**dict(zip(names, map(self._sketch, columns))))

        return_type = pa.struct(dict.fromkeys(names, SKETCH_TYPE))
        return apply_arrow_udf(
            sketch_columns, return_type, *map(whole_text, texts.values())
        )

    def _sketch(self, texts: pa.Array) -> pa.StructArray:
        shingles = shingle_sets(texts, self.shingle_words)
        sampled = shingles.where(
            shingles.values <= np.uint64((2**64 - 1) // self.scale)
        )
        return struct_array(
            n_shingles=shingles.sizes,
            checksum=shingles.sums().view(np.int64),
            hashes=list_array(sampled.bounds, sampled.values.view(np.int64)),
        )


def fingerprint(sketch: ColumnOrName) -> Column:
    """Serialize a sketch as ``checksum:hash,hash,...`` with all values in hex."""
    sketch = to_column(sketch)
    hashes = array_join(transform(sketch["hashes"], lambda value: F.hex(value)), ",")
    return concat_ws(":", F.hex(sketch["checksum"]), hashes)


def _estimate_similarity(
    left: Column, right: Column, n_shared: Column, n_total: Column
) -> Column:
    """Return ``n_shared / n_total``, or checksum equality for texts too short to have hashes."""
    checksums_match = (left["checksum"] == right["checksum"]).cast("double")
    return coalesce(try_divide(n_shared, n_total), checksums_match)


def _shared(left: Column, right: Column) -> Column:
    return size(array_intersect(left["hashes"], right["hashes"]))


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction (0 to 1) of shingles in ``query`` that also occur in ``reference``."""
    query = to_column(query)
    reference = to_column(reference)
    return _estimate_similarity(
        query, reference, _shared(query, reference), size(query["hashes"])
    )


def resemblance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two shingle sets from their sketches."""
    left, right = to_column(left), to_column(right)
    n_shared = _shared(left, right)
    return _estimate_similarity(
        left, right, n_shared, size(left["hashes"]) + size(right["hashes"]) - n_shared
    )


def merge_sketches(
    documents: DataFrame, *group_cols: str, config: SketchConfig = SketchConfig()
) -> DataFrame:
    """Return the merged sketch of each group's texts, with one row per ``hash``.

    A group may be an entire corpus, so its sketch is stored as rows rather than an array. To merge
    two results, union and deduplicate them.
    """
    return documents.select(
        *group_cols, explode(config.sketch("text")["hashes"]).alias("hash")
    ).distinct()


def estimate_containment(
    documents: DataFrame,
    merged_sketch: DataFrame,
    config: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Return doc_id, n_hashes and ``containment`` in a merged sketch (null if n_hashes is 0)."""
    hashes = config.sketch("text")["hashes"].alias("hashes")
    sketches = documents.select("doc_id", hashes).withColumn(
        "row", monotonically_increasing_id()
    )
    sketches = materialize(sketches, "sketches")
    matches = lookup(
        sketches.select("row", explode("hashes").alias("hash")), merged_sketch, "hash"
    )
    return sketches.join(matches.groupBy("row").count(), "row", "left").select(
        "doc_id",
        size("hashes").alias("n_hashes"),
        try_divide(zeroifnull("count"), size("hashes")).alias("containment"),
    )
