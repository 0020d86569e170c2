"""Tests for limiting batch sizes on wide rows without overriding explicit session settings."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, concat, lit, repeat

from dwellmap.llm.batches import (
    WIDE_ROW_SETTINGS,
    apply_arrow_udf,
    configure_for_wide_rows,
    slice_by_size,
)


def test_only_unset_settings_are_applied(spark):
    session = spark.newSession()
    overrides = {"spark.sql.parquet.columnarReaderBatchSize": "64"}
    session.conf.set(*overrides, *overrides.values())
    configure_for_wide_rows(session)
    assert {
        key: session.conf.get(key) for key in WIDE_ROW_SETTINGS
    } == WIDE_ROW_SETTINGS | overrides


def test_slices_cover_all_rows_and_exceed_limit_by_at_most_one_row():
    sizes = np.array([3, 3, 3, 3, 100, 1, 1, 9, 9])
    batches = [sizes[row_slice] for row_slice in slice_by_size(sizes, 10)]
    assert np.concatenate(batches).tolist() == sizes.tolist()
    assert all(batch[:-1].sum() <= 10 for batch in batches)


def test_arrow_udf_receives_long_texts_in_small_batches(spark):
    text = concat(col("id").cast("string"), repeat(lit("x"), 100_000))
    batch_size = apply_arrow_udf(
        lambda texts: pa.array([len(texts)] * len(texts)), pa.int64(), text
    )
    counts = [
        count
        for (count,) in spark.range(100, numPartitions=1).select(batch_size).collect()
    ]
    assert len(counts) == 100 and max(counts) <= 11
