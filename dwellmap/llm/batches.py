"""Run vectorized functions over DataFrame text columns in batches of bounded byte size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from dwellmap import filesystem
from dwellmap.functions.base import ColumnOrName, to_column
from dwellmap.runtime import new_scratch_path

# Intermediate arrays use roughly 30 times as much memory as the input text.
SLICE_BYTES = 1 << 20
ROW_BYTES = 256

# For operations that are more efficient on larger inputs. A typical batch fits in one slice.
LARGE_SLICE_BYTES = 5 << 19

# Spark's defaults are tuned for narrow rows. With a full document per row, its buffers can push
# an executor over its container memory limit.
WIDE_ROW_SETTINGS = {
    # A batch could otherwise reach 64 MB, and the JVM and the worker each hold several copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # On a mounted file system, each vectored read thread holds a column chunk off-heap.
    "parquet.hadoop.vectored.io.enabled": "false",
    # Pages are compressed off-heap and could otherwise buffer 10,000 rows between size checks.
    "parquet.page.size.row.check.max": "100",
}

_shipped_app_ids: set[str] = set()


def configure_for_wide_rows(spark: SparkSession) -> SparkSession:
    """Apply ``WIDE_ROW_SETTINGS`` without overriding values already set on the session."""
    for name, value in WIDE_ROW_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to Python workers and use small batches unless configured otherwise."""
    _ship_library(configure_for_wide_rows(spark))


def _release_memory_between_batches(batches: Iterable) -> Iterator:
    """Yield each batch, releasing unused memory to the OS in between.

    Workers are reused by later jobs, and the Arrow and NumPy allocators would otherwise each
    retain their peak allocation.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if package.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = filesystem.qualify_path(
            spark, new_scratch_path(spark, "library") + ".zip"
        )
        fs, hadoop_path = filesystem.get_filesystem_and_path(spark, path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(buffer.getvalue()))
        finally:
            stream.close()
        sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def whole_text(text: ColumnOrName) -> Column:
    """Sanitize input text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(to_column(text).cast("string"), lit("")))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose total size is at most ``limit`` plus one row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return [
        slice(start, end) for start, end in zip(offsets, offsets[1:]) if end > start
    ]


def text_slices(*columns: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Apply ``slice_by_size`` using each row's byte size across ``columns`` plus ``ROW_BYTES``."""
    return slice_by_size(
        sum(pc.binary_length(texts).to_numpy() for texts in columns) + ROW_BYTES, limit
    )


def apply_arrow_udf(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    *input_cols: Column,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to non-null string or binary columns, one slice at a time."""
    prepare_workers(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _release_memory_between_batches(batches):
            columns = batch if isinstance(batch, tuple) else (batch,)
            slices = text_slices(*columns, limit=limit)
            results = [
                func(*(texts[rows] for texts in columns)).cast(return_type)
                for rows in slices
            ]
            yield pa.chunked_array(results, return_type).combine_chunks()

    return arrow_udf(process_batches, from_arrow_type(return_type))(*input_cols)


def map_text_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterable of size-bounded record batches.

    ``df`` must have a ``text`` column. ``func`` may yield any number of rows.
    """
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return func(
            batch[rows]
            for batch in _release_memory_between_batches(batches)
            for rows in text_slices(batch["text"], limit=limit)
        )

    return df.withColumn("text", whole_text("text")).mapInArrow(
        process_partition, schema
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
