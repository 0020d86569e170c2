"""Exports for downstream systems. Each writes to a new location."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bit_xor, count, xxhash64

from dwellmap.operators.cells import pack_stats, unpack_stats
from dwellmap.operators.numbering import decode_ids, build_dense_index, encode_ids
from dwellmap.runtime import materialize, run_concurrently, write_table


class ExportMismatchError(RuntimeError):
    """Raised when the data read back from an export does not match the source."""


@dataclass(frozen=True)
class ViewMatrix:
    """A sparse view matrix with dense integer indices, plus device and item lookup tables."""

    entries: DataFrame
    devices: DataFrame
    items: DataFrame

    def decoded(self) -> DataFrame:
        """Return the entries with indices mapped back to the original IDs."""
        return decode_ids(self.entries, self.devices, self.items)


def export_view_matrix(views: DataFrame, output_dir: str) -> ViewMatrix:
    """Write ``entries``, ``device_index`` and ``item_index`` tables under ``output_dir``."""
    views = materialize(views, "views")

    def write_index(id_col: str, index_name: str) -> DataFrame:
        return write_table(
            build_dense_index(views, id_col, index_name), f"{output_dir}/{index_name}"
        )

    devices, items = run_concurrently(
        views.sparkSession,
        partial(write_index, "device_id", "device_index"),
        partial(write_index, "item_id", "item_index"),
    )
    entries = write_table(encode_ids(views, devices, items), f"{output_dir}/entries")
    return ViewMatrix(entries, devices, items)


def _compute_fingerprint(stats: DataFrame) -> Row:
    checksum = bit_xor(xxhash64("item_id", "cluster_no", "dwell_sum", "view_count"))
    return stats.agg(count("*"), checksum).first()


def export_stats_documents(
    stats: DataFrame, path: str, file_format: str = "json"
) -> DataFrame:
    """Write one document per item for the serving store, then read them back and return them.

    Raises ``ExportMismatchError`` if the unpacked documents do not match ``stats``.
    """
    documents = pack_stats(stats)
    documents.write.save(path, file_format)
    exported_df = stats.sparkSession.read.load(path, file_format, documents.schema)
    if _compute_fingerprint(unpack_stats(exported_df)) != _compute_fingerprint(stats):
        raise ExportMismatchError(
            f"The documents in {path} differ from the stored cells"
        )
    return exported_df
