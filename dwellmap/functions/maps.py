"""Maps keyed by cluster number, the serving format for article stats and scores."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    collect_list,
    element_at,
    map_contains_key,
    map_filter,
    map_from_entries,
    sort_array,
    struct,
    transform_values,
    when,
)

from dwellmap.functions.base import ColumnOrName, to_column, guarded_ratio

# Format of a cluster number in map keys: up to nine digits, without zero padding.
CLUSTER_KEY_PATTERN = r"\A(0|[1-9][0-9]{0,8})\z"


def pack_cluster_map(
    cluster_no: ColumnOrName, value: ColumnOrName, where: Column | None = None
) -> Column:
    """Aggregate an item's rows, one per cluster, into a map keyed by cluster number as a string.

    Rows that do not satisfy ``where`` are excluded. If no rows match, the map is empty.
    """
    entry = struct(
        to_column(cluster_no).cast("string").alias("key"),
        to_column(value).alias("value"),
    )
    if where is not None:
        entry = when(where, entry)
    return map_from_entries(sort_array(collect_list(entry)))


def cluster_from_key(key: ColumnOrName) -> Column:
    """Parse a map key as a cluster number, returning null if it is invalid."""
    key = to_column(key)
    return when(key.rlike(CLUSTER_KEY_PATTERN), key.try_cast("int"))


def divide_maps(numerators: ColumnOrName, denominators: ColumnOrName) -> Column:
    """Divide two maps element-wise, keeping only the keys present in both."""
    matched_numerators = map_filter(
        numerators, lambda key, _: map_contains_key(denominators, key)
    )
    return transform_values(
        matched_numerators,
        lambda key, value: guarded_ratio(value, element_at(denominators, key)),
    )
