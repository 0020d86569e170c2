"""Article id parsing and deterministic device hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    left,
    length,
    lit,
    shiftleft,
    shiftright,
    split,
    substring_index,
)

from dwellmap.functions.base import ColumnOrName, to_column


def is_present(identifier: ColumnOrName) -> Column:
    """Return a filter predicate that excludes null and empty ids."""
    return to_column(identifier) != ""


def item_id_prefix(hash_id: ColumnOrName) -> Column:
    """Extract the item id for processed events and the catalog: the text before the first hyphen."""
    return substring_index(hash_id, "-", 1)


def item_id_trim(hash_id: ColumnOrName) -> Column:
    """Extract the raw log's item id by dropping the last two characters; null becomes empty."""
    return coalesce(left(hash_id, length(hash_id) - 2), lit(""))


def string_hash(text: ColumnOrName) -> Column:
    """Compute the base-31 polynomial hash of a string's code points as a signed 32-bit integer."""
    unsigned_hash = aggregate(
        split(text, ""),
        lit(0).cast("long"),
        lambda acc, char: (acc * 31 + F.ascii(char)).bitwiseAND(0xFFFFFFFF),
    )
    return shiftright(shiftleft(unsigned_hash, 32), 32).cast("int")


def hash_slot(identifier: ColumnOrName, num_slots: int) -> Column:
    """Hash an id to a stable slot from 0 to ``num_slots - 1``."""
    return (F.abs(string_hash(identifier).cast("long")) % num_slots).cast("int")


def hash_bucket(identifier: ColumnOrName, num_buckets: int = 100) -> Column:
    """Hash an id to a stable rollout bucket from 1 to ``num_buckets``."""
    return hash_slot(identifier, num_buckets) + 1
