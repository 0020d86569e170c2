"""Seeded random sampling of views and devices, reproducible regardless of row order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, lit

from dwellmap.functions.draws import uniform_draw
from dwellmap.functions.ids import is_present
from dwellmap.operators.numbering import number_rows
from dwellmap.runtime import materialize

# Target device count for a training cohort, and the maximum fraction of all devices to sample.
COHORT_SIZE = 20_000
COHORT_SHARE = 0.2


def split_views(views: DataFrame, chunk_count: int, seed: int = 1) -> DataFrame:
    """Assign each view a zero-based ``chunk_no`` uniformly at random."""
    if chunk_count < 1:
        raise ValueError("chunk_count must be at least 1")
    chunk_no = floor(uniform_draw(seed, "device_id", "item_id") * chunk_count)
    return views.withColumn("chunk_no", chunk_no.cast("int"))


def sample_cohort(
    views: DataFrame,
    size: int = COHORT_SIZE,
    max_fraction: float = COHORT_SHARE,
    seed: int = 1,
) -> DataFrame:
    """Return all views of about ``size`` devices, sampled uniformly regardless of activity."""
    valid_views = views.where(is_present("device_id"))
    device_count = valid_views.select("device_id").distinct().count()
    fraction = min(max_fraction, size / max(device_count, 1))
    return valid_views.where(uniform_draw(seed, "device_id") < fraction)


def replenish_cohort(
    listings: DataFrame, cohort: str, recent_events: DataFrame, seed: int = 1
) -> DataFrame:
    """Return a cohort's recently active members, plus random replacements for inactive ones.

    ``origin`` is ``kept`` or ``added``. Replacements are active devices that belong to no cohort.
    Exactly one is added per inactive member; if there are too few candidates, all are added.
    """
    flags = listings.select(
        "device_id", (col("cohort") == cohort).alias("member")
    ).unionByName(
        recent_events.select("device_id", lit(True).alias("active")),
        allowMissingColumns=True,
    )
    devices = materialize(
        flags.where(is_present("device_id"))
        .groupBy("device_id")
        .agg(
            F.max("member").alias("member"), isnotnull(F.max("active")).alias("active")
        ),
        "membership",
    )
    n_inactive = devices.where("member AND NOT active").count()
    random_order = [uniform_draw(seed, lit(cohort), "device_id"), "device_id"]
    ranked = number_rows(
        devices.where("member IS NULL").select("device_id"), random_order, "place"
    )
    retained = devices.where("member AND active").selectExpr(
        "device_id", "'kept' AS origin"
    )
    added = ranked.where(col("place") <= n_inactive).selectExpr(
        "device_id", "'added' AS origin"
    )
    return retained.unionByName(added)
