"""Jobs that load, sample and refresh cohorts. Each writes to a new location."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dwellmap import schemas
from dwellmap.operators import sampling
from dwellmap.operators.audience import cohort_members
from dwellmap.operators.engagement import engaged_views
from dwellmap.operators.keyed import union_all
from dwellmap.runtime import empty_dataframe, materialize
from dwellmap.sources.calendar import lookback_days
from dwellmap.sources.cohorts import cohort_path, read_cohort, write_cohort
from dwellmap.sources.events import EventSource

# A device is active if it has any views within this lookback window, in full days.
ACTIVE_DAYS = 14


def read_cohort_lists(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read and union the device lists in ``paths``, a mapping of cohort name to path."""
    cohort_dfs = [
        read_cohort(spark, paths[name]).withColumn("cohort", lit(name))
        for name in paths
    ]
    return union_all([empty_dataframe(spark, schemas.COHORT_LISTINGS), *cohort_dfs])


def load_cohorts(
    spark: SparkSession, paths: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Write each list's distinct devices to ``output_dir`` as Parquet and return all members."""
    members = materialize(cohort_members(read_cohort_lists(spark, paths)), "members")
    for name in paths:
        write_cohort(
            members.where(col("cohort") == name), cohort_path(output_dir, name)
        )
    return members


def sample_cohort(
    views: DataFrame, path: str, size: int = sampling.COHORT_SIZE, seed: int = 1
) -> DataFrame:
    """Save a random cohort of engaged readers, and return all their engaged views."""
    engaged = materialize(engaged_views(views).select(views.columns), "engaged")
    sample = sampling.sample_cohort(engaged, size, seed=seed)
    write_cohort(sample, path)
    return sample


def top_up_cohort(
    listings: DataFrame,
    cohort: str,
    events: EventSource,
    today: date,
    path: str,
    seed: int = 1,
) -> DataFrame:
    """Replace inactive members, save the cohort and return its devices with their ``origin``."""
    recent_events = events.read(lookback_days(today, ACTIVE_DAYS))
    refreshed = sampling.replenish_cohort(listings, cohort, recent_events, seed)
    write_cohort(refreshed, path)
    return refreshed
