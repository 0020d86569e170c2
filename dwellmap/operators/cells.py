"""Running dwell sum and view count for each cell, i.e. each (item, cluster) pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    zeroifnull,
)

from dwellmap.functions.base import rounded_ratio
from dwellmap.functions.dwell import DWELL_CAP, clamp_dwell
from dwellmap.functions.maps import pack_cluster_map
from dwellmap.operators.engagement import Prior, compute_dwell_totals
from dwellmap.operators.keyed import distinct_keys

CELL_KEY = ["item_id", "cluster_no"]

CELL_PRIOR = Prior(6.0)


def compute_item_cluster_stats(views: DataFrame) -> DataFrame:
    """Aggregate views by ``item_id`` and ``cluster_no``, without a prior or a dwell cap."""
    return compute_dwell_totals(views, *CELL_KEY)


def compute_view_contributions(views: DataFrame, cap: float = DWELL_CAP) -> DataFrame:
    """Return each view's clamped dwell and a count of 1, dropping null and NaN dwell."""
    return views.where("dwell IS NOT NULL AND NOT isnan(dwell)").select(
        "device_id",
        "item_id",
        clamp_dwell("dwell", cap).alias("dwell_sum"),
        lit(1).alias("view_count"),
    )


def compute_contribution_deltas(
    changed_views: DataFrame, cap: float | None = DWELL_CAP
) -> DataFrame:
    """Compute dwell and view count deltas for the output of ``get_new_or_longer_views``.

    Only new views increment the count. If ``cap`` is set, dwell is clamped before subtracting.
    """
    dwell, previous_dwell = (
        col(name) if cap is None else clamp_dwell(name, cap)
        for name in ("dwell", "previous_dwell")
    )
    return changed_views.select(
        "device_id",
        "item_id",
        (dwell - zeroifnull(previous_dwell)).alias("dwell_sum"),
        isnull("previous_dwell").cast("int").alias("view_count"),
    )


def sum_contributions(contributions: DataFrame, *key: str) -> DataFrame:
    """Sum ``dwell_sum`` and ``view_count`` by key."""
    return contributions.groupBy(*key).agg(
        F.sum("dwell_sum").alias("dwell_sum"), F.sum("view_count").alias("view_count")
    )


def is_corrupt() -> Column:
    """Return true for cells whose ``dwell_sum`` is NaN or negative."""
    return expr("isnan(dwell_sum) OR dwell_sum < 0")


def _reset_where(cells: DataFrame, flag_col: str, prior: Prior) -> DataFrame:
    return cells.withColumns(
        {
            "dwell_sum": expr(f"if({flag_col}, {prior.dwell_sum}D, dwell_sum)"),
            "view_count": expr(f"if({flag_col}, {prior.view_count}L, view_count)"),
        }
    )


def seed_stats_grid(
    stats: DataFrame, items: DataFrame, cluster_count: int, prior: Prior = CELL_PRIOR
) -> DataFrame:
    """Return the stored cells of ``items``, plus a ``seeded`` prior for each missing cluster."""
    item_ids = distinct_keys(items, "item_id")
    grid = item_ids.selectExpr(
        "item_id", f"explode(sequence(0, {cluster_count - 1})) AS cluster_no"
    )
    cells = stats.join(item_ids, "item_id", "left_semi").join(grid, CELL_KEY, "full")
    return _reset_where(
        cells.withColumn("seeded", isnull("view_count")), "seeded", prior
    )


def repair_stats(
    cells: DataFrame, condition: Column | None = None, prior: Prior = CELL_PRIOR
) -> DataFrame:
    """Reset corrupt cells to the prior and flag them as ``repaired``.

    If ``condition`` is given, only corrupt cells that match it are reset.
    """
    needs_repair = is_corrupt() if condition is None else is_corrupt() & condition
    return _reset_where(cells.withColumn("repaired", needs_repair), "repaired", prior)


def accumulate_stats(
    stats: DataFrame,
    deltas: DataFrame,
    cluster_count: int,
    prior: Prior = CELL_PRIOR,
    repair_all: bool = False,
) -> DataFrame:
    """Apply ``deltas`` (one row per cell) and return all cells of the affected items.

    Missing cells start from the prior. Corrupt cells are first reset to the prior if they receive
    a delta, or unconditionally if ``repair_all`` is set.
    """
    increments = deltas.selectExpr(
        *CELL_KEY, "dwell_sum AS new_dwell", "view_count AS new_views"
    )
    cells = seed_stats_grid(stats, deltas, cluster_count, prior).join(
        increments, CELL_KEY, "left"
    )
    return repair_stats(
        cells, None if repair_all else isnotnull("new_views"), prior
    ).selectExpr(
        *CELL_KEY,
        "dwell_sum + coalesce(new_dwell, 0) AS dwell_sum",
        "view_count + coalesce(new_views, 0) AS view_count",
    )


def views_per_device(views: DataFrame) -> DataFrame:
    """Return the ``view_count`` of each device."""
    return views.groupBy("device_id").agg(count("*").alias("view_count"))


def compute_batch_metrics(
    device_counts: DataFrame, updated_cells: DataFrame, stats: DataFrame
) -> DataFrame:
    """Return a single row of health metrics for a scoring run.

    ``device_counts`` is ``views_per_device`` after ``resolve_clusters``, ``updated_cells`` has one
    row per cell that received views, and ``stats`` holds the cells from before the run.
    """
    corrupt_cells = stats.where(is_corrupt()).selectExpr(*CELL_KEY, "true AS repaired")
    item_repairs = (
        updated_cells.select(CELL_KEY)
        .join(corrupt_cells, CELL_KEY, "left")
        .groupBy("item_id")
        .agg(count("repaired").alias("repairs"))
    )
    counts = device_counts.unionByName(
        item_repairs, allowMissingColumns=True
    ).selectExpr(
        "coalesce(sum(view_count), 0) AS view_count",
        "count(device_id) AS device_count",
        "count(item_id) AS item_count",
        "count_if(NOT from_store) AS fallback_devices",
        "coalesce(sum(repairs), 0) AS repaired_cells",
    )
    return counts.withColumns(
        {
            "views_per_device": rounded_ratio("view_count", "device_count", 3),
            "repaired_pct": rounded_ratio(100 * col("repaired_cells"), "view_count", 3),
        }
    )


def pack_stats(stats: DataFrame) -> DataFrame:
    """Build one document per item; ``cells`` maps cluster number to ``[dwell_sum, view_count]``."""
    cells = pack_cluster_map(
        "cluster_no", expr("array(dwell_sum, CAST(view_count AS double))")
    )
    documents = stats.groupBy("item_id").agg(cells.alias("cells"))
    return documents.withColumn("cell_count", size("cells"))


def unpack_stats(documents: DataFrame) -> DataFrame:
    """Explode ``pack_stats`` documents back into one row per cell."""
    return documents.select("item_id", explode("cells")).selectExpr(
        "item_id",
        "CAST(key AS int) AS cluster_no",
        "value[0] AS dwell_sum",
        "CAST(value[1] AS bigint) AS view_count",
    )
