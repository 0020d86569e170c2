"""ALS matrix factorization into device and item vectors whose dot product predicts a rating."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit

from dwellmap.operators.numbering import build_dense_index, encode_ids
from dwellmap.operators.vectors import VECTOR_LENGTH
from dwellmap.runtime import empty_dataframe, materialize, run_concurrently

FACTORS_SCHEMA = """
    key_kind string, key_id string, rating_count bigint, mean_rating double,
    vector array<double>, rms_error double
"""

# Use a few large blocks, since every iteration shuffles a vector to each block that needs it.
_MIN_BLOCKS = 4
_RATINGS_PER_BLOCK = 20_000_000

_RATINGS_PER_TILE = 2_000_000


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. Spark scales ``penalty`` (``regParam``) by each key's rating count."""

    length: int = VECTOR_LENGTH
    iterations: int = 8
    penalty: float = 0.05
    seed: int = 1


def compute_rating_errors(
    ratings: DataFrame,
    device_factors: DataFrame,
    item_factors: DataFrame,
    grid_size: int,
) -> DataFrame:
    """Add the residual ``error`` to each indexed rating: the rating minus its vectors' dot product.

    Ratings are partitioned into ``grid_size`` by ``grid_size`` tiles, so a vector is shuffled once
    per tile that needs it rather than once per rating.
    """
    tiled = ratings.withColumn(
        "tile", col("device") % grid_size * grid_size + col("item") % grid_size
    )
    tile_devices, tile_items = (
        tiled.select("tile", kind).distinct().join(vectors, kind)
        for kind, vectors in (("device", device_factors), ("item", item_factors))
    )

    def compute_residuals(tile_ratings: pa.Table, vectors: pa.Table) -> pa.Table:
        def iter_components(kind: str):
            factors = vectors.filter(pc.is_valid(vectors[kind]))
            row_indexes = pc.index_in(tile_ratings[kind], factors[kind]).to_numpy()
            matrix = (
                pc.list_flatten(factors[f"{kind}_vector"])
                .to_numpy()
                .reshape(len(factors), -1)
            )
            return (component.astype(np.float64)[row_indexes] for component in matrix.T)

        predicted = sum(
            a * b for a, b in zip(iter_components("device"), iter_components("item"))
        )
        return tile_ratings.append_column(
            "error", [tile_ratings["rating"].to_numpy() - predicted]
        )

    vectors_by_tile = tile_devices.unionByName(
        tile_items, allowMissingColumns=True
    ).groupBy("tile")
    aliased_ratings = tiled.select(*(col(name).alias(name) for name in tiled.columns))
    schema = aliased_ratings.withColumn("error", lit(None).cast("double")).schema
    return (
        aliased_ratings.groupBy("tile")
        .cogroup(vectors_by_tile)
        .applyInArrow(compute_residuals, schema)
        .drop("tile")
    )


def factorize(
    ratings: DataFrame, settings: FactorSettings = FactorSettings()
) -> DataFrame:
    """Fit ALS and return a ``FACTORS_SCHEMA`` row per device and per item, including its RMSE.

    Unrated pairs are treated as missing and excluded from the fit.
    """
    spark = ratings.sparkSession
    # Device ids make up most of each row's size and compress well when sorted.
    ratings = materialize(ratings.sortWithinPartitions("device_id"), "ratings")
    if not (rating_count := ratings.count()):
        return empty_dataframe(spark, FACTORS_SCHEMA)
    device_index, item_index = run_concurrently(
        spark,
        lambda: materialize(
            build_dense_index(ratings, "device_id", "device"), "devices"
        ),
        lambda: materialize(build_dense_index(ratings, "item_id", "item"), "items"),
    )
    indexed_ratings = materialize(
        encode_ids(ratings, device_index, item_index), "numbered"
    )
    num_blocks = max(_MIN_BLOCKS, math.ceil(rating_count / _RATINGS_PER_BLOCK))
    model = ALS(
        rank=settings.length,
        maxIter=settings.iterations,
        regParam=settings.penalty,
        seed=settings.seed,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        userCol="device",
        itemCol="item",
    ).fit(indexed_ratings)

    def materialize_factors(factors: DataFrame, kind: str) -> DataFrame:
        vector = col("features").alias(f"{kind}_vector")
        return materialize(factors.select(col("id").alias(kind), vector), "factors")

    device_factors = materialize_factors(model.userFactors, "device")
    item_factors = materialize_factors(model.itemFactors, "item")
    grid_size = math.ceil(math.sqrt(rating_count / _RATINGS_PER_TILE))
    errors = materialize(
        compute_rating_errors(indexed_ratings, device_factors, item_factors, grid_size),
        "errors",
    )

    def summarize_factors(kind: str, index: DataFrame, vectors: DataFrame) -> DataFrame:
        metrics = errors.groupBy(kind).agg(
            count("*").alias("rating_count"),
            avg("rating").alias("mean_rating"),
            expr("sqrt(avg(error * error))").alias("rms_error"),
        )
        joined = metrics.join(index, kind).join(vectors, kind)
        return joined.select(
            lit(kind).alias("key_kind"),
            col(f"{kind}_id").alias("key_id"),
            "rating_count",
            "mean_rating",
            col(f"{kind}_vector").cast("array<double>").alias("vector"),
            "rms_error",
        )

    return summarize_factors("device", device_index, device_factors).union(
        summarize_factors("item", item_index, item_factors)
    )
