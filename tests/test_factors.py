"""Tests for matrix factorization: rating predictions and upserts of device and article vectors."""

import numpy as np
import pandas as pd
import pytest

from dwellmap.operators.factors import compute_rating_errors
from dwellmap.plans.maintenance import factorize_ratings
from dwellmap.queries import state as queries
from dwellmap.queries.views_sql import RATED_VIEWS
from dwellmap.sources.state import ARTICLE_VECTORS, DEVICE_VECTORS
from tests.compare import assert_rows_equal
from tests.helpers import frame, upsert_rows, query_duckdb
from tests.samples import RUN_TIME

RATINGS_SCHEMA = "device_id string, item_id string, rating double"


def test_factorization_outperforms_item_mean_baseline(spark, realistic):
    factors = {
        row[:2]: row for row in queries.factorize_ratings(spark, realistic).collect()
    }
    ratings = pd.DataFrame(
        query_duckdb(realistic, RATED_VIEWS), columns=["device", "item", "rating"]
    )
    ratings["squared"] = [
        (
            rating
            - np.dot(factors["device", device].vector, factors["item", item].vector)
        )
        ** 2
        for device, item, rating in ratings.itertuples(index=False)
    ]
    for kind in ("device", "item"):
        for key, group in ratings.groupby(kind):
            row = factors.pop((kind, key))
            assert len(row.vector) == 20 and np.linalg.norm(row.vector) < 200
            expected = len(group), group.rating.mean(), group.squared.mean() ** 0.5
            assert (row.rating_count, row.mean_rating, row.rms_error) == pytest.approx(
                expected
            )
    baseline_errors = ratings.rating - ratings.groupby("item").rating.transform("mean")
    assert not factors and ratings.squared.mean() ** 0.5 <= 0.5 * baseline_errors.std()


def test_updates_vectors_only_for_rated_keys(spark, store):
    upsert_rows(store, DEVICE_VECTORS, [("a", [1]), ("idle", [1])])
    factorize_ratings(frame(spark, RATINGS_SCHEMA, [("a", "", 5)]), store, RUN_TIME)
    lengths = [
        {key: len(vector) for key, vector in store.read(table).collect()}
        for table in (DEVICE_VECTORS, ARTICLE_VECTORS)
    ]
    assert lengths == [{"a": 20, "idle": 1}, {"": 20}]


def test_empty_ratings_produce_no_factors(spark, store):
    assert (
        factorize_ratings(frame(spark, RATINGS_SCHEMA, []), store, RUN_TIME)
        .output("factors")
        .isEmpty()
    )


@pytest.mark.parametrize("side", [1, 3])
def test_rating_errors_are_independent_of_block_partitioning(spark, side):
    ratings = [
        (d, i, float(d + i)) for d in range(1, 8) for i in range(1, 6) if (d + i) % 3
    ]
    errors = compute_rating_errors(
        frame(spark, "device long, item long, rating double", ratings),
        frame(
            spark,
            "device int, device_vector array<float>",
            [(d, [d, 1]) for d in range(9)],
        ),
        frame(
            spark,
            "item int, item_vector array<float>",
            [(i, [i, 0.5]) for i in range(9)],
        ),
        side,
    )
    assert_rows_equal(
        errors, [(d, i, rating, rating - d * i - 0.5) for d, i, rating in ratings]
    )
