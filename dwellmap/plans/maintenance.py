"""Jobs that populate and maintain the state store outside of training and scoring."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from dwellmap.operators import cells, vectors
from dwellmap.operators.factors import FactorSettings, factorize
from dwellmap.operators.keyed import lookup
from dwellmap.operators.scores import build_timestamped_scores
from dwellmap.operators.segments import AlignmentRule, get_device_topics
from dwellmap.plans import publishing
from dwellmap.runtime import materialize, run_concurrently
from dwellmap.sources.documents import read_documents, to_state_rows
from dwellmap.sources.state import (
    ARTICLE_SCORES,
    ARTICLE_STATS,
    ARTICLE_VECTORS,
    DEVICE_VECTORS,
    Report,
    Run,
    Snapshot,
    StateStore,
    StateTable,
    timed_run_id,
)


def refresh_segments(
    store: StateStore,
    run_time: datetime,
    topic_count: int = 10,
    rule: AlignmentRule = AlignmentRule(),
) -> Snapshot:
    """Derive segments from the stored topic mixtures and upsert new or changed assignments."""

    def refresh(run: Run) -> Report:
        topics = get_device_topics(run.read(DEVICE_VECTORS), topic_count)
        publishing.assign_segments(run, topics, topic_count, rule)
        return publishing.publish_segments(run, run_time)

    return store.run_once(timed_run_id("refresh", run_time), refresh)


def repair_stats(store: StateStore, run_time: datetime) -> Snapshot:
    """Reset corrupt cells and republish their items, saving the originals as output ``corrupt``."""

    def repair(run: Run) -> Report:
        stats = run.read(ARTICLE_STATS)
        corrupt_df = run.keep("corrupt", stats.where(cells.is_corrupt()))
        repaired_df = cells.repair_stats(lookup(stats, corrupt_df, "item_id"))
        publishing.publish_cells(run, repaired_df, run_time)
        return {"repaired_cells": corrupt_df.count()}

    return store.run_once(timed_run_id("repair", run_time), repair)


def publish_scores(store: StateStore, run_time: datetime) -> Snapshot:
    """Upsert a timestamped score map for every item with stats, leaving other items unchanged."""

    def publish(run: Run) -> None:
        run.upsert(
            ARTICLE_SCORES, build_timestamped_scores(run.read(ARTICLE_STATS), run_time)
        )

    return store.run_once(timed_run_id("publish", run_time), publish)


def init_vectors(
    active_ids: DataFrame,
    table: StateTable,
    store: StateStore,
    run_time: datetime,
    length: int = vectors.VECTOR_LENGTH,
    seed: int = 1,
) -> Snapshot:
    """Ensure that every ID in ``active_ids`` has a valid vector in ``table``.

    Only newly initialised vectors are upserted. The run output ``vectors`` covers all active IDs.
    """

    def initialise(run: Run) -> Report:
        vectors_df = vectors.get_or_init_vectors(
            active_ids, run.read(table), *table.key, length, seed
        )
        vectors_df = run.keep("vectors", vectors_df)
        run.upsert(table, vectors_df.where("was_reset"))
        return vectors.compute_vector_reset_rate(vectors_df).first().asDict()

    return store.run_once(timed_run_id(f"init-{table.name}", run_time), initialise)


def factorize_ratings(
    ratings: DataFrame,
    store: StateStore,
    run_time: datetime,
    settings: FactorSettings = FactorSettings(),
) -> Snapshot:
    """Upsert latent factors for every device and item with a rating, leaving others unchanged.

    The vectors and their goodness-of-fit metrics are saved as the run output ``factors``.
    """

    def fit_factors(run: Run) -> None:
        factors = run.keep("factors", factorize(ratings, settings))
        for kind, table in (("device", DEVICE_VECTORS), ("item", ARTICLE_VECTORS)):
            entity_factors = factors.where(factors["key_kind"] == kind)
            run.upsert(table, entity_factors.withColumnRenamed("key_id", *table.key))

    return store.run_once(
        timed_run_id("factorize", run_time), fit_factors, settings=settings
    )


def import_documents(exports: Mapping[StateTable, str], store: StateStore) -> Snapshot:
    """Atomically bootstrap a new store from document database exports.

    Each table's invalid documents are saved as the run output ``<table>_rejects``, and the report
    counts them by rejection reason. Fails if the store is already in use.
    """

    def load(run: Run, table: StateTable) -> Report:
        documents = materialize(
            read_documents(run.spark, exports[table], table), "documents"
        )
        run.upsert(table, to_state_rows(documents))
        rejects = documents.where("fault IS NOT NULL").select("fault", "raw_line")
        run.keep(f"{table.name}_rejects", rejects)
        return {
            fault or "imported": n
            for fault, n in documents.groupBy("fault").count().collect()
        }

    def load_all(run: Run) -> Report:
        store.check_unused()
        reports = run_concurrently(
            run.spark, *(partial(load, run, table) for table in exports)
        )
        return {table.name: report for table, report in zip(exports, reports)}

    paths = sorted((table.name, path) for table, path in exports.items())
    return store.run_once("import", load_all, settings=paths)
