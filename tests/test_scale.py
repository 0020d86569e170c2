"""Tests for query plan properties that determine scalability on large, skewed data."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dwellmap import runtime
from dwellmap.operators import corpus as corpus_ops
from dwellmap.operators import engagement, segments, views
from dwellmap.operators.corpus import Corpus
from dwellmap.operators.numbering import build_dense_index, encode_ids
from dwellmap.operators.stemming import stem_words
from dwellmap.operators.topic_updates import get_top_topic_terms
from dwellmap.operators.topics import TopicSettings
from dwellmap.operators.warm_start import build_warm_start_vocabulary
from dwellmap.plans import publishing, training
from dwellmap.queries import all_queries
from dwellmap.queries.common import build_light_cleaner, load_recent_activity
from dwellmap.sources.events import EventTable
from dwellmap.sources.state import DEVICE_CLUSTERS
from dwellmap.sources.tables import Tables
from tests.helpers import frame, stages_run
from tests.samples import RUN_TIME, article, event, write_tables


def plan_of(result: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def strained(spark):
    """Return a session with auto-broadcast disabled and 10 KB AQE partition size thresholds."""
    session = runtime.prepare_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def lopsided(strained) -> DataFrame:
    """Return skewed views: one item has a third of the rows and one device has another third."""
    return strained.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'hot', md5(string(id))) AS device_id",
        "if(id % 3 = 1, 'hot', md5(string(-id))) AS item_id",
        "double(hash(id) % 100) AS dwell",
    )


@pytest.mark.parametrize(
    "operator",
    [
        engagement.engaged_views,
        engagement.flag_interest,
        lambda df: views.restrict_to_cohort(df, df),
        lambda df: engagement.compute_item_mean_dwell(views.restrict_to_items(df, df)),
        lambda df: encode_ids(df, build_dense_index(df, "item_id", "item_index")),
    ],
    ids=["engaged", "interest", "cohort", "items then mean", "encode"],
)
def test_hot_key_triggers_skew_join(lopsided, operator):
    assert "skew=true" in plan_of(operator(lopsided))


def test_resolve_clusters_uses_skew_join_for_hot_device(lopsided):
    devices = lopsided.select("device_id", lit(1).alias("cluster_no")).distinct()
    clustered_views = segments.resolve_clusters(
        lopsided, runtime.materialize(devices, "clusters"), 10
    )
    assert "skew=true" in plan_of(clustered_views)


def test_engaged_views_scans_once_and_reuses_exchange(strained, realistic):
    plan = plan_of(all_queries()["engaged_views"](strained, realistic))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


@pytest.mark.parametrize("per", [(), ("folder_day",)])
def test_short_views_are_not_shuffled_for_threshold_join(strained, tmp_path, per):
    events = [event(f"d{n}", f"k{n % 7}-1", 2 if n % 10 else 60) for n in range(2_000)]
    events = Tables(strained, write_tables(tmp_path, dwell_events=events)).events.read()
    with stages_run(strained) as stages:
        assert (
            len(
                engagement.engaged_views(
                    views.extract_views(events, *per), *per
                ).collect()
            )
            == 200
        )
    assert sum(stage.inputRecords() for stage in stages) == 2_000
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * 2_000


def test_cohort_filter_is_applied_before_threshold_join(strained, realistic):
    tables = Tables(strained, realistic)
    engaged = load_recent_activity(tables).engaged(tables.cohort("b"))
    plan_nodes = engaged._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [node for node in plan_nodes if "Join " in node]
    assert "threshold" in joins[0] and any(
        "LeftSemi, (device_id" in node for node in joins[1:]
    )


def test_scan_uses_predicate_pushdown_and_pruning(strained, realistic, tmp_path):
    path = str(tmp_path / "events")
    Tables(strained, realistic).events.read().write.parquet(
        path, partitionBy="folder_day"
    )
    plan = plan_of(
        views.extract_history_views(EventTable(strained, path).read([date(2019, 7, 9)]))
    )
    assert "(folder_day" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "Not(In(app_name" in plan.split("PushedFilters:")[1]
    assert "short_time" not in plan and plan.count("+- Exchange") == 1


def test_expensive_expressions_are_not_inlined_into_filters(spark, realistic):
    assert (
        plan_of(all_queries()["raw_views"](spark, realistic)).count('{"framed_line":[')
        == 1
    )
    stems = stem_words(spark.range(3).selectExpr("string(id) AS word"))
    assert len(plan_of(stems.where("stem = '1'"))) < 2 * len(plan_of(stems))


def test_backtest_ranking_plan_excludes_device_id(strained, awkward):
    assert "device_id" not in plan_of(
        all_queries()["backtest_segment_ranking"](strained, awkward)
    )


def test_top_articles_limit_is_applied_before_shuffle(spark, realistic):
    plan = plan_of(all_queries()["top_articles_per_segment"](spark, realistic))
    assert "row_number(), 20, Partial" in plan


def test_token_shuffle_size_is_close_to_raw_text_size(strained):
    tokens_expr = "transform(sequence(1, 200), n -> left(md5(concat(id, '-', n)), 5 + hash(id, n) % 4))"
    items = strained.range(0, 500, 1, 1).selectExpr(
        "string(id) AS item_id", f"{tokens_expr} AS tokens"
    )
    reads = items.selectExpr("item_id AS device_id", "item_id")
    corpus = Corpus(
        runtime.materialize(reads, "reads"), runtime.materialize(items, "tokens")
    )
    with stages_run(strained) as stages:
        assert corpus.documents().agg(F.sum("term_count")).first()[0] == 500 * 200
    assert max(stage.shuffleWriteBytes() for stage in stages) < 1.5 * 500 * 200 * 5


def test_documents_are_not_shuffled_for_segment_join(strained, tmp_path):
    readers = [f"fan{n}" for n in range(100)]
    words = [f"word{n}" for n in range(200)]
    short_views = [event(f"passer{n}", "k-1", 1) for n in range(300)]
    heavy_reader_views = [
        event(reader, f"m{n}-1", dwell)
        for n in range(corpus_ops.HEAVY_READS)
        for reader, dwell in (("fan0", 60), ("passer0", 1), ("passer1", 1))
    ]
    data_dir = write_tables(
        tmp_path,
        dwell_events=[
            *short_views,
            *heavy_reader_views,
            *(event(reader, "k-1", 60) for reader in readers),
        ],
        articles=[article("k-1", " ".join(words))],
        device_clusters=[(reader, 0, RUN_TIME) for reader in readers],
    )
    with stages_run(strained) as stages:
        terms = all_queries()["segment_top_terms"](strained, data_dir).collect()
    assert [term.device_count for term in terms] == [len(readers)] * 20
    assert (
        max(stage.shuffleWriteRecords() for stage in stages)
        < len(readers) * len(words) / 4
    )


def test_top_topic_terms_limit_is_applied_before_shuffle(spark):
    rows = [
        ("goal", [6.0, 0.0], None),
        ("vote", [1.0, 0.0], None),
        ("rain", [1.0, 0.0], None),
    ]
    model = frame(spark, "term string, weights array<double>, day date", rows)
    top_terms = get_top_topic_terms(model, 2, "day")
    assert "row_number(), 2, Partial" in plan_of(top_terms)
    assert sorted(row[1:] for row in top_terms.collect()) == [
        (0, 1, "goal", 0.75),
        (0, 2, "rain", 0.125),
        (1, 1, "goal", None),
        (1, 2, "rain", None),
    ]


def test_training_does_not_collect_stored_segments_to_driver(spark, store, tmp_path):
    stored_clusters = spark.range(100_000).selectExpr(
        "md5(string(id)) AS device_id",
        "int(id % 2) AS cluster_no",
        "localtimestamp() updated_at",
    )
    stored_clusters.write.parquet(str(tmp_path / "clusters"))
    store.adopt({DEVICE_CLUSTERS: str(tmp_path / "clusters")})
    readers = spark.range(2).selectExpr(
        "md5(string(id)) device_id", "id item_id", "int(id) topic"
    )
    corpus = Corpus(
        readers, readers.selectExpr("item_id", "array(string(item_id)) AS tokens")
    )

    def train(run) -> None:
        assert (
            build_warm_start_vocabulary(
                corpus, run.read(DEVICE_CLUSTERS), TopicSettings(2)
            ).count()
            == 2
        )
        assignments = publishing.assign_segments(
            run, readers, 2, segments.AlignmentRule()
        )
        assert [row.outcome for row in assignments.collect()] == ["same", "same"]

    with stages_run(spark) as stages:
        store.run_once("train", train)
    assert sum(stage.resultSize() for stage in stages) < 2_000_000


def test_term_indexes_are_sorted_as_non_nullable_integers(spark, monkeypatch):
    original_tally = corpus_ops._tally_list
    array_types = []

    def spy_tally(documents: DataFrame, key: str) -> DataFrame:
        array_types.append(documents.schema["indexes"].dataType)
        return original_tally(documents, key)

    monkeypatch.setattr(corpus_ops, "_tally_list", spy_tally)
    reads = [("fan", "match"), ("fan", "match"), ("fan", "blank"), ("lost", "unknown")]
    items = [("match", ["var", "goal", "goal"]), ("blank", [])]
    corpus = Corpus(
        frame(spark, "device_id string, item_id string", reads),
        frame(spark, "item_id string, tokens array<string>", items),
    )
    vectors = sorted(corpus.device_vectors(corpus.vocabulary()).collect())
    assert vectors == [("fan", 6, 6, [0, 1], [4, 2]), ("lost", 0, 0, [], [])]
    assert [array_type.containsNull for array_type in array_types] == [False]


def test_indexed_training_encodes_corpus_once(spark, planted, store, monkeypatch):
    plans = []

    def capture_plans_and_fail(corpus: Corpus, *_) -> None:
        plans.extend(map(plan_of, (corpus.reads, corpus.items)))
        raise OSError("made-up outage")

    monkeypatch.setattr(training, "_fit_mixtures", capture_plans_and_fail)
    tables = Tables(spark, planted)
    inputs = (
        load_recent_activity(tables),
        tables.cohort("b"),
        build_light_cleaner(tables),
    )
    with pytest.raises(OSError, match="made-up outage"):
        training.train_segments_indexed(*inputs, store)
    assert ["Join" in plan for plan in plans] == [False, False]


@pytest.mark.parametrize(
    "name",
    ["reader_feed", "cluster_overlap", "seed_stats_grid", "device_count_vectors"],
)
def test_grid_queries_avoid_cross_joins_broadcasts_and_python_udfs(
    strained, awkward, name
):
    plan = plan_of(all_queries()[name](strained, awkward))
    assert not any(node in plan for node in ("Cartesian", "Broadcast", "Python"))


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(runtime.CHECKPOINT_SETTING, str(tmp_path))
    files = runtime.materialize(session.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )
