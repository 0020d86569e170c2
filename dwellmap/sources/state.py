"""Keyed Parquet tables that persist job state between runs.

A run writes only its changed rows, as patches in its own folder, and commits all patches with a
single manifest. As a result, cells and scores are updated atomically, a failed run changes
nothing, and rerunning a committed run is a no-op.

Runs may overlap, such as a long training job and the scorer. Concurrency control is optimistic: a
run is rejected only if a table it read has changed since it started.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwellmap import filesystem
from dwellmap.functions.times import as_utc
from dwellmap.operators.keyed import get_latest_rows
from dwellmap.runtime import empty_dataframe, write_table
from dwellmap.sources.commits import CommitLog, ConcurrentRunError, Manifest

logger = logging.getLogger(__name__)

Report = dict[str, Any]

# Compact a table's newest patches when it has more than this many, to keep reads cheap.
MAX_PATCHES = 8


@dataclass(frozen=True)
class StateTable:
    """A state table definition. An upsert replaces all rows that share a ``key`` with a new row."""

    name: str
    key: tuple[str, ...]
    columns: tuple[str, ...]

    @property
    def schema(self) -> str:
        return ", ".join(self.columns)

    def check_columns(self, df: DataFrame) -> None:
        """Raise ``ValueError`` if ``df`` is missing any of the table's columns."""
        if missing := [
            column for column in self.columns if column.split()[0] not in df.columns
        ]:
            raise ValueError(f"The given {self.name} lacks {', '.join(missing)}")


DEVICE_VECTORS = StateTable(
    "device_vectors", ("device_id",), ("device_id string", "vector array<double>")
)
DEVICE_CLUSTERS = StateTable(
    "device_clusters",
    ("device_id",),
    ("device_id string", "cluster_no int", "updated_at timestamp_ntz"),
)
ARTICLE_VECTORS = StateTable(
    "article_vectors", ("item_id",), ("item_id string", "vector array<double>")
)
# Keyed by item ID only: upserting an item replaces all of its cells.
ARTICLE_STATS = StateTable(
    "article_stats",
    ("item_id",),
    ("item_id string", "cluster_no int", "dwell_sum double", "view_count bigint"),
)
ARTICLE_SCORES = StateTable(
    "article_scores",
    ("item_id",),
    ("item_id string", "scores map<string,double>", "updated_at timestamp_ntz"),
)

SERVING_TABLES = (
    DEVICE_VECTORS,
    DEVICE_CLUSTERS,
    ARTICLE_VECTORS,
    ARTICLE_STATS,
    ARTICLE_SCORES,
)


def timed_run_id(job: str, run_time: datetime) -> str:
    """Build the run ID for a job and run time, which the store uses as an idempotency key."""
    return f"{job}-{as_utc(run_time):%Y%m%dT%H%M%S}"


class Snapshot:
    """A view of the state tables as of one run, with that run's report and outputs."""

    def __init__(self, spark: SparkSession, manifest: Manifest):
        self.spark = spark
        self.manifest = manifest

    @property
    def report(self) -> Report:
        """The metrics reported by the run."""
        return self.manifest.get("report", {})

    def read(self, table: StateTable, keys: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``keys``. An unwritten table is empty."""
        if not self.folders(table):
            return empty_dataframe(self.spark, table.schema)
        layers = list(
            map(self.spark.read.schema(table.schema).parquet, self.folders(table))
        )
        latest_df = get_latest_rows(layers, table.key, keys)
        # Events join to full tables on one key, which may be skewed; see ``join_key_aggregates``.
        has_skew_risk = keys is None and len(table.key) == 1
        return (
            latest_df.hint("rebalance")
            if has_skew_risk and len(layers) > 1
            else latest_df
        )

    def path(self, name: str) -> str:
        """Return the path of the named file or table in the run's folder."""
        return f"{self.manifest['folder']}/{name}"

    def output(self, name: str) -> DataFrame:
        """Read one of the run's side outputs, such as its rejected log entries."""
        schema = StructType.fromJson(self.manifest["outputs"][name])
        return self.spark.read.schema(schema).parquet(self.path(name))

    def folders(self, table: StateTable) -> list[str]:
        """Return the paths of a table's layers, oldest first."""
        return self.manifest.get("tables", {}).get(table.name, [])


class Run(Snapshot):
    """A run in progress. It reads its own writes, which are invisible to others until commit."""

    def __init__(self, spark: SparkSession, manifest: Manifest):
        super().__init__(spark, manifest)
        self.written: dict[StateTable, str] = {}
        self._has_read: set[str] = set()

    def read(self, table: StateTable, keys: DataFrame | None = None) -> DataFrame:
        self._has_read.add(table.name)
        return super().read(table, keys)

    def keep(
        self, name: str, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write one of the run's side outputs and return the written table."""
        written_df = write_table(frame, self.path(name), partition_by)
        self.manifest["outputs"][name] = written_df.schema.jsonValue()
        return written_df

    def upsert(self, table: StateTable, changes: DataFrame) -> DataFrame:
        """Upsert rows by key and return the written rows. Call at most once per table per run."""
        written_df = write_table(self._conform(table, changes), self.path(table.name))
        self._add_layer(table, self.path(table.name))
        return written_df

    def adopt(self, table: StateTable, path: str) -> None:
        """Register an existing Parquet table as a read-only layer of ``table``."""
        self._add_layer(table, filesystem.qualify_path(self.spark, path))

    def on_top_of(self, latest: Manifest) -> Manifest:
        """Return the run's manifest rebased on ``latest``, raising if a table it read changed."""
        tables = dict(latest.get("tables", {}))
        versions = dict(latest.get("versions", {}))
        for name in self._has_read:
            if versions.get(name) != self.manifest["versions"].get(name):
                raise ConcurrentRunError(
                    f"Another run changed {name} after this one read it"
                )
        for table, patch in self.written.items():
            tables[table.name] = [*tables.get(table.name, []), patch]
            versions[table.name] = versions.get(table.name, 0) + 1
        return self.manifest | {"tables": tables, "versions": versions}

    def _add_layer(self, table: StateTable, folder: str) -> None:
        self.written[table] = folder
        self.manifest["tables"][table.name] = [*self.folders(table), folder]

    @staticmethod
    def _conform(table: StateTable, frame: DataFrame) -> DataFrame:
        fields = (definition.split(maxsplit=1) for definition in table.columns)
        return frame.selectExpr(
            [f"CAST({name} AS {data_type}) AS {name}" for name, data_type in fields]
        )


class StateStore:
    """The state tables of one deployment or experiment arm, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self._commits = CommitLog(spark, f"{self.root}/commits")

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return Snapshot(self.spark, self._commits.latest()[1])

    def read(self, table: StateTable, keys: DataFrame | None = None) -> DataFrame:
        """Read a table from the latest snapshot, optionally filtered to ``keys``."""
        return self.latest().read(table, keys)

    def adopt(
        self, paths: Mapping[StateTable, str], check_columns: bool = True
    ) -> None:
        """Initialize a new store from existing Parquet tables. Raise if it is already in use."""

        def register_tables(run: Run) -> None:
            self.check_unused()
            for table, path in paths.items():
                if check_columns:
                    table.check_columns(self.spark.read.parquet(path))
                run.adopt(table, path)

        self.run_once("adopt", register_tables)

    def check_unused(self) -> None:
        """Raise ``ValueError`` if any run has been committed."""
        if self.latest().manifest:
            raise ValueError(f"{self.root} is already in use")

    def finished(self, run_id: str) -> Snapshot | None:
        """Return the snapshot committed by a run, or None if the run has not been committed."""
        latest = self.latest()
        if not self._has_run(run_id, latest.manifest):
            return None
        if run_id in latest.manifest["run_ids"]:
            return latest
        manifest_json = filesystem.read_text(self.spark, self._receipt(run_id))
        return Snapshot(self.spark, json.loads(manifest_json))

    def unfinished(self, run_ids: Sequence[str]) -> list[str]:
        """Return the IDs in ``run_ids`` that have not been committed."""
        latest = self.latest().manifest
        return [run_id for run_id in run_ids if not self._has_run(run_id, latest)]

    def run_once(
        self,
        run_id: str,
        run_fn: Callable[[Run], Report | None],
        also_covers: Sequence[str] = (),
        settings: object = None,
    ) -> Snapshot:
        """Execute ``run_fn`` and commit its writes, unless ``run_id`` is already committed.

        In both cases, return that run's snapshot. ``also_covers`` lists other run IDs whose work
        this run includes. Raise ``ValueError`` if the run was committed with different
        ``settings`` (compared by ``repr``), since its result would not match the request.
        """
        if existing_snapshot := self.finished(run_id):
            stored_settings = existing_snapshot.manifest.get("settings", repr(settings))
            if stored_settings != repr(settings):
                raise ValueError(
                    f"{run_id} has already run with {stored_settings}, not with {settings!r}"
                )
            return existing_snapshot
        latest = self.latest().manifest
        pending_manifest = {
            "run_ids": [run_id, *also_covers],
            "settings": repr(settings),
            "folder": self._new_folder(run_id),
            "tables": latest.get("tables", {}),
            "versions": latest.get("versions", {}),
            "outputs": {},
        }
        run = Run(self.spark, pending_manifest)
        pending_manifest["report"] = run_fn(run) or {}
        snapshot = self._publish(run)
        logger.info("Finished %s in %s: %s", run_id, self.root, snapshot.report)
        for table in run.written:
            if len(snapshot.folders(table)) > 1 + MAX_PATCHES:
                self._compact(table, snapshot.folders(table))
        return snapshot

    def _compact(self, table: StateTable, folders: list[str]) -> None:
        """Compact a table's newest layers. No data changes, so concurrent runs remain valid.

        An older layer is rewritten only once the newer layers total at least half its size, so
        write amplification is logarithmic in the table's history. Rows are sorted by key to enable
        data skipping for key filters.
        """
        sizes = [filesystem.size(self.spark, folder) for folder in folders]
        start = len(folders) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted_df = Snapshot(
            self.spark, {"tables": {table.name: folders[start:]}}
        ).read(table)
        compacted_folder = self._new_folder(f"merged-{table.name}")
        write_table(compacted_df.orderBy(*table.key), compacted_folder)
        version, latest = self._commits.latest()
        current_folders = latest["tables"][table.name]
        if current_folders[: len(folders)] == folders:
            current_folders[start : len(folders)] = [compacted_folder]
            with suppress(ConcurrentRunError):
                self._commits.append(version, latest)

    def _new_folder(self, label: str) -> str:
        return f"{self.root}/runs/{filesystem.unique_name(label)}"

    def _publish(self, run: Run) -> Snapshot:
        version, latest = self._commits.latest()
        for run_id in run.manifest["run_ids"]:
            if self._has_run(run_id, latest):
                raise ConcurrentRunError(f"Another attempt at {run_id} finished first")
        manifest = run.on_top_of(latest)
        # Archive the previous manifest by run ID so it can be looked up after it is superseded.
        for run_id in latest.get("run_ids", []):
            with suppress(FileExistsError):
                filesystem.write_text_atomically(
                    self.spark, self._receipt(run_id), json.dumps(latest)
                )
        self._commits.append(version, manifest)
        return Snapshot(self.spark, manifest)

    def _has_run(self, run_id: str, latest: Manifest) -> bool:
        is_latest = run_id in latest.get("run_ids", [])
        return is_latest or filesystem.exists(self.spark, self._receipt(run_id))

    def _receipt(self, run_id: str) -> str:
        return f"{self.root}/finished/{run_id}.json"
