"""Read the app's tables from a single folder, in the layout delivered to analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dwellmap import filesystem, schemas
from dwellmap.operators.keyed import lookup
from dwellmap.runtime import prepare_session, new_scratch_path
from dwellmap.sources.catalog import (
    read_catalog,
    read_catalog_export,
    read_lemma_forms,
    read_stop_words,
)
from dwellmap.sources.cohorts import cohort_path, read_cohort
from dwellmap.sources.events import EventFolders, EventSource, EventTable
from dwellmap.sources.raw_log import LogFolders, LogSource, LogTable
from dwellmap.sources.state import SERVING_TABLES, StateStore, StateTable


def open_events(
    spark: SparkSession, path: str, records_app: bool = True
) -> EventTable | EventFolders:
    """Open events as a table if ``path`` ends in ``.parquet``, otherwise as daily folders."""
    if path.endswith(".parquet"):
        return EventTable(spark, path, records_app)
    return EventFolders(spark, path)


def open_log(spark: SparkSession, path: str) -> LogSource:
    """Open the raw log as a table if ``path`` ends in ``.parquet``, otherwise as hourly folders."""
    return (
        LogTable(spark, path) if path.endswith(".parquet") else LogFolders(spark, path)
    )


def open_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog as a JSON export if ``path`` ends in ``.json``, otherwise as Parquet."""
    return (
        read_catalog_export(spark, path)
        if path.endswith(".json")
        else read_catalog(spark, path)
    )


class Tables:
    """Read-only access to a folder of tables, each stored as ``<name>.parquet``.

    ``dwell_events``, ``legacy_events`` and ``raw_log`` may instead use the app's date-partitioned
    layout, under the name without an extension. A cohort may be stored as ``cohort-<name>.csv``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare_session(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named Parquet table."""
        return f"{self.folder}/{name}.parquet"

    @property
    def events(self) -> EventSource:
        return open_events(self.spark, self._folders_or_table("dwell_events"))

    @property
    def legacy_events(self) -> EventSource:
        return open_events(
            self.spark, self._folders_or_table("legacy_events"), records_app=False
        )

    @property
    def log(self) -> LogSource:
        return open_log(self.spark, self._folders_or_table("raw_log"))

    @property
    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.path("articles"))

    @property
    def article_mixtures(self) -> DataFrame:
        reader = self.spark.read.schema(schemas.ARTICLE_MIXTURES)
        return reader.parquet(self.path("article_mixtures"))

    @property
    def lemma_forms(self) -> DataFrame:
        return read_lemma_forms(self.spark, self.path("lemma_forms"))

    @property
    def cohort_listings(self) -> DataFrame:
        return self.spark.read.schema(schemas.COHORT_LISTINGS).parquet(
            self.path("cohort_devices")
        )

    def stop_words(self, list_name: str) -> DataFrame:
        """Read the named stop word list."""
        return read_stop_words(self.spark, self.path("stop_words"), list_name)

    def cohort(self, name: str) -> DataFrame:
        """Read the device IDs in the named cohort."""
        cohort_paths = filesystem.glob(
            self.spark, cohort_path(self.folder, name, "{csv,parquet}")
        )
        if cohort_paths:
            return read_cohort(self.spark, cohort_paths[0])
        return self.cohort_listings.where(col("cohort") == name).select("device_id")

    def stored(self, table: StateTable, keys: DataFrame | None = None) -> DataFrame:
        """Read a state table written by earlier runs, optionally filtered to ``keys``."""
        state_df = self.spark.read.schema(table.schema).parquet(self.path(table.name))
        return lookup(state_df, keys, table.key)

    def trial_state(self) -> StateStore:
        """Create a writable state store in scratch space, initialized from the stored tables."""
        store = self.empty_state()
        store.adopt(
            {table: self.path(table.name) for table in SERVING_TABLES},
            check_columns=False,
        )
        return store

    def empty_state(self) -> StateStore:
        """Create an empty state store in scratch space."""
        return StateStore(self.spark, new_scratch_path(self.spark, "state"))

    def _folders_or_table(self, name: str) -> str:
        partition_root = f"{self.folder}/{name}"
        has_table = filesystem.exists(self.spark, self.path(name))
        return self.path(name) if has_table else partition_root
