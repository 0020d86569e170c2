"""Cohorts: fixed lists of devices that an experiment trains on."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from dwellmap import filesystem
from dwellmap.functions.ids import is_present

# Name of the device ID column in a cohort file.
DEVICE_COLUMN = "deviceId"

# RFC 4180, as written by spreadsheets and pandas: doubled quotes and multiline quoted fields.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}


def cohort_path(folder: str, name: str, extension: str = "parquet") -> str:
    """Return a cohort's path under ``folder``, URL-encoding its name."""
    return f"{folder}/cohort-{quote(name, safe='')}.{extension}"


def read_cohort(spark: SparkSession, path: str) -> DataFrame:
    """Read ``device_id`` from a CSV or Parquet cohort, without cleaning or deduplication.

    IDs are read as strings. Other columns are ignored, but all CSV files must have the same header.
    """
    is_csv = path.endswith((".csv", ".csv.gz")) or filesystem.glob(
        spark, f"{path}/*.csv*"
    )
    reader = spark.read.format("parquet")
    if is_csv:
        reader = spark.read.format("csv").options(**CSV_OPTIONS, enforceSchema=False)
    columns = reader.load(path).columns
    if DEVICE_COLUMN not in columns:
        raise ValueError(
            f"The cohort at {path} has no {DEVICE_COLUMN} column, only {columns}"
        )
    # Spark generates names for unnamed columns, such as the index that pandas writes.
    names = ["" if name == f"_c{index}" else name for index, name in enumerate(columns)]
    schema = StructType([StructField(name, StringType()) for name in names])
    return (
        reader.schema(schema).load(path).select(col(DEVICE_COLUMN).alias("device_id"))
    )


def write_cohort(df: DataFrame, path: str) -> None:
    """Write the distinct device IDs in ``df`` as a new cohort. Never overwrite an existing one."""
    devices = df.where(is_present("device_id")).select(
        col("device_id").alias(DEVICE_COLUMN)
    )
    devices.distinct().write.parquet(path)
