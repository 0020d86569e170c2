"""Parse state from a document database export: JSON Lines with one document per device or item.

    vectors   {"_id": "d1", "vector": [0.25, {"$numberDouble": "NaN"}]}
    clusters  {"_id": "d1", "cluster": 3, "updatedAt": {"$date": "2019-07-12T09:00:00Z"}}
    stats     {"_id": "k1", "tSpent": {"3": [41.5, 4]}}
    scores    {"_id": "k1", "tSpent": {"3": 10.375}, "updatedAt": {"$date": "..."}}

Numbers may be plain or use Extended JSON wrappers, so each field is parsed as a variant and then
validated against its expected type. Unknown fields are ignored.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    expr,
    forall,
    get,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_values,
    regexp_extract,
    schema_of_variant,
    struct,
    timestamp_micros,
    transform,
    transform_values,
    try_multiply,
    try_parse_json,
    try_variant_get,
    when,
)

from dwellmap.functions.base import prevent_inlining
from dwellmap.functions.log_json import IS_SINGLE_JSON_VALUE
from dwellmap.functions.times import from_instant
from dwellmap.sources import state
from dwellmap.sources.state import StateTable

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?\z"
)


@dataclass(frozen=True)
class _FieldParser:
    """A parser for a JSON value, with an optional custom type check."""

    read: Callable[[Column], Column]
    check: Callable[[Column], Column] | None = None

    def fits(self, value: Column) -> Column:
        return (
            self.check(value).eqNullSafe(True)
            if self.check
            else self.read(value).isNotNull()
        )


def _has_type(value: Column, *prefixes: str) -> Column:
    return schema_of_variant(value).rlike(f"^({'|'.join(prefixes)})")


def _get_field(value: Column, name: str, data_type: str = "variant") -> Column:
    return try_variant_get(value, f'$["{name}"]', data_type)


def _cast_variant(value: Column, data_type: str) -> Column:
    return try_variant_get(value, "$", data_type)


def _text(value: Column) -> Column:
    return when(_has_type(value, "STRING"), _cast_variant(value, "string"))


def _unwrap_number(value: Column) -> Column:
    wrapper_keys = ("$numberDouble", "$numberLong", "$numberInt")
    return coalesce(*(_get_field(value, key, "string") for key in wrapper_keys))


def _parse_double(value: Column) -> Column:
    is_numeric = _has_type(value, "BIGINT", "DOUBLE", "DECIMAL")
    return (
        when(is_numeric, _cast_variant(value, "string"))
        .otherwise(_unwrap_number(value))
        .try_cast("double")
    )


def _parse_integer(value: Column) -> Column:
    integer = coalesce(
        _unwrap_number(value).try_cast("bigint"), _cast_variant(value, "bigint")
    )
    return when(integer == _parse_double(value), integer)


def _parse_timestamp(value: Column) -> Column:
    date_field = _get_field(value, "$date")
    text = when(_text(date_field).rlike(_ISO_TIMESTAMP_PATTERN), _text(date_field))
    utc_text = when(
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2) == "", concat(text, lit("Z"))
    )
    micros = try_multiply(_parse_integer(date_field), lit(1000))
    instant = coalesce(
        utc_text.otherwise(text).try_cast("timestamp"), timestamp_micros(micros)
    )
    return from_instant(instant)


def _as_array(value: Column) -> Column:
    return _cast_variant(value, "array<variant>")


def _as_map(value: Column) -> Column:
    return _cast_variant(value, "map<string, variant>")


def _is_number_or_null(value: Column) -> Column:
    return is_variant_null(value) | _parse_double(value).isNotNull()


def _parse_cells(value: Column) -> Column:
    """Parse a ``{cluster: [sum, count]}`` map into cells. Invalid entries produce null fields."""

    def parse_cell(entry: Column) -> Column:
        cluster_no = entry["key"].try_cast("int")
        pair = _as_array(entry["value"])
        is_valid = (cluster_no.cast("string") == entry["key"]) & (array_size(pair) == 2)
        return struct(
            when(is_valid, cluster_no).alias("cluster_no"),
            _parse_double(get(pair, 0)).alias("dwell_sum"),
            _parse_integer(get(pair, 1)).alias("view_count"),
        )

    return transform(map_entries(_as_map(value)), parse_cell)


def _is_complete_cell(cell: Column) -> Column:
    return (cell["dwell_sum"] + cell["cluster_no"] + cell["view_count"]).isNotNull()


_TIMESTAMP_PARSER = _FieldParser(_parse_timestamp)
_CLUSTER_PARSER = _FieldParser(lambda value: _parse_integer(value).try_cast("int"))
_CELLS_PARSER = _FieldParser(
    _parse_cells, lambda value: forall(_parse_cells(value), _is_complete_cell)
)
_VECTOR_PARSER = _FieldParser(
    lambda value: transform(_as_array(value), _parse_double),
    lambda value: is_variant_null(value) | forall(_as_array(value), _is_number_or_null),
)
_SCORES_PARSER = _FieldParser(
    lambda value: transform_values(
        _as_map(value), lambda _, score: _parse_double(score)
    ),
    lambda value: forall(map_values(_as_map(value)), _is_number_or_null),
)

# Maps each table's non-key columns to their source JSON field and parser.
_FIELDS_BY_TABLE = {
    state.DEVICE_VECTORS: {"vector": ("vector", _VECTOR_PARSER)},
    state.ARTICLE_VECTORS: {"vector": ("vector", _VECTOR_PARSER)},
    state.DEVICE_CLUSTERS: {
        "cluster_no": ("cluster", _CLUSTER_PARSER),
        "updated_at": ("updatedAt", _TIMESTAMP_PARSER),
    },
    state.ARTICLE_STATS: {"cells": ("tSpent", _CELLS_PARSER)},
    state.ARTICLE_SCORES: {
        "scores": ("tSpent", _SCORES_PARSER),
        "updated_at": ("updatedAt", _TIMESTAMP_PARSER),
    },
}


def read_documents(spark: SparkSession, path: str, table: StateTable) -> DataFrame:
    """Parse the distinct non-blank lines of an export, setting ``fault`` on invalid documents.

    ``fault`` is ``malformed``, ``bad_member`` or, for conflicting documents with the same ID,
    ``repeated_id``. ``raw_line`` is retained only for invalid documents.
    """
    (key,) = table.key
    fields = {key: ("_id", _FieldParser(_text)), **_FIELDS_BY_TABLE[table]}
    lines = spark.read.schema("raw_line string").text(path, lineSep="\n")
    lines = lines.where(col("raw_line").rlike(r"\S")).distinct()
    parsed_json = when(expr(IS_SINGLE_JSON_VALUE), try_parse_json("raw_line"))
    documents = lines.withColumn("document", prevent_inlining(parsed_json)).withColumns(
        {
            name: _get_field(col("document"), field)
            for name, (field, _) in fields.items()
        }
    )
    all_valid = reduce(
        and_, (parser.fits(col(name)) for name, (_, parser) in fields.items())
    )
    fault = when(isnull("document"), "malformed").when(~all_valid, "bad_member")
    parsed_df = documents.select(
        "raw_line",
        fault.alias("fault"),
        *(parser.read(col(name)).alias(name) for name, (_, parser) in fields.items()),
    )
    dedup_key = when(isnull("fault"), col(key)).otherwise(col("raw_line"))
    duplicate_fault = when(
        count("*").over(Window.partitionBy("fault", dedup_key)) > 1, "repeated_id"
    )
    validated_df = parsed_df.withColumn("fault", coalesce("fault", duplicate_fault))
    return validated_df.withColumn(
        "raw_line", when(isnotnull("fault"), col("raw_line"))
    )


def to_state_rows(documents: DataFrame) -> DataFrame:
    """Convert the valid documents from ``read_documents`` to state table rows."""
    valid_df = documents.where("fault IS NULL").drop("fault", "raw_line")
    return (
        valid_df.select("*", inline("cells")).drop("cells")
        if "cells" in valid_df.columns
        else valid_df
    )
