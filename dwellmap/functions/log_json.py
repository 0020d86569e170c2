"""SQL expressions for strict JSON parsing of the log's ``raw_line`` column.

Nearly all lines match the declared schema and are parsed once. Spark's parser mishandles the
rest: it ignores trailing text after the first value, drops an entire array if one element has the
wrong type, and keeps the earlier value if a duplicate key has the wrong type. Those lines
therefore fall back to field-by-field parsing.
"""

# Schema of a batch array element. Dwell time is read as a string because some clients quote it.
PROPERTIES_SCHEMA = "struct<deviceId: string, hashId: string, timeSpent: string>"
ENTRY_SCHEMA = f"struct<event: string, properties: {PROPERTIES_SCHEMA}>"

# A sentinel is appended to each line, which is complete only if the sentinel parses at the
# expected position. Its value is the line's checksum, which the line itself cannot contain.
_SENTINEL_FIELD = "end_of_log_line"
_LINE_CHECKSUM = "md5(coalesce(raw_line, ''))"

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'misfit')"""


def _from_json_sql(json_expr: str, schema: str) -> str:
    return f"from_json({json_expr}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _json_field_sql(json_expr: str, name: str, schema: str) -> str:
    """Build SQL for a JSON field's last occurrence, yielding null if it has the wrong type."""
    typed_value = f"{_from_json_sql(json_expr, f'{name} {schema}')}.{name}"
    last_value = f"{_from_json_sql(json_expr, f'{name} string')}.{name}"
    return (
        f"if({typed_value} = {_from_json_sql(last_value, schema)}, {typed_value}, NULL)"
    )


# Must be aliased as ``parsed``, which the expressions below reference.
PARSED = _from_json_sql(
    f"""concat('{{"framed_line":[', raw_line, ',{{"{_SENTINEL_FIELD}":"', {_LINE_CHECKSUM}, '"}}]}}')""",
    f"framed_line array<struct<batch: array<{ENTRY_SCHEMA}>, {_SENTINEL_FIELD}: string>>, misfit string",
)

_MATCHES_SCHEMA = f"(parsed.misfit IS NULL AND get(parsed.framed_line, 1).{_SENTINEL_FIELD} <=> {_LINE_CHECKSUM})"

_AS_ANY_VALUE = _from_json_sql(
    f"""concat('[', raw_line, ',"', {_LINE_CHECKSUM}, '"]')""", "array<string>"
)

# True if the whole line is exactly one JSON value.
IS_SINGLE_JSON_VALUE = f"get({_AS_ANY_VALUE}, 1) <=> {_LINE_CHECKSUM}"

# The same check, without reparsing lines that match the schema. Must be aliased as ``well_formed``.
WELL_FORMED = f"{_MATCHES_SCHEMA} OR {IS_SINGLE_JSON_VALUE}"

# Read as text, a JSON-encoded string looks like an object. The variant type distinguishes them.
_FALLBACK_BATCH = f"""zip_with(
    {_json_field_sql("raw_line", "batch", "array<string>")},
    coalesce(try_variant_get(try_parse_json(raw_line), '$.batch', 'array<variant>'), array()),
    (text, value) -> if(schema_of_variant(value) <=> 'STRING', NULL, named_struct(
        'event', {_from_json_sql("text", "event string")}.event,
        'properties', {_json_field_sql("text", "properties", PROPERTIES_SCHEMA)})))"""

# The line's batch entries, or null if the line is malformed or has no batch array.
BATCH = f"""CASE
    WHEN {_MATCHES_SCHEMA} THEN parsed.framed_line[0].batch
    WHEN well_formed THEN {_FALLBACK_BATCH}
END"""
