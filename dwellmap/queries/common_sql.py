"""DuckDB SQL fragments shared by the reference queries."""

RUN_TIME = "TIMESTAMP '2019-07-12 12:00:00'"

ITEM_ID = "split_part(hash_id, '-', 1)"

CLAMPED_DWELL = "greatest(least(dwell, 30), 0)"

SCORE = "CASE WHEN view_count > 1 THEN dwell_sum / view_count END AS score"

READS = f"""
SELECT *, {ITEM_ID} AS item_id
FROM dwell_events
WHERE device_id IS NOT NULL AND hash_id IS NOT NULL AND isfinite(overall_time_spent)
"""

ALL_VIEWS = f"""
SELECT device_id, item_id, max(overall_time_spent) AS dwell FROM ({READS}) GROUP BY ALL
"""

LATEST_ARTICLES = f"""
SELECT *, {ITEM_ID} AS item_id
FROM articles
WHERE hash_id IN (SELECT max(hash_id) FROM articles GROUP BY {ITEM_ID})
"""

DEVICE_HASH = """(
    (list_reduce(
        list_prepend(0::BIGINT, [ord(c)::BIGINT FOR c IN string_split(device_id, '') IF c != '']),
        lambda total, code: (31 * total + code) % 4294967296
    ) + 2147483648) % 4294967296 - 2147483648
)"""


def round_half_even_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Build a SQL expression that divides two integers with exact half-even rounding."""
    dividend = f"(({numerator}) * {10**decimals})::BIGINT"
    divisor = f"nullif({denominator}, 0)::BIGINT"
    quotient = f"({dividend} // {divisor})"
    return f"({quotient} + (2 * ({dividend} % {divisor}) + {quotient} % 2 > {divisor})::INT) / {10**decimals}"


def engaged(views_sql: str) -> str:
    """Build SQL that filters to engaged views and adds their engagement threshold."""
    return f"""
    SELECT *, 2.5 * (7 + sum(dwell) OVER item) / (1 + count(*) OVER item) AS threshold
    FROM ({views_sql})
    WINDOW item AS (PARTITION BY item_id)
    QUALIFY dwell > threshold
    """
