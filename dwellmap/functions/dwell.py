"""Expressions that convert dwell time in seconds into bounded signals."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, isnan, least, lit, when

from dwellmap.functions.base import ColumnOrName, to_column

# Maximum seconds per view that count towards a score.
DWELL_CAP = 30.0

# Implicit ratings: exclusive bounds on rated card dwell time, the dwell time for the maximum
# rating, seconds per rating point, and the sentinel for an unrated view.
RATED_SECONDS = (1.0, 60.0)
TOP_RATING_SECONDS = 20.0
SECONDS_PER_RATING_POINT = 4.0
UNRATED = -1.0

# Document weights: the dwell time cap and the seconds per weight increment.
WEIGHT_CAP_SECONDS = 100.0
SECONDS_PER_WEIGHT_STEP = 8.0


def clamp_dwell(dwell: ColumnOrName, cap: float = DWELL_CAP) -> Column:
    """Clamp dwell time to ``[0, cap]``. Null and NaN are preserved rather than capped."""
    dwell = to_column(dwell)
    return (
        when(dwell < 0, 0.0).when((dwell > cap) & ~isnan(dwell), cap).otherwise(dwell)
    )


def is_rated(card_time: ColumnOrName) -> Column:
    """Return whether card dwell time is in the rated range, excluding swipes and idle screens."""
    card_time = to_column(card_time)
    return (card_time > RATED_SECONDS[0]) & (card_time < RATED_SECONDS[1])


def dwell_rating(card_time: ColumnOrName) -> Column:
    """Convert card dwell time to an implicit rating of up to 5, or -1 outside the rated range."""
    rating = least(card_time, lit(TOP_RATING_SECONDS)) / SECONDS_PER_RATING_POINT
    return when(is_rated(card_time), rating).otherwise(UNRATED)


def dwell_weight(dwell: ColumnOrName) -> Column:
    """Return a view's term frequency multiplier (1 to 13) for a weighted document."""
    return floor(clamp_dwell(dwell, WEIGHT_CAP_SECONDS) / SECONDS_PER_WEIGHT_STEP) + 1
