"""Validation predicates and helpers for ids, ratings and timestamps."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: half a star to five stars.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

DAY_SECONDS = 86_400
WEEK_SECONDS = 7 * DAY_SECONDS


def all_not_null(*col_names: str) -> Column:
    return reduce(
        operator.and_, (F.col(col_name).isNotNull() for col_name in col_names)
    )


def is_finite(col_name: str) -> Column:
    """Check whether a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(F.col(col_name)) < float("inf")


def is_rate_event() -> Column:
    """Check whether a rating feed row is a ``rate`` event, as opposed to a delete or any other operation."""
    return F.col("op") == "rate"


def week_start(ts: Column) -> Column:
    """Truncate an epoch-seconds timestamp to the Monday of its UTC week, regardless of the session time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(ts / DAY_SECONDS).cast("int")), "week")
