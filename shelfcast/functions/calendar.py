"""Planning calendar utilities. Weeks start on Monday and are identified by their start date."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    lit,
    sequence,
    sin,
    to_date,
    trunc,
    weekofyear,
    when,
)

WEEKS_PER_YEAR = 52
RECENT_WEEKS = 13
HORIZON_WEEKS = 8

_ZERO_TOLERANCE = 1e-9


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(date_col), "week")


def add_weeks(week: Column | str, num_weeks: Column | int) -> Column:
    """Add ``num_weeks`` weeks to a date."""
    return date_add(week, num_weeks * 7)


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole weeks between two Mondays."""
    return floor(datediff(end, start) / 7)


def seasonal_wave(
    week: Column | str, period: int = WEEKS_PER_YEAR
) -> tuple[Column, Column]:
    """Return the cyclical (sine, cosine) encoding of the ISO week, rounding near-zero floating-point noise to 0."""
    angle = weekofyear(week) * (2 * math.pi) / period

    def snap_to_zero(value: Column) -> Column:
        return when(F.abs(value) <= _ZERO_TOLERANCE, 0.0).otherwise(value)

    return snap_to_zero(sin(angle)), snap_to_zero(cos(angle))


def require_mondays(*days: date) -> None:
    """Raise ``ValueError`` if any date is not a Monday."""
    non_mondays = [day.isoformat() for day in days if day.weekday() != 0]
    if non_mondays:
        raise ValueError(
            f"A week is named by its Monday, and these are not Mondays: {', '.join(non_mondays)}"
        )


@dataclass(frozen=True)
class WeekSpan:
    """An inclusive range of weeks from ``first`` to ``last``; empty if ``last`` is before ``first``.

    Jobs compute the span of weeks they need and filter sales by it before any shuffle.
    """

    first: date
    last: date

    def __post_init__(self) -> None:
        require_mondays(self.first, self.last)

    @classmethod
    def after(cls, week: date, num_weeks: int) -> WeekSpan:
        """Create a span of the ``num_weeks`` weeks after ``week``."""
        return cls(week + timedelta(weeks=1), week + timedelta(weeks=num_weeks))

    @classmethod
    def ending(cls, week: date, num_weeks: int) -> WeekSpan:
        """Create a span of the ``num_weeks`` weeks up to and including ``week``."""
        return cls(week - timedelta(weeks=num_weeks - 1), week)

    def __len__(self) -> int:
        return max(0, (self.last - self.first).days // 7 + 1)

    def __and__(self, other: WeekSpan) -> WeekSpan:
        return WeekSpan(max(self.first, other.first), min(self.last, other.last))

    def tail(self, num_weeks: int) -> WeekSpan:
        """Return the last ``num_weeks`` weeks, or the whole span if it is shorter."""
        return self & WeekSpan.ending(self.last, num_weeks)

    def through(self, week: date) -> WeekSpan:
        """Return the part of the span up to and including ``week``."""
        return self & WeekSpan(self.first, week)

    def since(self, week: date) -> WeekSpan:
        """Return the part of the span from ``week`` onward."""
        return self & WeekSpan(week, self.last)

    def shift(self, num_weeks: int) -> WeekSpan:
        """Return the span shifted forward by ``num_weeks`` weeks."""
        return WeekSpan(
            self.first + timedelta(weeks=num_weeks),
            self.last + timedelta(weeks=num_weeks),
        )

    def following(self, num_weeks: int) -> WeekSpan:
        """Return the ``num_weeks`` weeks after this span, or an empty span if this one is empty."""
        return WeekSpan.after(self.last, num_weeks if self else 0)

    def holds(self, column: str = "week_start") -> Column:
        """Check whether a date or timestamp column is in the span, using a plain range to allow predicate pushdown."""
        return (col(column) >= self.first) & (
            col(column) < self.last + timedelta(weeks=1)
        )


NO_WEEKS = WeekSpan.after(date(2001, 1, 1), 0)


def week_spine(span: WeekSpan) -> Column:
    """Generate one row per Monday in the span, for use in a ``select``."""
    if not span:
        return explode(array().cast("array<date>"))
    return explode_weeks(lit(span.first), lit(span.last))


def explode_weeks(first: Column, last: Column) -> Column:
    """Generate one row per Monday from ``first`` to ``last``, for use in a ``select``."""
    return explode(sequence(first, last, expr("INTERVAL 7 DAYS")))
