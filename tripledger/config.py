"""Business parameters shared across jobs."""

from __future__ import annotations

from calendar import MONDAY, THURSDAY
from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"a period must end after it starts: {self.start} to {self.end}"
            )

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        """Return the period covering one calendar month."""
        return cls(date(year, month, 1), date(year + month // 12, month % 12 + 1, 1))

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.end - self.start).days

    def dates(self) -> list[date]:
        """Return all dates in the period, in ascending order."""
        return [self.start + timedelta(days=offset) for offset in range(self.days)]

    def holds(self, column: str) -> str:
        """Return a SQL predicate testing whether a date or wall-clock time is in the period.

        The predicate evaluates to null for null input.
        """
        return f"({column} >= '{self.start}' AND {column} < '{self.end}')"


@dataclass(frozen=True)
class Calendar:
    """The date range and holidays of the date dimension."""

    period: Period
    holidays: tuple[date, ...]

    @classmethod
    def federal(cls, period: Period) -> Calendar:
        """Build a calendar with the US federal holidays in the period.

        Uses actual rather than observed dates, since that is when demand shifts.
        """
        holidays = (
            (
                day
                if weekday is None
                else day + timedelta(days=(weekday - day.weekday()) % 7)
            )
            for year in range(period.start.year, period.end.year + 1)
            for month, earliest_day, weekday in _FEDERAL_HOLIDAYS
            for day in [date(year, month, earliest_day)]
        )
        return cls(
            period, tuple(day for day in holidays if period.start <= day < period.end)
        )

    def joined(self, other: Calendar) -> Calendar:
        """Merge the dates and holidays of two calendars, filling any gap between them."""
        first, second = self.period, other.period
        merged_period = Period(
            min(first.start, second.start), max(first.end, second.end)
        )
        return Calendar(merged_period, tuple(sorted({*self.holidays, *other.holidays})))


# The months that the trip files are declared to cover.
DECLARED_PERIOD = Period(date(2024, 1, 1), date(2024, 4, 1))

# US federal holidays as (month, day, weekday). The date is fixed if weekday is None; otherwise
# the holiday falls on the first such weekday on or after that date.
_FEDERAL_HOLIDAYS = (
    (1, 1, None),
    (1, 15, MONDAY),
    (2, 15, MONDAY),
    (5, 25, MONDAY),
    (6, 19, None),
    (7, 4, None),
    (9, 1, MONDAY),
    (10, 8, MONDAY),
    (11, 11, None),
    (11, 22, THURSDAY),
    (12, 25, None),
)

CALENDAR_2024 = Calendar.federal(Period(date(2024, 1, 1), date(2025, 1, 1)))
HOLIDAYS = CALENDAR_2024.holidays

# Distances above this threshold are treated as meter faults, even if Silver keeps the trip.
CORRUPT_DISTANCE_MILES = 100


@dataclass(frozen=True)
class SilverPolicy:
    """Data quality limits that determine whether a trip is kept, flagged or quarantined.

    A pickup is in period if it falls within ``period`` or any of ``later_periods``.
    """

    max_minutes: int = 720
    max_miles: int = 200
    documented_vendors: tuple[int, ...] = (1, 2)
    period: Period = DECLARED_PERIOD
    later_periods: tuple[Period, ...] = ()

    @property
    def periods(self) -> tuple[Period, ...]:
        """All periods that the files are declared to cover."""
        return self.period, *self.later_periods

    def to_plain(self) -> dict:
        """Serialize the policy to a JSON-compatible dict."""
        return {
            "max_minutes": self.max_minutes,
            "max_miles": self.max_miles,
            "vendors": list(self.documented_vendors),
            "periods": [
                [str(period.start), str(period.end)] for period in self.periods
            ],
        }

    @classmethod
    def from_plain(cls, data: dict) -> SilverPolicy:
        """Deserialize a policy from the output of :meth:`to_plain`."""
        period, *later_periods = (
            Period(*map(date.fromisoformat, bounds)) for bounds in data["periods"]
        )
        limits = data["max_minutes"], data["max_miles"]
        return cls(*limits, tuple(data["vendors"]), period, tuple(later_periods))


DEFAULT_POLICY = SilverPolicy()
