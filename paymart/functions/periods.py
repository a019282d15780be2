"""Helpers for YYYYMM periods and period ranges."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INT_MAX = 2**31 - 1


@dataclass(frozen=True)
class Scope:
    """An inclusive range of periods.

    Periods are compared lexicographically, so a malformed one such as 202313 or 20237 can be in scope. It then
    shows up in the quality reports instead of having its payments silently dropped from the totals.
    """

    first: str
    last: str

    def __post_init__(self) -> None:
        for bound in (self.first, self.last):
            if not re.fullmatch(r"[1-9][0-9]{3}(0[1-9]|1[0-2])", bound):
                raise ValueError(f"{bound!r} is not a month written as YYYYMM")
        if self.first > self.last:
            raise ValueError(
                f"the scope starts at {self.first}, after its end at {self.last}"
            )

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"

    @classmethod
    def month(cls, period: str) -> Scope:
        """Create a scope covering a single month."""
        return cls(period, period)

    @classmethod
    def year(cls, year: int) -> Scope:
        """Create a scope covering a calendar year."""
        return cls(f"{year}01", f"{year}12")

    @property
    def month_count(self) -> int:
        """The number of calendar months in the scope."""
        years = int(self.last[:4]) - int(self.first[:4])
        return 12 * years + int(self.last[4:]) - int(self.first[4:]) + 1

    def contains(self, period: Column) -> Column:
        """Check whether a period string is in scope. Returns null for a null period."""
        return period.between(self.first, self.last)

    def filter(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to the rows in scope. Integer columns are compared without a cast to allow predicate pushdown."""
        if dict(df.dtypes).get(column) != "int":
            return df.where(self.contains(F.col(column).cast("string")))
        ranges = self.integer_ranges()
        return df.where(
            " OR ".join(
                f"(`{column}` >= {low} AND `{column}` <= {high})"
                for low, high in ranges
            )
        )

    def integer_ranges(self) -> list[tuple[int, int]]:
        """Return the 32-bit integers whose string form is in scope, as one inclusive range per digit count."""
        width = len(self.first)
        first, last = int(self.first), int(self.last)
        # A string sorts after its prefixes and before any longer string that starts with it.
        shorter = [
            (int(self.first[:digits]) + 1, int(self.last[:digits]))
            for digits in range(1, width)
        ]
        longer = [
            (first * 10**extra, min(last * 10**extra - 1, _INT_MAX))
            for extra in range(1, 11 - width)
        ]
        return [
            (low, high)
            for low, high in [(first, last), *shorter, *longer]
            if low <= high
        ]


def has_period_format(period: Column) -> Column:
    """Check whether the period is exactly six digits, without validating the month."""
    return period.rlike(r"\A[0-9]{6}\z")


def is_calendar_month(period: Column) -> Column:
    """Check whether the period is six digits ending in 01 to 12."""
    return period.rlike(r"\A[0-9]{4}(?:0[1-9]|1[0-2])\z")


def year_of(period: Column) -> Column:
    """Extract the year (characters 1 to 4) as an integer."""
    return F.substring(period, 1, 4).try_cast("int")


def month_of(period: Column) -> Column:
    """Extract the month (characters 5 and 6) as an integer, or null if it is missing."""
    return F.substring(period, 5, 2).try_cast("int")


def quarter_of(period: Column) -> Column:
    """Return the quarter of `month_of`. Invalid months stay visible: month 13 maps to quarter 5."""
    return F.ceil(month_of(period) / 3).cast("int")


def month_number(period: Column) -> Column:
    """Return the number of months since January of year 0, so that consecutive calendar months differ by one."""
    return year_of(period) * 12 + month_of(period) - 1


def period_of(month_index: Column) -> Column:
    """Format a `month_number` as a YYYYMM string."""
    return F.format_string("%04d%02d", F.floor(month_index / 12), month_index % 12 + 1)


def first_day(period: Column) -> Column:
    """Return the first day of a calendar month as a date."""
    return F.make_date(year_of(period), month_of(period), F.lit(1))
