"""Eras: contiguous year ranges used for table partitioning and retention."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumlake.functions.times import in_time_range

NO_ERA = "none"


@dataclass(frozen=True)
class Era:
    """The range from 1 January ``start_year`` (inclusive) to 1 January ``end_year`` (exclusive)."""

    start_year: int
    end_year: int

    @classmethod
    def parse(cls, name: str) -> Era:
        """Parse an era name such as ``2005to2010``."""
        if not (match := re.fullmatch(r"([1-9][0-9]*)to([1-9][0-9]*)", name)):
            raise ValueError(f"unknown era {name!r}; eras are named like 2005to2010")
        return cls(*map(int, match.groups()))

    @property
    def start(self) -> datetime:
        return datetime(self.start_year, 1, 1)

    @property
    def end(self) -> datetime:
        return datetime(self.end_year, 1, 1)

    @property
    def name(self) -> str:
        """The name used in directory paths, e.g. ``2005to2010``."""
        return f"{self.start_year}to{self.end_year}"

    @property
    def label(self) -> str:
        """The display label used in reports, e.g. ``2005–2010``."""
        return f"{self.start_year}–{self.end_year}"

    def holds(self, column: str) -> Column:
        return in_time_range(column, self.start, self.end)


@dataclass(frozen=True)
class Eras:
    """A sequence of contiguous eras defined by their boundary ``years``."""

    years: tuple[int, ...]

    def __post_init__(self) -> None:
        if len(self.years) < 2 or any(a >= b for a, b in pairwise(self.years)):
            raise ValueError(f"eras need two or more ascending years, got {self.years}")

    @classmethod
    def covering(cls, first_year: int, last_year: int, length: int) -> Eras:
        """Return ``length``-year eras covering these years, aligned to multiples of ``length``."""
        return cls(
            tuple(range(first_year // length * length, last_year + length + 1, length))
        )

    def __iter__(self) -> Iterator[Era]:
        return (Era(start, end) for start, end in pairwise(self.years))

    @property
    def names(self) -> list[str]:
        return [era.name for era in self]

    def named(self, name: str) -> Era:
        for era in self:
            if era.name == name:
                return era
        raise ValueError(f"unknown era {name!r}; the eras are {self.names}")

    def overlapping(self, start: datetime | None, end: datetime | None) -> list[Era]:
        """Return the eras that overlap ``[start, end)``."""
        return [
            era
            for era in self
            if (start is None or start.year < era.end_year)
            and (end is None or era.start_year <= (end - end.resolution).year)
        ]

    def value_of(self, column: str, value_fn: Callable[[Era], str]) -> Column:
        """Map the timestamp in ``column`` to ``value_fn(era)``, or null if no era contains it."""
        values_by_year = [
            value_fn(era) for era in self for _ in range(era.start_year, era.end_year)
        ]
        return F.get(
            F.split(F.lit("/".join(values_by_year)), "/"),
            F.year(column) - self.years[0],
        )

    def name_of(self, column: str) -> Column:
        return self.value_of(column, lambda era: era.name)


FIVE_YEAR_ERAS = Eras((2005, 2010, 2015, 2020, 2025))
