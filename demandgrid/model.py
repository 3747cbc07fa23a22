"""Column names, periods and schemas shared by every job.

Sales facts are long and sparse: one row per store (``Loc``), product (``Sku``),
day (``Fecha``) and units sold (``Uni``), keys may repeat and days may be absent.
Column names are the ones the retail extracts use; every operator takes them
from here so callers with other names can pass their own ``Columns``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import types as T


@dataclass(frozen=True)
class Columns:
    """Names of the four sales columns."""

    store: str = "Loc"
    product: str = "Sku"
    day: str = "Fecha"
    units: str = "Uni"


SALES = Columns()


@dataclass(frozen=True)
class Period:
    """A named closed range of days, both ends included."""

    name: str
    start: date
    end: date

    def __post_init__(self) -> None:
        start, end = _as_date(self.start), _as_date(self.end)
        object.__setattr__(self, "start", start)
        object.__setattr__(self, "end", end)
        if start > end:
            raise ValueError(f"period {self.name!r} starts {start} after it ends {end}")

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def dates(self) -> list[date]:
        return [self.start + timedelta(days=i) for i in range(self.days)]


def _as_date(value: date | str) -> date:
    if isinstance(value, str):
        return date.fromisoformat(value)
    return value


# The training and test periods of the weekly demand samples: 52 weeks of training
# from Monday 2023-02-20, then 12 test weeks from Monday 2024-02-19.
TRAIN = Period("train", date(2023, 2, 20), date(2024, 2, 18))
TEST = Period("test", date(2024, 2, 19), date(2024, 5, 12))

# Schema of the pipe-delimited sales extract (store, product, day, units).
SALES_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("Loc", T.LongType()),
        T.StructField("Sku", T.LongType()),
        T.StructField("Fecha", T.DateType()),
        T.StructField("Uni", T.LongType()),
    ]
)

# The four field names a sales extract header must carry, in any order.
EXTRACT_FIELDS = ("Loc", "Sku", "Fecha", "Uni")
