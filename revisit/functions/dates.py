"""Model and holdout windows, and date parsing shared by every job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_DAY_FORMAT = "yyyyMMdd"


def to_date(value) -> dt.date:
    """Accept a date, a datetime, or a ``yyyy-MM-dd`` / ``yyyyMMdd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    for fmt in ("%Y-%m-%d", "%Y%m%d"):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            pass
    raise ValueError(f"not a date: {value!r}")


def compact(day: dt.date) -> str:
    """``yyyyMMdd`` text of a date, as the catalog table stores days."""
    return to_date(day).strftime("%Y%m%d")


@dataclass(frozen=True)
class Windows:
    """A model window of ``model_days`` days followed directly by a holdout window.

    The model window is ``holdout_start - model_days <= day < holdout_start`` and the
    holdout is ``holdout_start <= day <= holdout_start + holdout_days - 1``, both ends
    included.  ``holdout_days = 0`` means no holdout.
    """

    holdout_start: dt.date
    model_days: int = 120
    holdout_days: int = 0

    def __post_init__(self):
        object.__setattr__(self, "holdout_start", to_date(self.holdout_start))
        if self.model_days < 1:
            raise ValueError("model_days must be >= 1")
        if self.holdout_days < 0:
            raise ValueError("holdout_days must be >= 0")

    @classmethod
    def ending_on(cls, run_date, model_days: int = 120, holdout_days: int = 0) -> Windows:
        """Windows whose model window ends on ``run_date`` (scoring: the run date is included)."""
        return cls(to_date(run_date) + dt.timedelta(days=1), model_days, holdout_days)

    @classmethod
    def from_today(cls, days_in_future: int, model_days: int = 120, holdout_days: int = 0, today=None) -> Windows:
        """Holdout start set as an offset from today, replacing an explicit date."""
        base = to_date(today) if today is not None else dt.date.today()
        return cls(base + dt.timedelta(days=days_in_future), model_days, holdout_days)

    @property
    def model_start(self) -> dt.date:
        return self.holdout_start - dt.timedelta(days=self.model_days)

    @property
    def model_end(self) -> dt.date:
        return self.holdout_start - dt.timedelta(days=1)

    @property
    def holdout_end(self) -> dt.date:
        """Last holdout day; the day before ``holdout_start`` when there is no holdout."""
        return self.holdout_start + dt.timedelta(days=self.holdout_days - 1)

    @property
    def extract_end(self) -> dt.date:
        """Exclusive end of the rows a summary needs (model window and holdout)."""
        return self.holdout_start + dt.timedelta(days=self.holdout_days)

    def in_model(self, day: Column) -> Column:
        return (day >= F.lit(self.model_start)) & (day < F.lit(self.holdout_start))

    def in_holdout(self, day: Column) -> Column:
        return (day >= F.lit(self.holdout_start)) & (day <= F.lit(self.holdout_end))


def parse_compact_day(text: Column) -> Column:
    """Day from ``yyyyMMdd`` text, strictly: exactly 8 digits and a real calendar date, else null."""
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, COMPACT_DAY_FORMAT))


def parse_bucket(text: Column) -> Column:
    """Sample bucket from text: a whole number in 0..99, else null."""
    value = F.when(text.rlike("^[0-9]{1,9}$"), text.try_cast("int"))
    return F.when((value >= 0) & (value <= 99), value).cast("int")
