"""Regular time grids: steps of a fixed size counted from an origin."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _to_micros(t) -> int:
    if isinstance(t, (int,)):
        return int(t)
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * MICROS + delta.microseconds


@dataclass(frozen=True)
class TimeGrid:
    """Steps ``origin + k * step_seconds`` for k = 0 .. n_steps - 1.

    ``start`` and ``end`` are UTC times (ISO text or datetimes); the grid includes
    both ends when ``end - start`` is a whole number of steps.
    """

    start: object
    end: object
    step_seconds: int = 15

    @property
    def origin_us(self) -> int:
        return _to_micros(self.start)

    @property
    def end_us(self) -> int:
        return _to_micros(self.end)

    @property
    def step_us(self) -> int:
        return int(self.step_seconds * MICROS)

    @property
    def n_steps(self) -> int:
        return (self.end_us - self.origin_us) // self.step_us + 1

    def index(self, ts) -> Column:
        return step_index(ts, self.origin_us, self.step_us)

    def time(self, k) -> Column:
        return step_time(k, self.origin_us, self.step_us)

    def contains(self, ts) -> Column:
        return on_grid(ts, self.origin_us, self.step_us)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def step_index(ts, origin_us: int, step_us: int) -> Column:
    """floor((ts - origin) / step) as a long."""
    return F.floor((F.unix_micros(_col(ts)) - F.lit(origin_us)) / F.lit(step_us)).cast("long")


def step_time(k, origin_us: int, step_us: int) -> Column:
    """Timestamp of step k."""
    return F.timestamp_micros(F.lit(origin_us) + _col(k).cast("long") * F.lit(step_us))


def on_grid(ts, origin_us: int, step_us: int) -> Column:
    """True when ts is the origin plus a whole number of steps."""
    return F.pmod(F.unix_micros(_col(ts)) - F.lit(origin_us), F.lit(step_us)) == 0
