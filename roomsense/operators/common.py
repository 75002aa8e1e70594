"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_bucket(ts, seconds: int) -> Column:
    """Integer bucket of a timestamp: whole ``seconds``-long slices since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("long")


def seconds_between(later, earlier) -> Column:
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)


def order_key(*cols) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
