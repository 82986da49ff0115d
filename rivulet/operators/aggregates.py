"""Grouping helpers shared by the marts and analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def combine_on_keys(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge aggregates that share group keys into one row per group.

    Each frame holds the keys plus its own metrics.  Rows are unioned and
    grouped again, which keeps NULL keys together (a join would need
    null-safe conditions) and shuffles only already-aggregated rows.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    metrics = [c for c in out.columns if c not in keys]
    return out.groupBy(*keys).agg(*[F.max(c).alias(c) for c in metrics])


def percent_change_from_previous(value: str, partition: Sequence[str], order: str) -> Column:
    """``(x - prev) * 100 / prev`` against the previous present period; NULL if none or 0."""
    prev = F.lag(value).over(Window.partitionBy(*partition).orderBy(order))
    return F.try_divide((F.col(value) - prev) * 100.0, F.nullif(prev, F.lit(0)).cast("double"))


def ratio_percent(num: Column | str, den: Column | str) -> Column:
    """``num * 100 / den`` as a double; NULL on a zero or NULL divisor."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double") * 100.0, F.nullif(d, F.lit(0)).cast("double"))


def safe_divide(num: Column | str, den: Column | str) -> Column:
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), F.nullif(d, F.lit(0)).cast("double"))
