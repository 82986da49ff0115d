"""What was known lately: sums over the events that precede each row within a fixed time.

A sliding frame would add up its events anew for every row, and one busy key would fill one task.  Here
every event is a change when it happens and the opposite change when it expires, so one running sum
serves all rows, and time is cut into stretches as long as the window, which are summed up separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def microseconds(time: str | Column) -> Column:
    """A wall-clock time as microseconds since 1970, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def with_recent_sums(rows: DataFrame, events: DataFrame, keys: Sequence[str], at: str, window: int,
                     sums: Sequence[str]) -> DataFrame:
    """Add to each row the ``sums`` of the events with equal ``keys`` from ``window`` before it until just before it.

    ``at`` is a whole number in ``rows`` and ``events``, in the unit of ``window``.  An event exactly
    ``window`` before a row counts, one at the same time doesn't.  Whole numbers add up exactly; without
    events a sum is 0.  NULL keys equal each other; rows without a time get 0, and events without one are ignored.
    """
    stretch = F.floor(F.col(at) / window)
    first, second = (events.where(F.col(at).isNotNull()).select(*keys, (stretch + i).alias("_stretch"), at, *sums) for i in (0, 1))
    changes = (first.select(*keys, "_stretch", F.col(at).alias("_at"), *sums)
               .union(second.select(*keys, "_stretch", F.col("_stretch") * window - 1, *sums))
               .union(second.select(*keys, "_stretch", F.col(at) + window, *[-F.col(s) for s in sums]))
               .groupBy(*keys, "_stretch", "_at").agg(*[F.sum(s).alias(s) for s in sums]))
    asked = rows.select(*keys, stretch.alias("_stretch"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    # Rows come before changes of the same time.
    until = (Window.partitionBy(*keys, "_stretch").orderBy("_at", F.col("_row").isNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = asked.unionByName(changes, allowMissingColumns=True).withColumns(
        {f"_{s}": F.coalesce(F.sum(s).over(until), F.lit(0)) for s in sums})
    return summed.where("_row IS NOT NULL").select("_row.*", *[F.col(f"_{s}").alias(s) for s in sums])
