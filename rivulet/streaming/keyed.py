"""Tables kept by streams with a state per key.

A micro-batch costs the keys it brings, however long the history has grown.  The state lives in the
stream's checkpoint, so a restart continues where the last committed batch ended.  Its number of
partitions is that of ``spark.sql.shuffle.partitions`` at the first start and stays so: set it for the
number of keys expected later, not for the first batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Stands for a missing view count inside the state of a chart run.
NO_VIEWS = -(1 << 63)


def changed_chart_runs(rows: DataFrame) -> DataFrame:
    """All runs of consecutive days of each (country, video_id) whose runs a micro-batch changes.

    ``rows`` have country, video_id, int ``day`` and long ``views``; runs are (first_day, last_day,
    peak_views).  The state holds a key's runs, not its days.
    """

    def fold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = state.get if state.exists else ([], [], [])
        runs = [np.array(part, np.int64) for part in before]
        for frame in frames:
            day, views = frame["day"].to_numpy(np.int64), frame["views"].to_numpy(np.int64)
            runs = joined_runs(*(np.concatenate(pair) for pair in zip(runs, (day, day, views))))
        after = tuple(part.tolist() for part in runs)
        if after != tuple(list(part) for part in before):
            state.update(after)
            yield pd.DataFrame({"country": key[0], "video_id": key[1], "first_day": runs[0], "last_day": runs[1],
                                "peak_views": runs[2]})

    known = rows.where("country IS NOT NULL AND day IS NOT NULL").select(
        "country", "video_id", "day", F.coalesce("views", F.lit(NO_VIEWS)).alias("views"))
    found = known.groupBy("country", "video_id").applyInPandasWithState(
        fold, "country string, video_id string, first_day long, last_day long, peak_views long",
        "first_days array<long>, last_days array<long>, peaks array<long>", "update", GroupStateTimeout.NoTimeout)
    return found.withColumn("peak_views", F.nullif("peak_views", F.lit(NO_VIEWS)))


def joined_runs(first: np.ndarray, last: np.ndarray, peak: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs that overlap or follow each other directly become one, with the highest peak."""
    order = np.argsort(first, kind="stable")
    first, reach, peak = first[order], np.maximum.accumulate(last[order]), peak[order]
    begins = np.flatnonzero(np.append(True, first[1:] > reach[:-1] + 1))
    return first[begins], np.append(reach[begins[1:] - 1], reach[-1]), np.maximum.reduceat(peak, begins)


def latest_per_key(table: DataFrame, keys: Sequence[str], batch: str = "batch") -> DataFrame:
    """The rows that the last micro-batch which touched each key wrote for it."""
    last = F.max(batch).over(Window.partitionBy(*keys))
    return table.withColumn("_last", last).where(F.col(batch) == F.col("_last")).drop("_last", batch)
