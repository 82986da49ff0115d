"""Exact medians without a group in one task.

The built-in exact percentile keeps every distinct value of a group in one map, which grows with the
data where values hardly repeat.  Here a sketch first names a narrow range that must hold the middle;
then all rows are counted as below or inside the range, and only the distinct values inside are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str | Column, accuracy: int = 1000) -> DataFrame:
    """One row per group of ``keys`` with the exact ``median`` of ``value``, the mean of the middle two if even.

    NULL is left out as a value and is a group of its own as a key; groups without values are missing.  At
    most about 8 in ``accuracy`` of a group's rows are ordered in one task, equal values as one row.
    ``rows`` is read twice.
    """
    names = [f"_k{i}" for i in range(len(keys))]
    valued = rows.select(*[F.col(k).alias(n) for k, n in zip(keys, names)],
                         (F.col(value) if isinstance(value, str) else value).cast("double").alias("_x")).where("_x IS NOT NULL")
    # The sketch errs by at most 1 in ``accuracy`` of the ranks.
    slack = 3 / accuracy
    ranges = valued.groupBy(*names).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_x", [0.5 - slack, 0.5 + slack], accuracy).alias("_range"))
    ranges = ranges.select(*[F.col(n).alias(f"{n}r") for n in names], "_n", F.col("_range")[0].alias("_low"),
                           F.col("_range")[1].alias("_high"))
    same = F.lit(True)
    for n in names:
        same = same & F.col(n).eqNullSafe(F.col(f"{n}r"))
    ranged = valued.join(ranges, same) if names else valued.crossJoin(F.broadcast(ranges))
    inside = F.when(F.col("_x") >= F.col("_low"), F.col("_x"))
    counted = (ranged.where(F.col("_x") <= F.col("_high")).groupBy(*names, "_n", inside.alias("_x"))
               .agg(F.count(F.lit(1)).alias("_rows")))
    upto = F.sum("_rows").over(Window.partitionBy(*names).orderBy(F.col("_x").asc_nulls_first()))
    placed = counted.withColumn("_upto", upto)

    def at(position: Column) -> Column:
        return F.min(F.when(F.col("_upto") >= position, F.col("_x")))

    middle = at(F.floor((F.col("_n") + 1) / 2)) * 0.5 + at(F.floor(F.col("_n") / 2) + 1) * 0.5
    return (placed.groupBy(*names).agg(middle.alias("median"))
            .select(*[F.col(n).alias(k) for k, n in zip(keys, names)], "median"))
