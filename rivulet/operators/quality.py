"""Data tests: each returns the violating rows, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with their count ``n``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
            .where(F.col("n") > 1))


def repeated_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Column combinations occurring in more than one row; NULLs group together."""
    return df.groupBy(*columns).agg(F.count("*").alias("n")).where(F.col("n") > 1)


def rowcount_mismatch(left: DataFrame, right: DataFrame, left_name: str = "left_count",
                      right_name: str = "right_count") -> DataFrame:
    """One row with both counts when they differ, which exposes join fan-out or loss."""
    a = left.agg(F.count("*").alias(left_name))
    b = right.agg(F.count("*").alias(right_name))
    return a.crossJoin(b).where(F.col(left_name) != F.col(right_name))


def sum_mismatch(left: DataFrame, right: DataFrame, left_col: str, right_col: str,
                 left_name: str = "left_sum", right_name: str = "right_sum",
                 rel_tol: float = 0.0) -> DataFrame:
    """One row with both sums when both are non-NULL and differ beyond ``rel_tol``.

    Values are added as decimals with six places, so the order of rows doesn't matter: equal tables always
    agree, and a difference of one cent shows in any total.  NaN and infinite values count as NULL.
    """
    a, b = (df.agg(F.sum(F.col(c).try_cast("decimal(32,6)")).alias(name))
            for df, c, name in ((left, left_col, left_name), (right, right_col, right_name)))
    diff = F.abs(F.col(left_name) - F.col(right_name))
    scale = F.greatest(F.abs(F.col(left_name)), F.abs(F.col(right_name)))
    return a.crossJoin(b).where(diff > scale * rel_tol).select(F.col(left_name).cast("double"), F.col(right_name).cast("double"))


def negative_totals(df: DataFrame, key: str, value: str, total_name: str = "total") -> DataFrame:
    """Keys whose total is negative; zero and NULL totals pass."""
    return (df.groupBy(key).agg(F.sum(value).alias(total_name))
            .where(F.col(total_name) < 0))
