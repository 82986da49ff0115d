"""Point-in-time (as-of) lookup of versioned rows.

A left row matches the right version of its key whose half-open interval
``[valid_from, coalesce(valid_to, 9999-01-01))`` contains the left row's
time; unmatched rows keep NULL attributes and are never dropped.

Written naively as an equi-join on the key with a range residual, every
left row of a key is compared with every version of that key, and one hot
key puts that whole product in a single task.  Instead:

1. versions are replicated into the calendar months they cover (clamped to
   the left side's time range) so the range join is an equi-join on
   ``(key, month)`` with a residual that only sees one month of versions;
2. for a skewed key (:func:`attach_as_of`) the distinct ``(key, time)``
   probes are matched first (a partial aggregate: a key with millions of
   rows on one day becomes one probe) and the left side is joined back on
   ``(key, time)`` equality, which adaptive execution broadcasts when the
   match table is small at run time and otherwise splits skewed partitions;
3. for a key without skew (:func:`range_join_as_of`) the left rows join the
   bucketed versions directly, with the range as a residual of a left
   outer join;
4. for a lookup with few versions per key (:func:`lookup_as_of`) the
   versions are joined on the key with the range as residual: each left row
   meets only its key's handful of versions.  The planner broadcasts the
   lookup when its bytes allow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions import ts_far_future


def _bucketed_versions(versions: DataFrame, version_keys: Sequence[str], kk: list[str], bounds: DataFrame,
                       attrs: dict[str, str], valid_from: str, valid_to: str) -> DataFrame:
    vt = F.coalesce(F.col("_vt"), ts_far_future())
    return (versions.select(*[F.col(c).alias(k) for c, k in zip(version_keys, kk)],
                            F.col(valid_from).alias("_vf"), F.col(valid_to).alias("_vt"),
                            *[F.col(src).alias(dst) for src, dst in attrs.items()])
            .crossJoin(F.broadcast(bounds))
            # Empty or inverted intervals can never match (and would make an invalid sequence).
            .where((F.col("_vf") <= F.col("_hi")) & (vt > F.col("_lo")) & (F.col("_vf") < vt))
            .withColumn("_b", F.explode(F.sequence(
                F.trunc(F.to_date(F.greatest("_vf", "_lo")), "month"),
                F.trunc(F.to_date(F.least(vt, F.col("_hi"))), "month"),
                F.expr("INTERVAL 1 MONTH"))))
            .drop("_lo", "_hi"))


def range_join_as_of(left: DataFrame, versions: DataFrame, left_keys: Sequence[str],
                     version_keys: Sequence[str], at: str, attrs: dict[str, str],
                     valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Left rows with the version valid at ``left[at]``, joined directly (for keys without skew)."""
    kk = [f"_k{i}" for i in range(len(left_keys))]
    bounds = left.agg(F.min(at).alias("_lo"), F.max(at).alias("_hi"))
    v = _bucketed_versions(versions, version_keys, kk, bounds, attrs, valid_from, valid_to)
    keyed = left.withColumn("_b", F.trunc(F.to_date(at), "month"))
    vt = F.coalesce(F.col("_vt"), ts_far_future())
    cond = [F.col(c) == F.col(k) for c, k in zip(left_keys, kk)]
    cond += [F.col("_b") == F.col("_vb"), F.col("_vf") <= F.col(at), F.col(at) < vt]
    joined = keyed.join(v.withColumnRenamed("_b", "_vb"), cond, "left")
    return joined.select(*left.columns, *attrs.values())


def lookup_as_of(left: DataFrame, versions: DataFrame, left_keys: Sequence[str],
                 version_keys: Sequence[str], at: str, attrs: dict[str, str],
                 valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Left rows with the version valid at ``left[at]`` of a lookup with few versions per key."""
    kk = [f"_k{i}" for i in range(len(left_keys))]
    v = versions.select(*[F.col(c).alias(k) for c, k in zip(version_keys, kk)],
                        F.col(valid_from).alias("_vf"), F.col(valid_to).alias("_vt"),
                        *[F.col(src).alias(dst) for src, dst in attrs.items()])
    vt = F.coalesce(F.col("_vt"), ts_far_future())
    cond = [F.col(c) == F.col(k) for c, k in zip(left_keys, kk)]
    cond += [F.col("_vf") <= F.col(at), F.col(at) < vt]
    return left.join(v, cond, "left").select(*left.columns, *attrs.values())


def match_versions(probes: DataFrame, versions: DataFrame, probe_keys: Sequence[str],
                   version_keys: Sequence[str], at: str, attrs: dict[str, str],
                   valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """For distinct ``(probe_keys, at)`` rows, the attributes of the matching version.

    ``attrs`` maps version column -> output name.  Returns ``probe_keys``,
    ``at`` and the output names, one row per probe and matching version
    (probes without a match are absent).
    """
    kk = [f"_k{i}" for i in range(len(probe_keys))]
    p = (probes.select(*[F.col(c).alias(k) for c, k in zip(probe_keys, kk)], F.col(at).alias("_at"))
         .where(F.col("_at").isNotNull())
         .distinct()
         .withColumn("_b", F.trunc(F.to_date("_at"), "month")))
    bounds = p.agg(F.min("_at").alias("_lo"), F.max("_at").alias("_hi"))
    v = _bucketed_versions(versions, version_keys, kk, bounds, attrs, valid_from, valid_to)
    vt = F.coalesce(F.col("_vt"), ts_far_future())
    m = p.join(v, [*kk, "_b"], "inner").where((F.col("_vf") <= F.col("_at")) & (F.col("_at") < vt))
    return m.select(*[F.col(k).alias(c) for k, c in zip(kk, probe_keys)], F.col("_at").alias(at),
                    *[F.col(dst) for dst in attrs.values()])


def attach_as_of(left: DataFrame, versions: DataFrame, left_keys: Sequence[str],
                 version_keys: Sequence[str], at: str, attrs: dict[str, str],
                 valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Left-join ``left`` to the version valid at ``left[at]``; see the module notes."""
    matches = match_versions(left, versions, left_keys, version_keys, at, attrs, valid_from, valid_to)
    join_cols = [*left_keys, at]
    renamed = matches.select(*[F.col(c).alias(f"_m{i}") for i, c in enumerate(join_cols)],
                             *[F.col(d) for d in attrs.values()])
    cond = [F.col(c) == F.col(f"_m{i}") for i, c in enumerate(join_cols)]
    joined = left.join(renamed, cond, "left")
    return joined.select(*left.columns, *attrs.values())
