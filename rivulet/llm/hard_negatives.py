"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Scores are exact integer inner products.  Integer components are split into remainders modulo a few
small primes; the remainder matrices are multiplied in float32, where every sum stays exact, and the
signed scores are put together again by the Chinese remainder theorem.

Anchors are a stated query set that has to meet every row.  They travel in blocks, and each task
streams its share of the rows past one block, keeping only the best few per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.components import stored

#: Anchors that meet the rows together.  Each further block reads all rows again.
ANCHOR_BLOCK = 4096
#: Tasks that share the rows of one block of anchors.
SLICES = 16
#: Scores computed at once in a task.
TILE_SCORES = 1 << 20


def hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a band below the positive.

    Anchors satisfy ``is_anchor``, a condition on the columns of ``rows``.  Components become
    floor(scale * x); a row's score is its inner product with the anchor.  Higher scores come first, ties
    by smaller id.  An anchor's positives are its first other rows of the same label; a negative scores
    from ``least_percent`` percent of the positive's score up to that score.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Anchors without positives, and positives without negatives, give no row.  Rows take no part if their
    id, label or vector is NULL, if a component is NULL or not finite, if their vector is empty or not of
    the most common length, or if a component is so large that scores could exceed a long.  Of several
    rows with one id only the least (by label, then vector) takes part.
    """
    usable, width, largest = _integer_rows(rows, is_anchor, scale, id_col, label_col, vector_col)
    primes = small_primes(width, largest)
    blocks = max(1, -(-usable.where("is_anchor").count() // ANCHOR_BLOCK))
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    anchors = usable.where("is_anchor").drop("is_anchor")

    found = _search(anchors.withColumn("limits", F.array().cast("array<long>")), usable, blocks, positives, 0, primes)
    chosen = stored(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
                    .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                    "positives")

    # Positives with equal scores have the same negatives, so each score is searched for once.
    limits = chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score")).alias("limits"))
    asking = anchors.join(limits.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = _search(asking, usable, blocks, negatives, least_percent, primes)
    best = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    kept = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return chosen.join(kept, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _integer_rows(rows: DataFrame, is_anchor: str, scale: int, id_col: str, label_col: str,
                  vector_col: str) -> tuple[DataFrame, int, int]:
    """Usable rows (vec_id, label, vector of whole numbers, is_anchor), their width and largest component."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    vectors = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(F.expr(is_anchor), F.lit(False)).alias("is_anchor"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
                            & F.forall("vector", finite))
    usual = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = usual["width"] if usual else 1
    most = int((2 ** 61 / width) ** 0.5)
    whole = vectors.where(F.size("vector") == width).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(2.0 ** 40)), F.lit(-2.0 ** 40)))))
    whole = whole.where(F.forall("vector", lambda x: F.abs(x) <= most))
    if not whole.groupBy("vec_id").count().where("count > 1").isEmpty():
        least = F.min(F.struct("label", "vector", "is_anchor")).alias("row")
        whole = whole.groupBy("vec_id").agg(least).select("vec_id", "row.*")
    # Labels only need to be told apart.
    whole = stored(whole.withColumn("label", F.xxhash64(F.col("label").cast("string"))), "integer-vectors")
    largest = whole.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    return whole, width, largest or 1


def small_primes(width: int, largest: int) -> list[int]:
    """Primes whose remainders multiply exactly in float32 and which together tell all scores apart."""
    # Remainders lie within half a prime of zero.  Sums below 2^22 leave float32 the digits to divide
    # them by a prime and round correctly.
    top = int(2 * (2 ** 22 / width) ** 0.5)
    found, product = [], 1
    for n in range((top - 1) | 1, 2, -2):
        if all(n % d for d in range(3, int(n ** 0.5) + 1, 2)):
            found.append(n)
            product *= n
            if product > 2 * width * largest ** 2 + 1:
                return found
    raise ValueError(f"vectors of {width} components are too wide for exact float32 products")


def remainders(x: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """Per prime the remainders of whole numbers, nearest to zero, as float32."""
    return [(np.mod(x + p // 2, p) - p // 2).astype(np.float32) for p in primes]


def exact_scores(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, both given by their remainders.

    The score is written as d0 + d1 p0 + d2 p0 p1 + ... with digits nearest to zero, which gives its
    sign as well.  Each digit follows from the remainder that the digits before it leave.
    """
    digits: list[np.ndarray] = []
    for p, x, y in zip(primes, a, b):
        left, step = _reduced(x @ y.T, p), 1
        for q, digit in zip(primes, digits):
            left = _reduced(left - digit * np.float32(_nearest(step, p)), p)
            step = step * q % p
        digits.append(_reduced(left * np.float32(_nearest(pow(step, -1, p), p)), p))
    score, step = digits[0].astype(np.int64), 1
    for p, digit in zip(primes, digits[1:]):
        step *= p
        score += digit.astype(np.int64) * np.int64(step)
    return score


def _reduced(x: np.ndarray, p: int) -> np.ndarray:
    """Remainders by ``p``, nearest to zero, of whole numbers held in float32."""
    return x - np.rint(x / np.float32(p)) * np.float32(p)


def _nearest(x: int, p: int) -> int:
    return (x + p // 2) % p - p // 2


def _search(anchors: DataFrame, rows: DataFrame, blocks: int, k: int, least_percent: int, primes: list[int]) -> DataFrame:
    """Candidates for the best ``k`` rows per anchor, as (anchor_id, positive_score, vec_id, score).

    Anchors with ``limits`` look for rows of other labels below each limit; without, for rows of their
    own label.  Every slice of the rows reports its own best ``k``.
    """
    part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("part")
    nothing = F.lit(None).cast("array<long>").alias("limits")
    asked = anchors.select("vec_id", "label", "vector", "limits", part).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    met = rows.select("vec_id", "label", "vector", nothing, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("part"),
                      F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(SLICES)).cast("int").alias("slice"))
    # Anchors come first in their group; the rows then pass in the order of ids, so that ties are settled.
    order = "part", "slice", "asks", "vec_id"
    stream = (asked.withColumn("asks", F.lit(0)).unionByName(met.withColumn("asks", F.lit(1)))
              .repartition(blocks * SLICES, "part", "slice").sortWithinPartitions(*order))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, search = None, None
        for batch in batches:
            keys = np.column_stack([batch[c].to_numpy() for c in order[:3]])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if end == begin:
                    continue
                if group != tuple(keys[begin, :2]):
                    if search:
                        yield search.result()
                    group, search = tuple(keys[begin, :2]), _BestRows(k, least_percent, primes)
                rows = batch.slice(begin, end - begin)
                search.meet(rows) if keys[begin, 2] else search.ask(rows)
        if search:
            yield search.result()

    return stream.select(*order, "label", "vector", "limits").mapInArrow(
        run, "anchor_id long, positive_score long, vec_id long, score long")


class _BestRows:
    """The best ``k`` rows seen so far for each question of a block of anchors."""

    def __init__(self, k: int, least_percent: int, primes: list[int]):
        self.k, self.least_percent, self.primes = k, least_percent, primes
        self.asked: list[pa.RecordBatch] = []
        self.anchors: tuple | None = None

    def ask(self, batch: pa.RecordBatch) -> None:
        self.asked.append(batch)

    def _begin(self) -> None:
        table = pa.Table.from_batches(self.asked).combine_chunks()
        limits = table["limits"].to_pylist()
        # One question per anchor and limit, or one per anchor if there are no limits.
        self.owner = np.repeat(np.arange(len(limits)), [max(1, len(x)) for x in limits])
        self.limit = np.array([y for x in limits for y in x], np.int64) if any(limits) else None
        if self.limit is not None:
            # The percentage rounded up, without a product that could overflow.  Below a negative limit the
            # band is empty, as its lower end lies above it.
            self.lowest = self.limit // 100 * self.least_percent + (self.limit % 100 * self.least_percent + 99) // 100
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.anchors = ids, labels, remainders(_matrix(table["vector"].combine_chunks()), self.primes)
        self.need = np.full(len(self.owner), np.iinfo(np.int64).min)
        self.best = [np.empty(0, np.int64) for _ in range(3)]

    def meet(self, batch: pa.RecordBatch) -> None:
        if not self.asked:
            return
        if self.anchors is None:
            self._begin()
        step = max(1, TILE_SCORES // len(self.owner))
        for i in range(0, batch.num_rows, step):
            self._tile(batch.slice(i, step))

    def _tile(self, batch: pa.RecordBatch) -> None:
        ids, labels, coded = self.anchors
        others, other_labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
        score = exact_scores(coded, remainders(_matrix(batch["vector"]), self.primes), self.primes)
        same = labels[:, None] == other_labels[None, :]
        if self.limit is None:
            fits = same & (ids[:, None] != others[None, :]) & (score > self.need[:, None])
        else:
            score, limit = score[self.owner], self.limit[:, None]
            fits = (score > self.need[:, None]) & (score <= limit) & (score >= self.lowest[:, None]) & ~same[self.owner]
        question, at = np.nonzero(fits)
        if len(question):
            new = question, score[question, at], others[at]
            self.best = self._first(*(np.concatenate(pair) for pair in zip(self.best, new)))

    def _first(self, question: np.ndarray, score: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
        order = np.lexsort((ids, -score, question))
        question, score, ids = question[order], score[order], ids[order]
        begins = np.flatnonzero(np.concatenate(([True], question[1:] != question[:-1])))
        place = np.arange(len(question)) - np.repeat(begins, np.diff(np.append(begins, len(question))))
        last = place == self.k - 1
        self.need[question[last]] = score[last]
        return [column[place < self.k] for column in (question, score, ids)]

    def result(self) -> pa.RecordBatch:
        question, score, ids = self.best if self.anchors else [np.empty(0, np.int64)] * 3
        anchor = self.anchors[0][self.owner[question]] if len(question) else question
        limit = self.limit[question] if self.anchors and self.limit is not None else np.zeros(len(question), np.int64)
        return pa.record_batch([anchor, limit, ids, score], ["anchor_id", "positive_score", "vec_id", "score"])


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
