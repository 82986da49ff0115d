"""Nearest neighbours of many queries over one-bit codes, with exact reranking.

Vectors are packed into blocks of codes.  Each block of queries meets each block of the index once;
estimated distances and their error bounds leave a few vectors per query, whose distances are then
computed from the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.components import stored
from rivulet.llm.rotation_codes import encode, error_bound, estimate, matrix, rotations, unit, usable_vectors

TURNS = 4
INDEX_BLOCK = 4096
QUERY_BLOCK = 512
PLACES_PER_CORE = 4


def nearest_vectors(rows: DataFrame, is_query: str, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest to each row that satisfies ``is_query``, by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score, the distance; ties go to the smaller id, and a
    query is not its own neighbour.  Vectors that are NULL, zero, incomplete, not finite or of unusual
    length, and rows without an id, neither ask nor answer.  With fewer than ``k`` others all are
    returned.  An id with several rows is listed once, at its smallest distance.
    """
    vectors = usable_vectors(rows, id_col, vector_col)
    index = stored(vectors.mapInArrow(_packed(INDEX_BLOCK), "vec_ids binary, vectors binary, codes binary, factors binary")
                   .withColumn("block", F.monotonically_increasing_id()), "vector-index")
    blocks = max(1, index.count())
    asking = vectors.where(is_query)
    queries = (asking.repartition(max(1, -(-asking.count() // QUERY_BLOCK)))
               .mapInArrow(_packed(QUERY_BLOCK), "vec_ids binary, vectors binary, codes binary, factors binary")
               .select(F.col("vec_ids").alias("query_ids"), F.col("vectors").alias("query_vectors")))
    # Every block of the index has a place, and the queries are sent to all places: a few for each core, however
    # many blocks there are.  Spark takes the repeated queries for as small as one copy and would broadcast them.
    places = min(blocks, PLACES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism)
    placed = index.withColumn("place", F.pmod(F.xxhash64("block"), F.lit(places)))
    everywhere = queries.withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(places - 1).cast("long"))))
    met = placed.join(everywhere.hint("merge"), "place")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch[name][row].as_buffer() for name in batch.schema.names}
                yield _search(block, k)

    found = met.select("vec_ids", "vectors", "codes", "factors", "query_ids", "query_vectors").mapInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _packed(size: int):
    """A task that turns vectors into rows of up to ``size`` packed ones."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, size):
                part = batch.slice(i, size)
                x = matrix(part["vector"])
                codes, factors = encode(unit(x).astype(np.float32) @ rotations(x.shape[1], TURNS), TURNS)
                packed = [part["vec_id"].to_numpy(), x, codes, factors.astype(np.float32)]
                yield pa.record_batch([pa.array([p.tobytes()], pa.binary()) for p in packed],
                                      ["vec_ids", "vectors", "codes", "factors"])

    return pack


def _search(block: dict[str, pa.Buffer], k: int) -> pa.RecordBatch:
    """The best ``k`` of one index block for each query of one query block."""
    ids, query_ids = (np.frombuffer(block[n], np.int64) for n in ("vec_ids", "query_ids"))
    x = np.frombuffer(block["vectors"], np.float64).reshape(len(ids), -1)
    q = np.frombuffer(block["query_vectors"], np.float64).reshape(len(query_ids), -1)
    codes = np.frombuffer(block["codes"], np.uint8).reshape(len(ids), -1)
    factors = np.frombuffer(block["factors"], np.float32)
    turned = unit(q).astype(np.float32) @ rotations(q.shape[1], TURNS)
    inner = estimate(codes, factors, turned, TURNS)
    slack = error_bound(factors, turned.shape[1], TURNS)[:, None]
    size, asked = np.linalg.norm(x, axis=1)[:, None], np.linalg.norm(q, axis=1)[None, :]
    base, scale = size ** 2 + asked ** 2, 2 * size * asked
    farthest, closest = base - scale * (inner - slack), base - scale * (inner + slack)
    farthest[ids[:, None] == query_ids[None, :]] = np.inf
    # An id with several rows counts once, at its nearest row.
    by_id = np.argsort(ids, kind="stable")
    begins = np.flatnonzero(np.diff(ids[by_id], prepend=ids[by_id[0]] - 1))
    if len(begins) < len(ids):
        farthest = np.minimum.reduceat(farthest[by_id], begins, axis=0)
    last = min(k, len(begins)) - 1
    enough = np.partition(farthest, last, axis=0)[last]
    out = []
    for j, query_id in enumerate(query_ids):
        at = np.flatnonzero((closest[:, j] <= enough[j] * (1 + 1e-6)) & (ids != query_id))
        score = np.sqrt(((x[at] - q[j]) ** 2).sum(axis=1))
        best = np.lexsort((ids[at], score))
        best = best[np.sort(np.unique(ids[at][best], return_index=True)[1])][:k]
        out.append((np.full(len(best), query_id), ids[at][best], score[best]))
    return pa.record_batch([np.concatenate(c) for c in zip(*out)], ["query_id", "vec_id", "score"])
