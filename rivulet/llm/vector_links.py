"""Groups of near-duplicate vectors, found over one-bit codes of random rotations.

The code of a vector is cut into bands; similar vectors agree in some band with high probability and
are compared there.  Estimates from the codes rule out most pairs of a band, and only pairs whose
confidence bound reaches the limit are computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.arrays import mix, signed, whole_groups
from rivulet.llm.components import components, split_hot_groups, stored
from rivulet.llm.rotation_codes import encode, error_bound, estimate, matrix, rotations, unit, usable_vectors

MIN_COSINE = 0.9
RECALL = 0.998
BUCKET_ROWS = 256
BLOCK_ROWS = 1024


def band_plan(n: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Bits per band and number of bands for ``n`` vectors: small buckets, and ``recall`` at the limit."""
    bits = min(24, max(6, round(math.log2(max(2, n / BUCKET_ROWS)))))
    agree = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def linked_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and group them.

    Returns one row per row: id, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    id within reach) and ``kept`` (whether that is its own).  No pair below the limit is linked; one at
    the limit is missed with probability 0.002, closer ones far less.  Vectors that are NULL, zero,
    incomplete, not finite or of unusual length stand alone, as do rows without an id.  Repeated rows
    count as vectors of their own that are linked; rows that share an id get the same result.
    """
    vectors = usable_vectors(rows, id_col, vector_col)
    # Equal vectors are one case from here on, however many there are.
    first = stored(vectors.groupBy("vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vector-classes")
    bits, bands = band_plan(first.count(), min_cosine)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                yield _bands(batch.slice(i, 2000), bits, bands)

    banded = first.mapInArrow(cut, "bucket long, band int, rep long, copies long, vector binary, code binary, factor float")
    placed = (split_hot_groups(banded, "bucket", "rep", BLOCK_ROWS)
              .repartition("bucket", "part_a", "part_b").sortWithinPartitions("bucket", "part_a", "part_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["bucket", "part_a", "part_b"]):
            for begin, end in zip(bounds[:-1], bounds[1:]):
                if end - begin > 1:
                    yield _compare(table.slice(begin, end - begin), bits, min_cosine)

    found = stored(placed.mapInArrow(compare, "rep long, n_links long, root long").groupBy("rep", "root")
                   .agg(F.sum("n_links").alias("n_links")), "vector-links")
    counted = found.groupBy("rep").agg(F.sum("n_links").alias("linked"))
    grouped = components(found.where("root <> rep").select(F.col("rep").alias("a"), F.col("root").alias("b")))
    classes = (first.join(counted, "rep", "left").join(grouped.withColumnRenamed("id", "rep"), "rep", "left")
               .select("vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "rep").alias("component_id")))
    known = (vectors.join(classes, "vector").groupBy("vec_id")
             .agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")))
    return (rows.select(F.col(id_col).cast("long").alias("vec_id")).join(known, "vec_id", "left")
            .select(F.col("vec_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"),
                    F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept")))


def _bands(batch: pa.RecordBatch, bits: int, bands: int) -> pa.RecordBatch:
    """One row per vector and band, with what a comparison needs."""
    x = unit(matrix(batch["vector"]))
    n, turns = len(x), -(-bits * bands // x.shape[1])
    codes, factors = encode(x.astype(np.float32) @ rotations(x.shape[1], turns), turns)
    keys = band_keys(codes, bits, bands)
    bucket = mix(keys * np.uint64(1 << 12) + np.arange(bands, dtype=np.uint64))
    repeat = pa.array(np.repeat(np.arange(n), bands))
    vector, code = (pa.array([row.tobytes() for row in m], pa.binary()).take(repeat) for m in (x, codes))
    return pa.record_batch([signed(bucket.ravel()), np.tile(np.arange(bands, dtype=np.int32), n), batch["rep"].take(repeat),
                            batch["copies"].take(repeat), vector, code, pa.array(factors.astype(np.float32)).take(repeat)],
                           ["bucket", "band", "rep", "copies", "vector", "code", "factor"])


def band_keys(codes: np.ndarray, bits: int, bands: int) -> np.ndarray:
    """The bits of each band as a number."""
    parts = np.unpackbits(codes, axis=1, count=bits * bands).reshape(len(codes), bands, bits)
    return parts @ (np.uint64(1) << np.arange(bits, dtype=np.uint64))


def _compare(block: pa.Table, bits: int, min_cosine: float) -> pa.RecordBatch:
    """Links within one block, each pair counted only in the first band in which it agrees."""
    ids, copies, slot = (block[c].to_numpy() for c in ("rep", "copies", "slot"))
    x = np.frombuffer(b"".join(block["vector"].to_pylist()), np.float64).reshape(len(ids), -1)
    codes = np.frombuffer(b"".join(block["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
    factors, band = block["factor"].to_numpy(), block["band"][0].as_py()
    turns = codes.shape[1] * 8 // x.shape[1]
    turned = x.astype(np.float32) @ rotations(x.shape[1], turns)
    likely = estimate(codes, factors, turned, turns) + error_bound(factors, turned.shape[1], turns)[:, None] >= min_cosine
    if block["part_a"][0].as_py() != block["part_b"][0].as_py():
        likely &= slot[:, None] != slot[None, :]
    i, j = np.nonzero(np.triu(likely, 1))
    close = np.empty(len(i), bool)
    for a in range(0, len(i), 100_000):
        close[a:a + 100_000] = np.einsum("ij,ij->i", x[i[a:a + 100_000]], x[j[a:a + 100_000]]) >= min_cosine
    i, j = i[close], j[close]
    if band:
        keys = band_keys(codes, bits, band)
        new = np.ones(len(i), bool)
        for before in range(band):
            new &= keys[i, before] != keys[j, before]
        i, j = i[new], j[new]
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root, last = np.arange(len(ids)), None
    while last is None or (root != last).any():
        last = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
    some = np.flatnonzero(links)
    return pa.record_batch([ids[some], links[some].astype(np.int64), ids[root[some]]], ["rep", "n_links", "root"])
