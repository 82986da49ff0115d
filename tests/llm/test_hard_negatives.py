"""Hard negatives and their exact scores against brute force.  All vectors are made up for the tests."""

import numpy as np
import pytest

from rivulet.llm import hard_negatives as mining


@pytest.mark.parametrize("width, largest", [(1, 2 ** 30), (3, 2 ** 29), (64, 135), (64, 2 ** 27), (768, 1000), (4096, 50)])
def test_scores_are_exact(width, largest):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-largest, largest + 1, (n, width)) for n in (20, 30))
    a[0] = b[0] = largest
    b[1] = -largest
    primes = mining.small_primes(width, largest)
    assert (mining.exact_scores(mining.remainders(a, primes), mining.remainders(b, primes), primes) == a @ b.T).all()


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 16))
    # Coarse components give many equal scores; a third of the rows are copies of one vector.
    x = np.round(centres[rng.integers(0, 6, 400)] + rng.normal(0, 0.4, (400, 16)), 1)
    x[::3] = x[0]
    return [(i, int(rng.integers(0, 4)), [float(v) for v in row]) for i, row in enumerate(x)]


def brute_force(rows, scale=256):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    x, out = np.floor(scale * np.array([r[2] for r in rows])).astype(int), []
    for a in np.flatnonzero(ids % 10 == 0):
        score = x @ x[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(ids[a], ids[p], k + 1, ids[n], score[p], score[n]) for k, n in enumerate(near[:5])]
    return sorted(out)


@pytest.mark.parametrize("anchor_block, tile", [(4096, 1 << 20), (7, 64)])
def test_equals_brute_force(spark, vectors, monkeypatch, anchor_block, tile):
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", anchor_block)
    monkeypatch.setattr(mining, "TILE_SCORES", tile)
    odd = [(1000, 1, None), (1010, None, vectors[0][2]), (1020, 1, [float("nan")] * 16), (1030, 1, [None] + [1.0] * 15),
           (1040, 1, [1.0]), (1050, 1, []), (1060, 1, [1e30] * 16), (None, 1, vectors[0][2])]
    zero = [(500, 1, [0.0] * 16)]
    df = spark.createDataFrame([(*r, 9, 9) for r in vectors + zero + odd],
                               "vec_id long, label int, embedding array<double>, score int, rank int").repartition(7)
    got = sorted(map(tuple, mining.hard_negatives(df, "vec_id % 10 = 0").collect()))
    assert got == brute_force(vectors + zero)


def test_repeated_ids_and_few_rows(spark, vectors):
    schema = "vec_id long, label string, embedding array<float>"
    rows = [(i, str(label), v) for i, label, v in vectors[:40]]
    again = [rows[0], rows[0], (rows[1][0], "9", rows[5][2])]
    once, repeated = (sorted(map(tuple, mining.hard_negatives(spark.createDataFrame(r, schema), "vec_id % 10 = 0").collect()))
                      for r in (rows, rows + again))
    assert once and once == repeated
    assert mining.hard_negatives(spark.createDataFrame(rows[:1], schema), "true").count() == 0
    assert mining.hard_negatives(spark.createDataFrame([], schema), "true").count() == 0
