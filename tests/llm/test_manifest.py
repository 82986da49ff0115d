"""Merkle manifests against a plain construction.  All rows are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rivulet.llm.manifest import field_digest, folded_root, merkle_manifest, proof_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """The top digest, and per leaf the digests before and after its own node on each level."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            steps[i].append(("".join(nodes[a // 8 * 8:a]), "".join(nodes[a + 1:a // 8 * 8 + 8])))
            at[i] = a // 8
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], steps


@pytest.fixture(scope="module")
def rows():
    # Group sizes around the fan-out and the size of a block, a NULL and an empty group, NULL ids, ties and copies.
    sizes = {None: 3, "": 1, "a": 8, "b": 9, "é": 64, "c": 65, "Z": 512, "d": 513, "e": 1100}
    rnd, out = random.Random(3), []
    for group, n in sizes.items():
        out += [(rnd.choice([None, *range(400)]) if n < 20 else i, group, None if i % 7 == 0 else f"text {i} é") for i in range(n)]
    out += [(5, "a", "copy")] * 3 + [(5, "a", "x" * 2_000_000)]
    rnd.shuffle(out)
    return out


def test_manifest_equals_plain_construction(spark, rows):
    docs = spark.createDataFrame([(*r, "mine", {"k": 1}) for r in rows],
                                 "id long, lang string, text string, item string, steps map<string,int>").repartition(5)
    leaves = docs.withColumn("leaf", field_digest(F.col("id"), F.col("text")))
    proofs = merkle_manifest(leaves, "lang", "id")
    assert "item" in proofs.columns and proofs.columns.count("steps") == 1
    got = sorted(map(tuple, proofs.select(F.coalesce("id", F.lit(-1)), F.coalesce("lang", F.lit("-")), "leaf", "subroot", "root",
                                          proof_digest(F.col("steps")), folded_root(F.col("leaf"), F.col("steps"))).collect()))
    groups = {}
    for i, group, text in rows:
        groups.setdefault(group, []).append((i is not None, i or 0, digest(field(i), field(text))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, last = tree([trees[g][0] for g in names])
    want = []
    for g, upper in zip(names, last):
        for (known, i, leaf), steps in zip(sorted(groups[g]), trees[g][1]):
            proof = digest(*(a + b for a, b in steps + upper))
            want.append((i if known else -1, "-" if g is None else g, leaf, trees[g][0], root, proof, root))
    assert got == sorted(want)


def test_changed_and_missing_leaves(spark, rows):
    docs = spark.createDataFrame(rows[:300], "id long, lang string, text string")
    proofs = merkle_manifest(docs.withColumn("leaf", field_digest(F.col("id"), F.col("text"))), "lang", "id")
    changed = folded_root(field_digest(F.col("id"), F.concat("text", F.lit("."))), F.col("steps"))
    assert proofs.where(changed == F.col("root")).count() == sum(text is None for *_, text in rows[:300])
    one = spark.createDataFrame([(1, "a", None)], "id long, lang string, leaf string")
    assert merkle_manifest(one, "lang", "id").select("root", F.size("steps")).first()[:] == ("", 0)
    assert merkle_manifest(one.limit(0), "lang", "id").count() == 0
