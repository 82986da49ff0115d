import datetime as dt
import random

from rivulet.operators.asof import attach_as_of, lookup_as_of, range_join_as_of

VERSIONS = "k bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, attr string"
FACTS = "id bigint, k bigint, t timestamp_ntz"


def ts(m, d):
    return dt.datetime(2021, m, d)


def brute_force(facts, versions):
    out = []
    for fid, k, t in facts:
        hits = [a for vk, f, to, a in versions
                if k is not None and vk == k and f <= t < (to or dt.datetime(9999, 1, 1))]
        out.extend((fid, a) for a in hits) if hits else out.append((fid, None))
    return sorted(out, key=lambda x: (x[0], x[1] or ""))


def test_boundary_matches_newer_version_and_unmatched_kept(spark):
    versions = [(1, ts(1, 1), ts(2, 1), "old"), (1, ts(2, 1), None, "new"), (2, ts(3, 1), None, "late")]
    facts = [(1, 1, ts(2, 1)), (2, 1, ts(1, 31)), (3, 2, ts(2, 1)), (4, None, ts(2, 1)), (5, 3, ts(2, 1))]
    got = attach_as_of(spark.createDataFrame(facts, FACTS), spark.createDataFrame(versions, VERSIONS),
                       ["k"], ["k"], "t", {"attr": "attr"})
    assert sorted((r.id, r.attr) for r in got.collect()) == [
        (1, "new"), (2, "old"), (3, None), (4, None), (5, None)]


def test_random_against_brute_force(spark):
    rnd = random.Random(3)
    versions = []
    for k in range(6):
        days = sorted(rnd.sample(range(0, 400), 5))
        for i, d in enumerate(days):
            start = dt.datetime(2020, 1, 1) + dt.timedelta(days=d)
            end = dt.datetime(2020, 1, 1) + dt.timedelta(days=days[i + 1]) if i + 1 < len(days) else None
            versions.append((k, start, end, f"{k}-{i}"))
    versions.append((0, dt.datetime(1111, 1, 1), dt.datetime(2020, 1, 1), "backdated"))
    facts = [(i, rnd.choice([0, 0, 0, 1, 2, 3, 4, 5, 9, None]),
              dt.datetime(2019, 12, 1) + dt.timedelta(days=rnd.randrange(450))) for i in range(300)]
    got = attach_as_of(spark.createDataFrame(facts, FACTS), spark.createDataFrame(versions, VERSIONS),
                       ["k"], ["k"], "t", {"attr": "attr"})
    assert sorted(((r.id, r.attr) for r in got.collect()), key=lambda x: (x[0], x[1] or "")) == \
        brute_force(facts, versions)


def test_direct_range_join_against_brute_force(spark):
    rnd = random.Random(5)
    versions = []
    for k in range(5):
        days = sorted(rnd.sample(range(0, 300), 4))
        for i, d in enumerate(days):
            start = dt.datetime(2020, 1, 1) + dt.timedelta(days=d)
            end = dt.datetime(2020, 1, 1) + dt.timedelta(days=days[i + 1]) if i + 1 < len(days) else None
            versions.append((k, start, end, f"{k}-{i}"))
    facts = [(i, rnd.choice([0, 1, 2, 3, 4, 7, None]),
              dt.datetime(2019, 12, 1) + dt.timedelta(days=rnd.randrange(400))) for i in range(200)]
    got = range_join_as_of(spark.createDataFrame(facts, FACTS), spark.createDataFrame(versions, VERSIONS),
                           ["k"], ["k"], "t", {"attr": "attr"})
    assert sorted(((r.id, r.attr) for r in got.collect()), key=lambda x: (x[0], x[1] or "")) == \
        brute_force(facts, versions)


def test_lookup_join_agrees_with_brute_force(spark):
    rnd = random.Random(11)
    versions = []
    for k in range(8):
        start = dt.datetime(1111, 1, 1)
        for i, d in enumerate(sorted(rnd.sample(range(0, 300), 2))):
            end = dt.datetime(2020, 1, 1) + dt.timedelta(days=d)
            versions.append((k, start, end, f"{k}-{i}"))
            start = end
        versions.append((k, start, None, f"{k}-open"))
    facts = [(i, rnd.choice([0, 1, 2, 3, 9, None]),
              dt.datetime(2019, 12, 1) + dt.timedelta(days=rnd.randrange(400))) for i in range(150)]
    want = brute_force(facts, versions)
    f, v = spark.createDataFrame(facts, FACTS), spark.createDataFrame(versions, VERSIONS)
    got = lookup_as_of(f, v, ["k"], ["k"], "t", {"attr": "attr"})
    assert sorted(((r.id, r.attr) for r in got.collect()), key=lambda x: (x[0], x[1] or "")) == want


def test_empty_and_inverted_versions_are_ignored(spark):
    versions = [(1, ts(3, 1), ts(2, 1), "inverted"), (1, ts(2, 1), ts(2, 1), "empty"), (1, ts(1, 1), None, "ok")]
    facts = [(1, 1, ts(2, 1)), (2, 1, ts(2, 15))]
    f, v = spark.createDataFrame(facts, FACTS), spark.createDataFrame(versions, VERSIONS)
    for fn in (attach_as_of, range_join_as_of):
        got = fn(f, v, ["k"], ["k"], "t", {"attr": "attr"})
        assert sorted((r.id, r.attr) for r in got.collect()) == [(1, "ok"), (2, "ok")]
