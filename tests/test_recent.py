"""Sums over recent events against a plain loop, on numbers made up for the test."""

import random

from rivulet.operators.recent import with_recent_sums


def test_recent_sums_equal_a_loop(spark):
    rng = random.Random(2)
    events = [(rng.choice("aab"), rng.randrange(-50, 200), 1, rng.randrange(9)) for _ in range(300)] + [(None, 5, 1, 2), ("a", None, 1, 1)]
    rows = [(i, rng.choice("aabc"), rng.randrange(-50, 220)) for i in range(200)] + [(200, None, 6), (201, "a", None)]
    for window in (1, 10, 37):
        got = with_recent_sums(spark.createDataFrame(rows, "id int, k string, at long"),
                               spark.createDataFrame(events, "k string, at long, n long, x long"), ["k"], "at", window, ["n", "x"])
        want = {}
        for i, k, at in rows:
            near = [e for e in events if at is not None and e[1] is not None and e[0] == k and at - window <= e[1] < at]
            want[i] = (len(near), sum(e[3] for e in near))
        assert {r.id: (r.n, r.x) for r in got.collect()} == want
