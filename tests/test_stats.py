"""Exact median against Python's statistics on values with heavy repeats."""

import random
import statistics

from stayledger.operators.stats import exact_median


def test_median_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for g in ("a", "b", "c"):
        n = rnd.randint(1, 60)
        for _ in range(n):
            rows.append((g, float(rnd.choice([3.5, 3.5, 3.5, 7.25, -2.0, rnd.uniform(-5, 40)]))))
    rows.append(("d", None))
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.median for r in exact_median(df, "g", "x").collect()}
    want = {}
    for g in ("a", "b", "c"):
        want[g] = statistics.median([x for k, x in rows if k == g and x is not None])
    assert set(got) == set(want)
    for g in want:
        assert abs(got[g] - want[g]) < 1e-9
