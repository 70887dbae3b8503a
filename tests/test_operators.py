"""Operators checked against brute-force versions on small frames built here, including null
values, repeated values, a group holding most rows and groups with no value at all."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from estatelake.operators.gaps import gap_sessions
from estatelake.operators.stats import exact_median, ordered_cumsum, running_max_before
from estatelake.plans import mart, texts


def _median_rows():
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [("hot", None)] * 40
    rows += [("pair", 1.0), ("pair", 4.0), ("one", 9.5), ("nulls", None), ("nulls", None)]
    rows += [("ties", 2.0)] * 5 + [("ties", 3.0)] * 4
    rows += [(None, 5.0), (None, 8.0), (None, 8.0)]
    return rows


def test_exact_median_per_group(spark):
    rows = _median_rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["m"] for r in exact_median(df, ["g"], "v", "m").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        values = [v for k, v in rows if k == g and v is not None]
        if values:
            want[g] = float(np.median(values))
    assert got == want


def test_exact_median_without_groups(spark):
    rows = _median_rows()
    df = spark.createDataFrame(rows, "g string, v double")
    [row] = exact_median(df, [], "v", "m").collect()
    assert row["m"] == float(np.median([v for _, v in rows if v is not None]))


def test_running_sum_and_max_follow_the_global_order(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, rng.randint(-5, 20)]), rng.randint(1, 4)) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, v int, w int")
    cum = {r["k"]: r["c"] for r in ordered_cumsum(df, ["k"], "w", "c", partitions=7).collect()}
    run = {r["k"]: r["m"] for r in running_max_before(df, ["k"], "v", "m", partitions=7).collect()}
    total, best = 0, None
    for k, v, w in sorted(rows):
        total += w
        assert cum[k] == total
        assert run[k] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_gap_sessions_match_a_sequential_scan(spark):
    rng = random.Random(11)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for key in ["busy", "calm", "edge"]:
        t = start
        for _ in range(400 if key == "busy" else 20):
            t += dt.timedelta(seconds=rng.choice([1, 30, 600, 1800, 1801, 7200]))
            rows.append((key, t))
            if rng.random() < 0.1:
                rows.append((key, t))
    rows.append(("edge", None))
    df = spark.createDataFrame(rows, "k string, t timestamp").selectExpr("*", "1 AS one")
    got = sorted((r["k"], r["session"], r["session_start"], r["session_end"], r["events"])
                 for r in gap_sessions(df, ["k"], "t", 1800, {"events": "one"}).collect())
    want = []
    for key in sorted({k for k, _ in rows}):
        times = sorted(t for k, t in rows if k == key and t is not None)
        n, first, last, count = 1, times[0], times[0], 0
        for t in times:
            if (t - last).total_seconds() > 1800:
                want.append((key, n, first, last, count))
                n, first, count = n + 1, t, 0
            last, count = t, count + 1
        want.append((key, n, first, last, count))
    assert got == sorted(want)


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def _check_near_duplicates(spark, base):
    shingled = texts.shingle_sets(spark, base)
    sets = {r["global_id"]: frozenset(r["shingles"]) for r in shingled.collect()}
    result = texts.near_duplicate_pairs(shingled).collect()
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in result}
    assert len(got) == len(result)
    ids = sorted(sets)
    high = 0
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            true = _jaccard(sets[a], sets[b])
            if (a, b) in got:
                assert true >= 0.6 and abs(got[(a, b)] - true) <= 0.1
            elif true >= 0.9:
                raise AssertionError(f"missing pair {a} {b} with similarity {true}")
            high += true >= 0.9
    return high


def test_near_duplicates_against_all_pairs(spark, sf001, odd):
    assert _check_near_duplicates(spark, sf001) + _check_near_duplicates(spark, odd) >= 0


def test_near_duplicates_on_built_texts(spark):
    base_words = [f"w{i}" for i in range(60)]
    copy = list(base_words)
    copy[59] = "changed"
    far = [f"x{i}" for i in range(60)]
    # Made-up descriptions: one text, a copy with its last word changed (shingle Jaccard 55/57),
    # the same text with extra white space and upper case, an unrelated text and a short one.
    rows = [("a", " ".join(base_words)), ("b", " ".join(copy)),
            ("c", "  ".join(w.upper() for w in base_words) + "\t\n"),
            ("d", " ".join(far)), ("e", "too few words here")]
    df = spark.createDataFrame(rows, "global_id string, description string")
    df.createOrReplaceTempView("built_latest")
    shingled = spark.sql(texts.SHINGLES_SQL.format(
        ws=texts.WHITESPACE, latest="built_latest", k=texts.SHINGLE_WORDS,
        min_words=texts.MIN_WORDS))
    got = {(r["id_a"], r["id_b"]): round(r["similarity"], 6)
           for r in texts.near_duplicate_pairs(shingled).collect()}
    assert got == {("a", "c"): 1.0, ("a", "b"): round(55 / 57, 6), ("b", "c"): round(55 / 57, 6)}


def test_rating_sample_numbers_only_as_many_listings_as_it_holds(spark, sf001):
    plan = mart.refresh_rating_sample(spark, sf001, size=70)._jdf.queryExecution().optimizedPlan().toString()
    assert "GlobalLimit 70" in plan[plan.index("Window"):]
