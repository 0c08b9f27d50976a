"""The ordered scan equals a sequential pass, whatever the bucket count."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running


def brute(rows, inclusive):
    """Sequential per-key pass over rows sorted by (key, t, id)."""
    out, state = {}, {}
    for key, t, rid, v in sorted(rows, key=lambda r: (str(r[0]), r[1], r[2])):
        seen = state.setdefault(key, [])
        frame = seen + [v] if inclusive else list(seen)
        vals = [x for x in frame if x is not None]
        out[rid] = (
            sum(vals) if vals else None,
            len(vals),
            min(vals) if vals else None,
            max(vals) if vals else None,
            frame[0] if frame else None,
            frame[-1] if frame else None,
        )
        seen.append(v)
    return out


def sample_rows(seed, n=400):
    rng = random.Random(seed)
    # A hot key with half the rows, a null key, several small keys; values with nulls and ties.
    keys = ["hot"] * 10 + [None, "k1", "k2", "k3", "k4", "k5", "k6", "k7", "k8", "k9"]
    return [(rng.choice(keys), rng.randint(0, 50), i, rng.choice([None, -3, 0, 1, 1, 5, 9, 2**31 - 1])) for i in range(n)]


@pytest.mark.parametrize("buckets", [1, 2, 5, 16])
@pytest.mark.parametrize("inclusive", [True, False])
def test_keyed_scan_matches_sequential_pass(spark, buckets, inclusive):
    rows = sample_rows(buckets * 10 + inclusive)
    df = spark.createDataFrame(rows, "k string, t int, id long, v long")
    aggs = [Agg("sum", "v", "s"), Agg("count", "v", "n"), Agg("min", "v", "lo"), Agg("max", "v", "hi"),
            Agg("first", "v", "f"), Agg("last", "v", "l")]
    got = {r.id: (r.s, r.n, r.lo, r.hi, r.f, r.l)
           for r in running(df, ["t", "id"], aggs, keys=["k"], inclusive=inclusive, buckets=buckets).collect()}
    assert got == brute(rows, inclusive)


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_global_scan_matches_sequential_pass(spark, buckets):
    rows = [(None, t, i, v) for (_, t, i, v) in sample_rows(buckets)]
    df = spark.createDataFrame([(t, i, v) for _, t, i, v in rows], "t int, id long, v long")
    got = {r.id: r.m for r in running(df, ["t", "id"], [Agg("max", "v", "m")], inclusive=False, buckets=buckets).collect()}
    want = {rid: vals[3] for rid, vals in brute(rows, inclusive=False).items()}
    assert got == want


@pytest.mark.parametrize("keys", [["k"], []])
def test_scan_over_time_starts_no_job_and_matches_sequential_pass(spark, keys):
    # Twenty minutes a step: the rows fall into many hours, several at one instant.
    rows = [(k if keys else None, t, i, v) for k, t, i, v in sample_rows(7)]
    df = spark.createDataFrame(rows, "k string, t int, id long, v long")
    df = df.withColumn("t", F.timestamp_seconds(F.col("t") * 1200))
    aggs = [Agg("sum", "v", "s"), Agg("count", "v", "n"), Agg("min", "v", "lo"), Agg("max", "v", "hi"),
            Agg("first", "v", "f"), Agg("last", "v", "l")]
    spark.sparkContext.setJobGroup(f"building {keys}", "building the scan")
    found = running(df, ["t", "id"], aggs, keys=keys, inclusive=False)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(f"building {keys}")
    assert {r.id: (r.s, r.n, r.lo, r.hi, r.f, r.l) for r in found.collect()} == brute(rows, False)


@pytest.mark.parametrize("step", [1, 900, 10_000])
def test_running_histogram_and_top3_match_sequential_pass(spark, step):
    """With ``step`` seconds between instants, a key's rows fall into one hour or into many."""
    from tidewater.operators.rolling import running_histogram, running_top_k

    rows = [(k or "none", t, i, v if v is not None else 0) for k, t, i, v in sample_rows(step, 300)]
    df = spark.createDataFrame([(k, t, i, int(v) % 9) for k, t, i, v in rows], "k string, t int, reading_id long, vc int")
    df = df.withColumn("t", F.timestamp_seconds(F.col("t") * step))
    order = ["t", "reading_id"]
    hist = {r.reading_id: r._hist for r in running_histogram(df, "k", order, "vc").collect()}
    top = {r.reading_id: r._top for r in running_top_k(df, "k", order, "vc", 3).collect()}
    seen = {}
    for k, t, i, v in sorted(((k, t, i, int(v) % 9) for k, t, i, v in rows), key=lambda r: (r[0], r[1], r[2])):
        seen.setdefault(k, []).append(v)
        so_far = seen[k]
        assert hist[i] == {x: so_far.count(x) for x in set(so_far)}
        assert top[i] == sorted(so_far, reverse=True)[:3]


@pytest.mark.parametrize("text,size", [("8m", 8 << 20), ("67108864", 64 << 20), ("1GB", 1 << 30), ("5b", 5)])
def test_size_settings_may_carry_a_unit(spark, text, size):
    from tidewater.session import conf_bytes

    spark.conf.set("spark.test.size", text)
    assert conf_bytes(spark, "spark.test.size", 1) == size
    assert conf_bytes(spark, "spark.test.unset", 7) == 7
