"""Bucketed series operators against pandas on random series with ties and gaps."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from roomsense.operators.series import nearest_asof, row_index, row_lags


def _series(seed, n=400, keys=3):
    rng = np.random.default_rng(seed)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        # Coarse seconds give many equal times; some long gaps cross buckets.
        sec = int(rng.integers(0, 40)) * 30 + (5000 if rng.random() < 0.2 else 0)
        rows.append((int(rng.integers(0, keys)), i + 1, base + dt.timedelta(seconds=sec),
                     float(rng.integers(0, 5)), bool(rng.random() < 0.4)))
    return rows


def test_row_index_and_lags(spark):
    rows = _series(1)
    df = spark.createDataFrame(rows, "k long, id long, t timestamp, v double, r boolean")
    out = row_index(df, ["k"], "t", "id", bucket_seconds=300)
    out = row_lags(out, ["k"], "_n", "v", [1, 3, 7], chunk_rows=10).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "id", "t", "v", "r"]).sort_values(["k", "t", "id"])
    pdf["n"] = pdf.groupby("k").cumcount()
    for lag in (1, 3, 7):
        pdf[f"l{lag}"] = pdf.groupby("k")["v"].shift(lag)
    m = out.merge(pdf, on="id")
    assert len(m) == len(rows)
    assert (m["_n"] == m["n"]).all()
    for lag in (1, 3, 7):
        a, b = m[f"_lag{lag}"], m[f"l{lag}"]
        assert ((a == b) | (a.isna() & b.isna())).all()


def _brute_asof(pdf):
    out = {}
    for _, left in pdf[~pdf.r].iterrows():
        right = pdf[pdf.r & (pdf.k == left.k)]
        back = right[right.t <= left.t].sort_values(["t", "id"])
        fwd = right[right.t >= left.t].sort_values(["t", "id"])
        b = back.iloc[-1] if len(back) else None
        f = fwd.iloc[0] if len(fwd) else None
        if b is None and f is None:
            out[left.id] = None
        elif f is None or (b is not None and (left.t - b.t) <= (f.t - left.t)):
            out[left.id] = b.id
        else:
            out[left.id] = f.id
    return out


def test_nearest_asof_matches_brute_force(spark):
    for seed in (2, 3):
        rows = _series(seed, n=300)
        df = spark.createDataFrame(rows, "k long, id long, t timestamp, v double, r boolean")
        got = nearest_asof(df, ["k"], F.col("r"), "t", "id", ["v"], bucket_seconds=600,
                           index_col="_n").select("id", F.col("_match.id").alias("m")).collect()
        want = _brute_asof(pd.DataFrame(rows, columns=["k", "id", "t", "v", "r"]))
        assert {r.id: r.m for r in got} == want


def test_numbering_left_rows_needs_no_further_sort(spark):
    rows = _series(5, n=300)
    df = spark.createDataFrame(rows, "k long, id long, t timestamp, v double, r boolean")

    def windows(matched):
        return matched._jdf.queryExecution().optimizedPlan().toString().count("Window [")

    plain, numbered = (nearest_asof(df, ["k"], F.col("r"), "t", "id", ["v"], bucket_seconds=600, index_col=name)
                       for name in (None, "_n"))
    assert windows(numbered) == windows(plain)
    left = pd.DataFrame(rows, columns=["k", "id", "t", "v", "r"]).query("not r").sort_values(["k", "t", "id"])
    assert {r.id: r._n for r in numbered.collect()} == dict(zip(left.id, left.groupby("k").cumcount()))


def test_unkeyed_asof(spark):
    rows = _series(4, n=200)
    df = spark.createDataFrame(rows, "k long, id long, t timestamp, v double, r boolean").withColumn("k", F.lit(0))
    got = nearest_asof(df, [], F.col("r"), "t", "id", ["v"], bucket_seconds=600).select(
        "id", F.col("_match.id").alias("m")).collect()
    pdf = pd.DataFrame(rows, columns=["k", "id", "t", "v", "r"]).assign(k=0)
    assert {r.id: r.m for r in got} == _brute_asof(pdf)


def test_asof_ties_follow_backward_rule(spark):
    # Right rows a, b at 10 s and c, d at 20 s; left rows at 0, 10, 15, 16, 99 s.
    t0 = dt.datetime(2026, 3, 2)
    right = [(0, i, t0 + dt.timedelta(seconds=s), 0.0, True) for i, s in [(1, 10), (2, 10), (3, 20), (4, 20)]]
    left = [(0, 10 + i, t0 + dt.timedelta(seconds=s), 0.0, False) for i, s in enumerate([0, 10, 15, 16, 99])]
    df = spark.createDataFrame(right + left, "k long, id long, t timestamp, v double, r boolean")
    got = {r.id: r.m for r in nearest_asof(df, ["k"], F.col("r"), "t", "id", ["v"]).select(
        "id", F.col("_match.id").alias("m")).collect()}
    assert [got[10 + i] for i in range(5)] == [1, 2, 2, 3, 4]


def test_nearest_asof_sums_up_buckets_without_sorting_its_input(spark):
    rows = spark.range(100).selectExpr("id", "id % 3 = 0 as r", "timestamp_seconds(id) as t", "double(id) as v")
    plan = nearest_asof(rows, [], F.col("r"), "t", "id", ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
