"""Generic operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

from chargewise.operators.components import connected_components
from chargewise.operators.latest import latest_per_key
from chargewise.operators.snapshots import snapshot_diff, validity_intervals


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(f"f{rng.randint(0, 60):02d}", f"k{rng.randint(0, 40):02d}") for _ in range(70)]
    edges += [("f99", None)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for f, k in edges:
        if k is not None:
            a, b = find(("f", f)), find(("k", k))
            if a != b:
                parent[a] = b
    members = defaultdict(list)
    for f, k in edges:
        if k is not None:
            members[find(("f", f))].append(f)
    expected = {f: min(fs) for fs in members.values() for f in fs}
    df = spark.createDataFrame(edges, "f string, k string")
    got = {r["f"]: r["component"] for r in connected_components(df, "f", "k").collect()}
    assert got == expected


def test_latest_per_key_keeps_newest_and_groups_null_keys(spark):
    df = spark.createDataFrame([("a", "2026-01-01", 1), ("a", "2026-02-01", 2), (None, "2025-01-01", 3),
                                (None, "2025-05-01", 4)], "k string, run string, v int")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["run"]).collect()}
    assert got == {"a": 2, None: 4}


def test_snapshot_diff(spark):
    old = spark.createDataFrame([("h1", "d1", "10"), ("h1", "d2", "5"), ("h2", "d1", "7"), ("h3", "d1", "1"),
                                 ("h3", "d1", "2"), (None, "d1", "9")], "h string, d string, v string")
    new = spark.createDataFrame([("h1", "d1", "10"), ("h1", "d1", "10"), ("h1", "d2", "6"), ("h4", "d1", "3"),
                                 ("h3", "d1", "1")], "h string, d string, v string")
    got = {(r["h"], r["d"]): r["change"] for r in snapshot_diff(old, new, ["h", "d"], ["v"]).collect()}
    assert got == {("h1", "d2"): "changed", ("h2", "d1"): "removed", ("h4", "d1"): "added",
                   ("h3", "d1"): "changed"}


def test_validity_intervals(spark):
    runs = ["r1", "r2", "r3", "r4"]
    df = spark.createDataFrame([("a", "x", "r1"), ("a", "x", "r2"), ("a", "y", "r3"), ("a", "y", "r4"),
                                ("b", None, "r1"), ("b", None, "r3")], "k string, attr string, run string")
    got = sorted((r["k"], r["attr"], r["valid_from"], r["valid_to"])
                 for r in validity_intervals(df, "k", ["attr"], "run", runs).collect())
    assert got == [("a", "x", "r1", "r3"), ("a", "y", "r3", None), ("b", None, "r1", "r2"),
                   ("b", None, "r3", "r4")]


def test_dedupe_deals_rows_out_before_comparing_them(spark, monkeypatch):
    from chargewise.plans import profiling
    monkeypatch.setattr(profiling, "ROWS_PER_TASK", 10)
    rows = [(str(i % 30), None if i % 3 else " a") for i in range(60)]
    deduped = profiling.dedupe_raw_inpatient(spark.createDataFrame(rows, "a string, b string"))
    assert deduped.rdd.getNumPartitions() == 7
    assert sorted(map(str, deduped.collect())) == sorted(map(str, spark.createDataFrame(
        sorted(set(rows), key=str), "a string, b string").collect()))
