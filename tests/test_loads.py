"""Loading landed runs: reconciliation, idempotent reruns and untouched runs."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from chargewise.sources import loads, store
from tests.test_landing import manifest_df, pages_df


def page(dataset, run, no, records):
    return (f"raw/{dataset}/{run}/page_{no:04d}.json", dataset, run, no, json.dumps(records))


@pytest.fixture
def raw_path(spark, tmp_path):
    path = str(tmp_path / f"raw-{uuid.uuid4().hex[:6]}")
    older = spark.createDataFrame([("h1", "d1", "p", "2025-12-01", "t0"), ("h2", "d1", "p", "2025-12-01", "t0")],
                                  "ccn string, drg string, _source_file string, _run_date string, _loaded_at string")
    loads.initialize_raw_table(older, path)
    return path


def test_load_replaces_only_its_run_and_reruns_cleanly(spark, raw_path, tmp_path):
    pages = pages_df(spark, [page("inpatient", "2026-01-01", 0, [{"CCN": "h1", "DRG": "d1"}, {"ccn": "h3"}]),
                             page("inpatient", "2026-01-01", 1, [{"ccn": "h4", "New": "x"}])])
    manifests = manifest_df(spark, [(1, "inpatient", "2026-01-01", "u", 0, 2, 3, "t")])
    for attempt in range(2):
        result = loads.load_run(pages, manifests, raw_path, "inpatient", str(tmp_path / f"w{attempt}"))
        assert (result.loaded, result.parsed_rows, result.stored_rows) == (True, 3, 3)
    table = loads.read_raw_table(spark, raw_path)
    assert table.columns == ["ccn", "drg", "new", "_source_file", "_run_date", "_loaded_at"]
    counts = {r["_run_date"]: r["count"] for r in table.groupBy("_run_date").count().collect()}
    assert counts == {"2025-12-01": 2, "2026-01-01": 3}
    assert table.where(F.col("_run_date") == "2025-12-01").where(F.col("new").isNotNull()).count() == 0
    assert table.where(F.col("_run_date") == "2026-01-01").select("_loaded_at").distinct().count() == 1


def test_shorter_rerun_leaves_no_stale_rows(spark, raw_path, tmp_path):
    manifests = manifest_df(spark, [(1, "inpatient", "2026-01-01", "u", 0, 1, 2, "t")])
    long_pages = pages_df(spark, [page("inpatient", "2026-01-01", 0, [{"ccn": "a"}, {"ccn": "b"}])])
    loads.load_run(long_pages, manifests, raw_path, "inpatient", str(tmp_path / "w1"))
    short_manifest = manifest_df(spark, [(1, "inpatient", "2026-01-01", "u", 0, 1, 1, "t")])
    short_pages = pages_df(spark, [page("inpatient", "2026-01-01", 0, [{"ccn": "c"}])])
    loads.load_run(short_pages, short_manifest, raw_path, "inpatient", str(tmp_path / "w2"))
    rows = loads.read_raw_table(spark, raw_path).where(F.col("_run_date") == "2026-01-01").collect()
    assert [r["ccn"] for r in rows] == ["c"]


def test_manifest_off_by_one_fails_with_table_intact(spark, raw_path, tmp_path):
    pages = pages_df(spark, [page("inpatient", "2025-12-01", 0, [{"ccn": "x"}])])
    manifests = manifest_df(spark, [(1, "inpatient", "2025-12-01", "u", 0, 1, 2, "t")])
    before = sorted(map(tuple, store.read_raw(spark, raw_path).collect()))
    with pytest.raises(loads.ReconciliationError):
        loads.load_run(pages, manifests, raw_path, "inpatient", str(tmp_path / "w"))
    assert sorted(map(tuple, store.read_raw(spark, raw_path).collect())) == before
    result = loads.load_run(pages, manifests, raw_path, "inpatient", str(tmp_path / "w2"), strict=False)
    assert (result.loaded, result.manifest_rows, result.parsed_rows, result.stored_rows) == (False, 2, 1, 2)


def test_newer_run_without_manifest_is_not_chosen(spark, raw_path, tmp_path):
    pages = pages_df(spark, [page("inpatient", "2026-01-01", 0, [{"ccn": "a"}]),
                             page("inpatient", "2026-02-01", 0, [{"ccn": "b"}])])
    manifests = manifest_df(spark, [(1, "inpatient", "2026-01-01", "u", 0, 1, 1, "t")])
    result = loads.load_run(pages, manifests, raw_path, "inpatient", str(tmp_path / "w"))
    assert result.run_date == "2026-01-01"


def test_unreadable_page_is_refused(spark, raw_path, tmp_path):
    pages = pages_df(spark, [("raw/inpatient/2026-01-01/page_0000.json", "inpatient", "2026-01-01", 0, '[{"a":')])
    manifests = manifest_df(spark, [(1, "inpatient", "2026-01-01", "u", 0, 1, 1, "t")])
    result = loads.load_run(pages, manifests, raw_path, "inpatient", str(tmp_path / "w"), strict=False)
    assert (result.loaded, result.parsed_rows) == (False, None)
    with pytest.raises(loads.ReconciliationError):
        loads.load_run(pages, manifests, raw_path, "inpatient", str(tmp_path / "w2"))


def test_hospital_information_results_envelope_and_repeats(spark, raw_path, tmp_path):
    body = {"results": [{"facility_id": "1"}, {"facility_id": "1"}], "count": 2}
    pages = pages_df(spark, [page("hospital_info", "2026-01-01", 0, body)])
    manifests = manifest_df(spark, [(1, "hospital_info", "2026-01-01", "u", 0, 1, 2, "t")])
    path = str(tmp_path / "info")
    result = loads.load_run(pages, manifests, path, "hospital_info", str(tmp_path / "w"))
    assert (result.loaded, result.stored_rows) == (True, 2)


def test_empty_run_replaces_its_earlier_rows(spark, raw_path, tmp_path):
    pages = pages_df(spark, [page("inpatient", "2025-12-01", 0, [])])
    manifests = manifest_df(spark, [(1, "inpatient", "2025-12-01", "u", 0, 1, 0, "t")])
    result = loads.load_run(pages, manifests, raw_path, "inpatient", str(tmp_path / "w"))
    assert (result.loaded, result.stored_rows) == (True, 0)
    assert loads.read_raw_table(spark, raw_path).count() == 0


def test_load_over_an_adopted_table_writes_its_run_alone(spark, raw_path, tmp_path):
    given, path = str(tmp_path / "given"), str(tmp_path / "adopted")
    loads.read_raw_table(spark, raw_path).write.parquet(given)
    store.adopt(spark, path, given)
    pages = pages_df(spark, [page("inpatient", "2026-01-01", 0, [{"ccn": "a", "new": "x"}])])
    manifests = manifest_df(spark, [(1, "inpatient", "2026-01-01", "u", 0, 1, 1, "t")])
    loads.load_run(pages, manifests, path, "inpatient", str(tmp_path / "w"))
    load = store.latest(spark, path).parts["2026-01-01"]
    assert store.staged_rows(spark, path, load) == 1
    table = loads.read_raw_table(spark, path)
    assert table.columns == ["ccn", "drg", "new", "_source_file", "_run_date", "_loaded_at"]
    assert sorted(r["ccn"] for r in table.collect()) == ["a", "h1", "h2"]


def test_readers_see_the_old_run_or_the_new_one(spark, raw_path):
    """A reader before, one during a load, and one after it; then the load is undone, twice."""
    def ids(table):
        return sorted(r["ccn"] for r in table.collect())

    early = loads.read_raw_table(spark, raw_path)
    new = early.limit(1).selectExpr("'h9' AS ccn", "drg", "_source_file", "_run_date", "_loaded_at")
    load = store.stage(new, raw_path, store.RUN_COLUMN)
    assert ids(loads.read_raw_table(spark, raw_path)) == ["h1", "h2"]
    store.commit(new, raw_path, store.RUN_COLUMN, load)
    assert ids(loads.read_raw_table(spark, raw_path)) == ["h9"] and ids(early) == ["h1", "h2"]
    for _ in range(2):
        store.roll_back(spark, raw_path, 1)
        assert ids(loads.read_raw_table(spark, raw_path)) == ["h1", "h2"]
        assert store.latest(spark, raw_path).number == 3
