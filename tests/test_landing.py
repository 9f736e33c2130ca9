"""Landed pages: payload shapes, record extraction, lineage and audits."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from chargewise import tables
from chargewise.functions.payload import count_records, parse_pages
from chargewise.sources import landing, loads

PAGE_SCHEMA = "path string, dataset string, run_date string, page_no bigint, body string"
MANIFEST_SCHEMA = ("segment_id bigint, dataset string, run_date string, source_url string, first_page bigint, "
                   "pages bigint, rows bigint, ingested_at string")


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def manifest_df(spark, rows):
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


@pytest.mark.parametrize("body,shape,count", [
    ('[{"a": 1}, {"a": 2}]', "array", 2),
    ('{"results": [{"a": 1}]}', "wrapped", 1),
    ('{"count": 0}', "other", 0),
    (' [ ] ', "array", 0),
    ('[{"a": "1"}, {"a": ', "invalid", None),
    ('{"results": [{"k": "v"}], "bad": }', "invalid", None),
    ('{"results": "x"}', "other", 0),
])
def test_page_shapes(spark, body, shape, count):
    df = parse_pages(pages_df(spark, [("raw/x/2026-01-01/page_0000.json", "x", "2026-01-01", 0, body)]))
    row = df.first()
    assert (row["shape"], row["record_count"]) == (shape, count)


def test_counting_records_gives_what_parsing_gives(spark):
    # Made-up bodies, some of them broken on purpose.
    bodies = ['[{"a": 1}, {"a": 2}]', ' [ ] ', '[1, {"a": 2}, null]', '[null]', '[{"a": {"b": [1]}}]', "[{'a': 1}]",
              '[[1], [2]]', '[1],[2]', '[1]],[', '[1] ]', '[{"a": "1"}, {"a": ', '[{"a": 1}] x', '[NaN]', '\n[1]', '[',
              '{"results": [{"a": 1}]}', '{"results": []}', '{"results": [1]}', '{"results": null}', '{"results": "x"}',
              '{"count": 0}', '{"results": [{"k": "v"}], "bad": }', '{} {}', '"text"', '1', 'null', '', ' ', None]
    pages = spark.createDataFrame(list(enumerate(bodies)), "page_no int, body string")
    counted, parsed = (f(pages).select("page_no", "shape", "record_count").orderBy("page_no").collect()
                       for f in (count_records, parse_pages))
    assert counted == parsed


def test_bare_and_wrapped_payloads_unwrap_to_records(spark):
    pages = pages_df(spark, [
        ("raw/inpatient/2026-01-01/page_0000.json", "inpatient", "2026-01-01", 0, '[{"a": 1}, {"a": 2}]'),
        ("raw/hospital_info/2026-01-01/page_0000.json", "hospital_info", "2026-01-01", 0,
         '{"results": [{"a": "x", "B": null}], "count": 1}'),
        ("raw/inpatient/2026-02-01/page_0000.json", "inpatient", "2026-02-01", 0, '[{"a": '),
    ])
    manifests = manifest_df(spark, [(1, "inpatient", "2026-01-01", "u", 0, 1, 2, "t"),
                                    (2, "hospital_info", "2026-01-01", "u", 0, 1, 1, "t")])
    rows = landing.unwrap_page_payloads(pages, manifests).orderBy("path", "record_no").collect()
    assert [(r["dataset"], r["record_no"], r["record"]) for r in rows] == [
        ("hospital_info", 0, {"a": "x", "B": None}),
        ("inpatient", 0, {"a": "1"}),
        ("inpatient", 1, {"a": "2"}),
    ]


def test_invalid_page_of_finished_run_fails(spark):
    pages = pages_df(spark, [("raw/inpatient/2026-01-01/page_0000.json", "inpatient", "2026-01-01", 0, '[{"a": ')])
    manifests = manifest_df(spark, [(1, "inpatient", "2026-01-01", "u", 0, 1, 1, "t")])
    with pytest.raises(Exception, match="not valid JSON"):
        landing.unwrap_page_payloads(pages, manifests).collect()


def test_a_run_is_read_by_column_name_whatever_the_spelling(spark, scratch):
    run = "2027-03-01"
    bodies = ['[{"Ward": "07", "Beds": "40"}, {"Ward": "12", "Beds": null}]', "[]", '[{"BEDS": "9", "Wing": "east", "WARD": "007"}]']
    pages = pages_df(spark, [(f"raw/inpatient/{run}/page_{no:04d}.json", "inpatient", run, no, body)
                             for no, body in enumerate(bodies)])
    table = loads.scan_run(pages, "inpatient", run, f"{scratch}/pages")
    assert table.columns == ["ward", "beds", "wing", "_source_file", "_run_date", "_loaded_at"]
    assert {tuple(row) for row in table.drop("_run_date", "_loaded_at").collect()} == {
        ("07", "40", None, "page_0000.json"), ("12", None, None, "page_0000.json"), ("007", "9", "east", "page_0002.json")}
    assert table.select("_run_date", "_loaded_at").distinct().count() == 1


def test_scan_of_run_without_pages_fails(spark, scratch):
    pages = pages_df(spark, [("raw/inpatient/2026-01-01/page_0000.json", "inpatient", "2026-01-01", 0, "[]")])
    with pytest.raises(FileNotFoundError):
        loads.scan_run(pages, "inpatient", "2026-03-01", f"{scratch}/pages")


def test_scan_of_run_with_a_broken_page_fails(spark, scratch):
    # The cut-off page is made up for the test.
    pages = pages_df(spark, [("raw/inpatient/2026-01-01/page_0000.json", "inpatient", "2026-01-01", 0, '[{"a": ')])
    with pytest.raises(ValueError, match="not valid JSON"):
        loads.scan_run(pages, "inpatient", "2026-01-01", f"{scratch}/pages")


def test_latest_run_ignores_runs_without_manifest(spark):
    manifests = manifest_df(spark, [(1, "inpatient", "2026-01-01", "u", 0, 1, 5, "t"),
                                    (2, "inpatient", "2026-01-01", "u", 1, 2, 7, "t"),
                                    (3, "hospital_info", "2025-12-01", "u", 0, 1, 3, "t")])
    rows = {r["dataset"]: (r["run_date"], r["pages"], r["rows"])
            for r in landing.select_latest_runs(manifests).collect()}
    assert rows == {"inpatient": ("2026-01-01", 3, 12), "hospital_info": ("2025-12-01", 1, 3)}


def test_page_overlap_counts_records_repeated_from_previous_page(spark):
    pages = pages_df(spark, [
        ("p0", "hospital_info", "2026-01-01", 0, '{"results": [{"A": "1"}, {"a": "2"}]}'),
        ("p1", "hospital_info", "2026-01-01", 1, '{"results": [{"a": "2"}, {"a": "2"}, {"a": "3"}, {"a": " 2"}]}'),
        ("p3", "hospital_info", "2026-01-01", 3, '{"results": [{"a": "3"}]}'),
    ])
    rows = landing.page_overlap_detection(pages).collect()
    assert [(r["page_no"], r["repeated"]) for r in rows] == [(1, 2)]


def _records_of(body):
    try:
        payload = json.loads(body)
    except json.JSONDecodeError:
        return None
    if isinstance(payload, list):
        return payload
    if isinstance(payload, dict):
        res = payload.get("results")
        return res if isinstance(res, list) else []
    return []


def test_landed_audit_matches_python_json(spark, medium_dir):
    pages = tables.read_table(spark, medium_dir, tables.LANDED_PAGES)
    manifests = tables.read_table(spark, medium_dir, tables.LANDING_MANIFESTS)
    audit = {r["path"]: r for r in landing.landed_page_audit(pages, manifests).collect()}
    for r in pages.collect():
        records = _records_of(r["body"])
        got = audit[r["path"]]
        if records is None:
            assert got["shape"] == "invalid" and got["records"] is None
        else:
            keys = {k.lower() for rec in records for k in rec}
            assert got["records"] == len(records)
            assert got["distinct_keys"] == len(keys)


def test_raw_schema_drift_reports_added_and_missing(spark):
    pages = pages_df(spark, [
        ("p0", "inpatient", "2026-01-01", 0, '[{"A": "1", "New": "x"}, {"a": "2"}]'),
        ("p1", "inpatient", "2026-02-01", 0, '[{"b": "1"}]'),
    ])
    drift = landing.raw_schema_drift(pages, {"inpatient": ["a", "b", "_run_date"]})
    got = sorted((r["run_date"], r["column_name"], r["change"], r["records"]) for r in drift.collect())
    assert got == [("2026-01-01", "b", "missing", 0), ("2026-01-01", "new", "added", 1),
                   ("2026-02-01", "a", "missing", 0)]


def test_unwrap_keeps_repeats_and_exact_text(spark, medium_dir):
    pages = tables.read_table(spark, medium_dir, tables.LANDED_PAGES)
    manifests = tables.read_table(spark, medium_dir, tables.LANDING_MANIFESTS)
    finished = {(r["dataset"], r["run_date"]) for r in manifests.select("dataset", "run_date").collect()}
    expected = 0
    for r in pages.collect():
        if (r["dataset"], r["run_date"]) in finished:
            expected += len(_records_of(r["body"]))
    df = landing.unwrap_page_payloads(pages, manifests)
    assert df.count() == expected
    sample = df.where(F.col("record_no") == 0).orderBy("path").first()
    body = pages.where(F.col("path") == sample["path"]).first()["body"]
    first = _records_of(body)[0]
    assert sample["record"] == {k: (None if v is None else str(v)) for k, v in first.items()}


def test_raw_schema_drift_matches_python_json(spark):
    from tests.conftest import data_root
    tables_dir = os.path.join(data_root(), "sf0.1")
    pages = tables.read_table(spark, tables_dir, tables.LANDED_PAGES)
    reference = {"inpatient": tables.read_table(spark, tables_dir, tables.RAW_INPATIENT).columns,
                 "hospital_info": tables.read_table(spark, tables_dir, tables.RAW_HOSPITAL_INFO).columns}
    got = {(r["dataset"], r["run_date"], r["column_name"]): (r["change"], r["records"])
           for r in landing.raw_schema_drift(pages, reference).collect()}
    carried, runs = {}, set()
    for r in pages.collect():
        runs.add((r["dataset"], r["run_date"]))
        records = _records_of(r["body"])
        for rec in records or []:
            for key in {k.lower() for k in rec}:
                carried[(r["dataset"], r["run_date"], key)] = carried.get((r["dataset"], r["run_date"], key), 0) + 1
    expected = {}
    for (ds, run, key), n in carried.items():
        if key not in reference[ds]:
            expected[(ds, run, key)] = ("added", n)
    for ds, run in runs:
        for col in reference[ds]:
            if col not in tables.LINEAGE_COLUMNS and (ds, run, col) not in carried:
                expected[(ds, run, col)] = ("missing", 0)
    assert got == expected


def test_backup_writes_every_page_unchanged_and_one_manifest_per_run(spark, medium_dir, tmp_path):
    import json as _json
    from chargewise.sources import backup
    pages = tables.read_table(spark, medium_dir, tables.LANDED_PAGES)
    manifests = tables.read_table(spark, medium_dir, tables.LANDING_MANIFESTS)
    root = str(tmp_path / "objects")
    for attempt in range(2):
        report = backup.backup_landed_runs(pages, manifests, root, str(tmp_path / f"report{attempt}")).collect()
    files = sorted(os.path.relpath(os.path.join(d, f), root) for d, _, fs in os.walk(root) for f in fs)
    assert files == sorted(r["object_key"] for r in report)
    for r in pages.collect():
        with open(os.path.join(root, r["path"]), encoding="utf-8") as fh:
            assert fh.read() == r["body"]
    runs = {(r["dataset"], r["run_date"]): r for r in landing.manifest_totals(manifests).collect()}
    for (ds, run), totals in runs.items():
        with open(os.path.join(root, "raw", ds, run, "_manifest.json"), encoding="utf-8") as fh:
            doc = _json.load(fh)
        assert (doc["pages"], doc["rows"], doc["ingested_at"]) == (totals["pages"], totals["rows"],
                                                                   totals["ingested_at"])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_scan_reads_only_the_finished_run_beside_an_unreadable_unfinished_one(spark, scale):
    from chargewise import jobs
    from tests.conftest import data_root
    tables_dir = os.path.join(data_root(), scale)
    manifests = tables.read_table(spark, tables_dir, tables.LANDING_MANIFESTS)
    run = landing.latest_run(manifests, "inpatient")
    pages = tables.read_table(spark, tables_dir, tables.LANDED_PAGES)
    expected = sum(len(_records_of(r["body"])) for r in pages.where(
        (F.col("dataset") == "inpatient") & (F.col("run_date") == run)).collect())
    scanned = jobs.scan_landed_inpatient_run(spark, tables_dir)
    assert scanned.count() == expected
    assert {r["_run_date"] for r in scanned.select("_run_date").distinct().collect()} == {run}


def test_page_overlap_matches_python_json(spark):
    from tests.conftest import data_root
    tables_dir = os.path.join(data_root(), "sf0.1")
    pages = tables.read_table(spark, tables_dir, tables.LANDED_PAGES)
    got = sorted(tuple(r) for r in landing.page_overlap_detection(pages).collect())
    identities = {}
    for r in pages.collect():
        records = _records_of(r["body"])
        if records is not None:
            identities[(r["dataset"], r["run_date"], r["page_no"])] = [
                json.dumps(sorted({k.lower(): v for k, v in rec.items()}.items())) for rec in records]
    expected = []
    for (ds, run, page), ids in identities.items():
        before = identities.get((ds, run, page - 1))
        if before is not None:
            n = sum(1 for i in ids if i in set(before))
            if n:
                expected.append((ds, run, page, n))
    assert got == sorted(expected)
