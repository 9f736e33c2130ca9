"""Streaming jobs: final results equal batch answers, and restarts do not double count."""

from __future__ import annotations


from pyspark.sql import functions as F

from chargewise import jobs, tables
from chargewise.session import fresh_dir
from chargewise.streaming import pages as page_stream
from tests.compare import assert_same
from tests.test_landing import _records_of, manifest_df, pages_df


def _is_number_above_zero(text):
    if text is None:
        return False
    try:
        from decimal import Decimal, InvalidOperation
        value = Decimal(text.strip())
    except (InvalidOperation, AttributeError):
        return False
    return value.is_finite() and round(value, 2) > 0


def test_quality_monitor_matches_python_counts(spark, medium_dir):
    got = {r["run_date"]: r.asDict() for r in jobs.stream_quality_monitor(spark, medium_dir).collect()}
    pages = tables.read_table(spark, medium_dir, tables.LANDED_PAGES).where(F.col("dataset") == "inpatient")
    expected = {}
    for r in pages.collect():
        e = expected.setdefault(r["run_date"], dict(pages=0, unreadable_pages=0, records=0, missing_ccn=0,
                                                    missing_drg=0, bad_charge=0))
        e["pages"] += 1
        records = _records_of(r["body"])
        if records is None:
            e["unreadable_pages"] += 1
            continue
        for rec in records:
            low = {k.lower(): v for k, v in rec.items()}
            e["records"] += 1
            e["missing_ccn"] += low.get("rndrng_prvdr_ccn") is None
            e["missing_drg"] += low.get("drg_cd") is None
            e["bad_charge"] += not _is_number_above_zero(low.get("avg_submtd_cvrd_chrg"))
    assert {k: {c: v[c] for c in expected[k]} for k, v in got.items()} == expected


def test_quality_monitor_restart_does_not_double_count(spark, medium_dir):
    root = fresh_dir(spark, "monitor-restart")
    schema = tables.read_table(spark, medium_dir, tables.LANDED_PAGES).schema
    args = (spark, medium_dir, schema, "landed_pages.parquet", f"{root}/out", f"{root}/ckpt")
    first = sorted(map(tuple, page_stream.stream_quality_monitor(*args).collect()))
    second = sorted(map(tuple, page_stream.stream_quality_monitor(*args).collect()))
    assert first == second


def test_stream_load_equals_batch_load(spark, medium_dir):
    streamed = jobs.stream_pages_to_raw(spark, medium_dir).drop("_loaded_at")
    batch = jobs.load_latest_inpatient_run(spark, medium_dir).drop("_loaded_at")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_charge_stats_match_their_sql(spark, medium_dir):
    from chargewise.streaming.charges import STREAM_DRG_CHARGE_STATS_SQL
    assert_same(jobs.stream_drg_charge_stats(spark, medium_dir), medium_dir, STREAM_DRG_CHARGE_STATS_SQL)


def test_late_manifest_and_page_sent_again(spark, scratch):
    folder, work, raw = f"{scratch}/landing", f"{scratch}/work", f"{scratch}/raw"
    older = spark.createDataFrame([("old", "p", "2025-12-01", "t")],
                                  "ccn string, _source_file string, _run_date string, _loaded_at string")
    page_stream.loads.initialize_raw_table(older, raw)
    manifests = []

    def land(no, body):
        row = (f"raw/inpatient/2026-01-01/page_{no:04d}.json", "inpatient", "2026-01-01", no, body)
        pages_df(spark, [row]).coalesce(1).write.mode("append").parquet(folder)

    def stored():
        schema = spark.read.parquet(folder).schema
        table = page_stream.stream_pages_to_raw(spark, folder, schema, "*.parquet", lambda: manifest_df(spark, manifests),
                                                raw, work, files_per_batch=1)
        return sorted(r["ccn"] for r in table.collect())

    land(0, '[{"ccn": "a"}]')
    land(1, '[{"ccn": "b"}]')
    manifests.append((1, "inpatient", "2025-11-01", "u", 0, 1, 1, "t"))
    assert stored() == ["old"]
    manifests.append((2, "inpatient", "2026-01-01", "u", 0, 2, 2, "t"))
    assert stored() == ["a", "b", "old"]
    land(1, '[{"ccn": "c"}]')
    assert stored() == ["a", "c", "old"]
