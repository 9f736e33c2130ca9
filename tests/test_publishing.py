"""Published tables answer like the raw ones; a backup restores a landing zone."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from chargewise import jobs, tables
from chargewise.plans import analyses
from chargewise.plans.marts import publish_warehouse
from chargewise.sources import backup
from tests.test_landing import manifest_df, pages_df


def test_stored_marts_answer_like_the_raw_tables(spark, medium_dir, scratch):
    wh = jobs.warehouse(spark, medium_dir)
    expected = sorted(map(str, analyses.pricing_findings(wh).collect()))
    for _ in range(2):
        published = publish_warehouse(wh.raw_inpatient, wh.raw_hospital_info, scratch)
        assert sorted(map(str, analyses.pricing_findings(published).collect())) == expected
    assert len(expected) > 4


def test_restored_pages_equal_the_landed_pages_of_finished_runs(spark, medium_dir):
    pages = tables.read_table(spark, medium_dir, tables.LANDED_PAGES)
    finished = tables.read_table(spark, medium_dir, tables.LANDING_MANIFESTS).select("dataset", "run_date").distinct()
    expected = {r["path"]: hashlib.md5(r["body"].encode()).hexdigest()
                for r in pages.join(finished, ["dataset", "run_date"]).collect()}
    restored = jobs.restore_runs_from_backup(spark, medium_dir)
    assert restored.columns == ["path", "dataset", "run_date", "records", "body_md5", "verified"]
    assert {r["path"]: r["body_md5"] for r in restored.collect()} == expected


def test_restore_ignores_pages_of_an_earlier_longer_backup(spark, scratch):
    def page(no, records):
        return f"raw/inpatient/2026-01-01/page_{no:04d}.json", "inpatient", "2026-01-01", no, json.dumps(records)

    unfinished = ("raw/inpatient/2026-02-01/page_0000.json", "inpatient", "2026-02-01", 0, "[]")
    for attempt, (landed, counts) in enumerate([([page(0, [{"a": "1"}]), page(1, [{"a": "2"}])], (2, 2)),
                                                ([page(0, [{"a": "é"}]), unfinished], (1, 1))]):
        manifests = manifest_df(spark, [(1, "inpatient", "2026-01-01", "u", 0, *counts, "t")])
        backup.backup_landed_runs(pages_df(spark, landed), manifests, f"{scratch}/objects", f"{scratch}/report{attempt}")
    rows = backup.restore_runs(spark, f"{scratch}/objects", f"{scratch}/landing").collect()
    assert [(r["path"], r["records"], r["verified"]) for r in rows] == [(page(0, [])[0], 1, True)]
    manifests = spark.read.parquet(f"{scratch}/landing/landing_manifests.parquet")
    assert manifests.select("segment_id", "pages", F.col("rows")).collect() == [(1, 1, 1)]


def test_restored_pages_are_stored_few_to_a_file(spark, scratch):
    landed = [(f"raw/inpatient/2026-01-01/page_{i:04d}.json", "inpatient", "2026-01-01", i, '[{"a": "1"}]')
              for i in range(100)]
    manifests = manifest_df(spark, [(1, "inpatient", "2026-01-01", "u", 0, 100, 100, "t")])
    before = spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")
    backup.backup_landed_runs(pages_df(spark, landed), manifests, f"{scratch}/objects", f"{scratch}/report")
    rows = backup.restore_runs(spark, f"{scratch}/objects", f"{scratch}/landing").collect()
    assert len(rows) == 100 and all(r["verified"] for r in rows)
    stored = spark.read.parquet(f"{scratch}/landing/landed_pages.parquet").groupBy("_metadata.file_name").count().collect()
    assert max(r["count"] for r in stored) <= backup.PAGES_PER_FILE
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == before
