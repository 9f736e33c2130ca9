"""Replacing runs, unusual pages and long chains of links, on small made-up rows."""

from __future__ import annotations

import pytest

from chargewise import jobs
from chargewise.functions.payload import lower_keys, parse_pages
from chargewise.operators.components import connected_components
from chargewise.sources import store


def test_replacing_a_run_keeps_the_others_in_a_static_session(spark, scratch):
    schema = "v string, _run_date string"
    store.write_raw(spark.createDataFrame([("a", "2026-01-01"), ("b", "2026-02-01")], schema), f"{scratch}/raw")
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        store.write_raw(spark.createDataFrame([("c", "2026-02-01")], schema), f"{scratch}/raw")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    assert sorted(r.v for r in store.read_raw(spark, f"{scratch}/raw").collect()) == ["a", "c"]


@pytest.mark.parametrize("body,shape", [
    ('[{"a":"1"}][{"a":"2"}]', "invalid"), ("[]x", "invalid"), ("[],[]", "invalid"), ("[] ", "array"),
    ('{"results":[]} {}', "invalid"), ('{"results":[{"a":"1"}]}', "wrapped"), ('"text"', "other")])
def test_text_after_the_first_json_value_is_invalid(spark, body, shape):
    assert parse_pages(spark.createDataFrame([(body,)], "body string")).first()["shape"] == shape


def test_two_spellings_of_a_key_are_one_column(spark):
    page = parse_pages(spark.createDataFrame([('[{"A":"1","a":"2"}]',)], "body string"))
    assert page.select(lower_keys(page.records[0]).alias("r")).first()["r"] == {"a": "2"}


def test_a_chain_of_300_facilities_is_one_component(spark):
    links = [(f"f{i:03d}", f"address {i + k}") for i in range(300) for k in (0, 1)]
    found = connected_components(spark.createDataFrame(links, "facility string, address string"), "facility", "address")
    assert {r.component for r in found.collect()} == {"f000"}


def test_a_table_stored_as_a_folder_streams_like_a_file(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/raw_inpatient_charges.parquet")
    raw.repartition(3).write.parquet(f"{scratch}/raw_inpatient_charges.parquet")
    one, other = (sorted(map(str, jobs.stream_drg_charge_stats(spark, folder).collect())) for folder in (small_dir, scratch))
    assert one == other and one
