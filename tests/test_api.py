"""The parallel paged fetch: stop rules, caps, oversize pages and resume."""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from chargewise.sources import api, store

# The made-up transport below runs in executor workers; ship it with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ListTransport:
    """A made-up source serving ``n_rows`` records; may fail or overserve from a page on."""

    n_rows: int
    wrapped: bool = False
    fail_from_page: int | None = None
    oversize_page: int | None = None

    def __call__(self, url, params):
        offset, size = int(params["offset"]), int(params["size"])
        page_no = offset // size
        if self.fail_from_page is not None and page_no >= self.fail_from_page:
            raise ConnectionError("made-up outage")
        stop = offset + size + (1 if page_no == self.oversize_page else 0)
        rows = [{"Id": str(i)} for i in range(offset, min(stop, self.n_rows))]
        return json.dumps({"results": rows, "count": len(rows)} if self.wrapped else rows)


def landed(spark, root, run="2026-01-01"):
    return (spark.read.parquet(f"{root}/landed_pages").where(F.col("run_date") == run)
            .orderBy("page_no").collect())


@pytest.mark.parametrize("rows,pages", [(0, 0), (4, 2), (5, 3)])
def test_stop_on_empty_or_short_page(spark, tmp_path, rows, pages):
    root = str(tmp_path / "landing")
    source = api.PagedSource("inpatient", "https://source.invalid", 2)
    result = api.ingest(spark, source, root, ListTransport(rows), run_date="2026-01-01", wave_pages=2)
    assert (result.pages, result.rows) == (pages, rows)
    if pages:
        assert [r["page_no"] for r in landed(spark, root)] == list(range(pages))
    manifest = spark.read.parquet(f"{root}/landing_manifests").first()
    assert (manifest["pages"], manifest["rows"]) == (pages, rows)


def test_empty_fetch_replaces_the_pages_of_an_earlier_one(spark, tmp_path):
    root = str(tmp_path / "landing")
    source = api.PagedSource("inpatient", "https://source.invalid", 2)
    for rows in (1, 0):
        api.ingest(spark, source, root, ListTransport(rows), run_date="2026-01-01", wave_pages=2)
        assert len(landed(spark, root)) == rows


def test_oversized_page_is_an_error(spark, tmp_path):
    source = api.PagedSource("inpatient", "https://source.invalid", 2)
    with pytest.raises(RuntimeError, match="more than the page size"):
        api.ingest(spark, source, str(tmp_path / "l"), ListTransport(9, oversize_page=1), run_date="2026-01-01")


def test_errors_past_the_end_are_ignored(spark, tmp_path):
    source = api.PagedSource("inpatient", "https://source.invalid", 2)
    result = api.ingest(spark, source, str(tmp_path / "l"), ListTransport(3, fail_from_page=2),
                        run_date="2026-01-01", wave_pages=4)
    assert result.rows == 3


def test_resume_after_a_stop_gives_each_page_once(spark, tmp_path):
    root = str(tmp_path / "landing")
    source = api.PagedSource("inpatient", "https://source.invalid", 2)
    with pytest.raises(RuntimeError):
        api.ingest(spark, source, root, ListTransport(9, fail_from_page=3), run_date="2026-01-01", wave_pages=2)
    result = api.ingest(spark, source, root, ListTransport(9), run_date="2026-01-01", wave_pages=2, resume=True)
    assert (result.pages, result.rows) == (5, 9)
    ids = [rec["Id"] for r in landed(spark, root) for rec in json.loads(r["body"])]
    assert ids == [str(i) for i in range(9)]


def test_a_fetch_stopped_twice_goes_on_from_the_second_stop(spark, tmp_path):
    root = str(tmp_path / "landing")
    source = api.PagedSource("inpatient", "https://source.invalid", 2)
    for stop in (3, 8):
        with pytest.raises(RuntimeError, match=f"page {stop}"):
            api.ingest(spark, source, root, ListTransport(23, fail_from_page=stop), run_date="2026-01-01", wave_pages=2,
                       resume=True)
    result = api.ingest(spark, source, root, ListTransport(23), run_date="2026-01-01", wave_pages=2, resume=True)
    assert (result.pages, result.rows) == (12, 23)
    waves = spark.read.parquet(f"{root}/_fetching/inpatient/2026-01-01/{result.attempt}/waves")
    assert waves.where("wave = '00000008'").count() > 0
    ids = [rec["Id"] for r in landed(spark, root) for rec in json.loads(r["body"])]
    assert ids == [str(i) for i in range(23)]


def test_a_long_fetch_takes_few_waves(spark, tmp_path):
    root = str(tmp_path / "landing")
    source = api.PagedSource("inpatient", "https://source.invalid", 2)
    result = api.ingest(spark, source, root, ListTransport(121), run_date="2026-01-01", wave_pages=2)
    assert (result.pages, result.rows) == (61, 121)
    assert [r["page_no"] for r in landed(spark, root)] == list(range(61))
    waves = spark.read.parquet(f"{root}/_fetching/inpatient/2026-01-01/{result.attempt}/waves")
    assert sorted(int(r["wave"]) for r in waves.select("wave").distinct().collect()) == [0, 2, 6, 14, 30]
    files = spark.read.parquet(f"{root}/landed_pages").groupBy("_metadata.file_name").count().collect()
    assert max(r["count"] for r in files) <= store.PAGES_PER_FILE
    # Each task asks for at most one page past the end.
    assert waves.where("page_no > 60").count() <= 2


def test_fetched_pages_are_counted_without_making_their_records(spark, capsys):
    source = api.PagedSource("inpatient", "https://source.invalid", 2)
    wave = api.fetch_wave(spark, source, ListTransport(3), 0, 2)
    assert [(r["page_no"], r["shape"], r["record_count"]) for r in wave.orderBy("page_no").collect()] == [
        (0, "array", 2), (1, "array", 1)]
    wave.explain()
    assert "from_json(ArrayType" not in capsys.readouterr().out


def test_same_day_rerun_replaces_the_run(spark, tmp_path):
    root = str(tmp_path / "landing")
    source = api.PagedSource("inpatient", "https://source.invalid", 2)
    api.ingest(spark, source, root, ListTransport(7), run_date="2026-01-01")
    api.ingest(spark, source, root, ListTransport(3), run_date="2026-01-01")
    assert [r["page_no"] for r in landed(spark, root)] == [0, 1]


def test_source_without_url_is_an_error():
    with pytest.raises(ValueError):
        api.PagedSource("inpatient", "", 5000)


def test_page_size_does_not_change_the_records(spark, tmp_path):
    ids = {}
    for size in (2, 3):
        root = str(tmp_path / f"landing{size}")
        source = api.PagedSource("inpatient", "https://source.invalid", size)
        api.ingest(spark, source, root, ListTransport(10), run_date="2026-01-01", wave_pages=3)
        ids[size] = [rec["Id"] for r in landed(spark, root) for rec in json.loads(r["body"])]
    assert ids[2] == ids[3] == [str(i) for i in range(10)]


class _Response:
    def __init__(self, text):
        self._text = text

    def read(self):
        return self._text.encode("utf-8")

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_transport_retries_rate_limits_then_succeeds(monkeypatch):
    import urllib.error
    calls = []

    def fake_urlopen(request, timeout):
        calls.append((request.full_url, request.get_header("User-agent"), timeout))
        if len(calls) < 3:
            raise urllib.error.HTTPError(request.full_url, 429, "made-up rate limit", {}, None)
        return _Response('[{"a": "1"}]')

    monkeypatch.setattr(api.urllib.request, "urlopen", fake_urlopen)
    transport = api.HttpTransport(retries=5, backoff=0.0, timeout=7)
    assert transport("https://source.invalid/data", {"offset": 10, "size": 5}) == '[{"a": "1"}]'
    assert len(calls) == 3
    assert calls[0][0] == "https://source.invalid/data?offset=10&size=5" and calls[0][2] == 7


def test_http_transport_does_not_retry_client_errors(monkeypatch):
    import urllib.error
    calls = []

    def fake_urlopen(request, timeout):
        calls.append(request.full_url)
        raise urllib.error.HTTPError(request.full_url, 404, "made-up missing page", {}, None)

    monkeypatch.setattr(api.urllib.request, "urlopen", fake_urlopen)
    with pytest.raises(urllib.error.HTTPError):
        api.HttpTransport(retries=5, backoff=0.0)("https://source.invalid/data", {"offset": 0, "size": 5})
    assert len(calls) == 1
