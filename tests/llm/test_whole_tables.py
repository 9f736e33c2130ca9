"""Corpus queries on whole small tables with nulls and repeated rows, against plain versions in Python."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from chargewise.llm import chat_format, host_rules, jobs

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{FOLDER}/documents.parquet").collect()}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def found_by(query, spark, key, *columns):
    """The named columns of each row of a query, by its key, which no two rows share."""
    rows = query(spark, FOLDER).select(key, *columns).collect()
    found = {row[0]: tuple(row[1:]) for row in rows}
    assert len(found) == len(rows)
    return found


def repeated_places(own, length):
    windows = [tuple(own[k:k + length]) for k in range(len(own) - length + 1)]
    counts = Counter(windows)
    return {place for k, window in enumerate(windows) if counts[window] > 1 for place in range(k, k + length)}


def test_document_quality(spark, texts):
    expected = {}
    for doc_id, text in texts.items():
        own, lines = words(text), [line for line in text.split("\n") if words(line)]
        repeats = len(repeated_places(own, 8))
        expected[doc_id] = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                            repeats, len(own) < 20 or 100 * repeats > 30 * len(own))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert found_by(jobs.document_quality, spark, "doc_id", *columns) == expected
    documents = spark.read.parquet(f"{FOLDER}/documents.parquet")
    rejected = {r.host for r in host_rules.host_verdicts(host_rules.measure(documents, ["doc_id"])).where("rejected").collect()}
    sources = {r.doc_id: r.source for r in documents.collect()}
    assert found_by(jobs.document_quality, spark, "doc_id", "kept") == {
        doc_id: (not values[-1] and sources[doc_id] not in rejected,) for doc_id, values in expected.items()}


def test_duplicate_groups(spark, texts):
    sets, holders = {}, defaultdict(list)
    for doc_id, text in texts.items():
        own = words(lower(text))
        sets[doc_id] = {tuple(own[k:k + 5]) for k in range(max(len(own) - 4, 1))} if own else set()
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    smallest = {doc_id: doc_id for doc_id in sets}

    def root(doc_id):
        while smallest[doc_id] != doc_id:
            doc_id = smallest[doc_id]
        return doc_id

    for doc_id, own in sets.items():
        for other, shared in Counter(o for shingle in own for o in holders[shingle]).items():
            if 100 * shared >= 75 * (len(own) + len(sets[other]) - shared):
                low, high = sorted((root(doc_id), root(other)))
                smallest[high] = low
    assert found_by(jobs.duplicate_groups, spark, "doc_id", "n_shingles", "component_id", "kept") == {
        doc_id: (len(own), root(doc_id), root(doc_id) == doc_id) for doc_id, own in sets.items()}


def test_benchmark_overlap(spark, texts):
    def own_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    items_of = defaultdict(set)
    for item in spark.read.parquet(f"{FOLDER}/benchmark.parquet").collect():
        own = own_words(item.text)
        for k in range(max(len(own) - 12, 1) if own else 0):
            items_of[tuple(own[k:k + 13])].add(str(item.item_id))
    expected = {}
    for doc_id, text in texts.items():
        own, hit, items = own_words(text), set(), set()
        for length in {len(window) for window in items_of}:
            for k in range(len(own) - length + 1):
                if found := items_of.get(tuple(own[k:k + length])):
                    items |= found
                    hit |= set(range(k, k + length))
        expected[doc_id] = (len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
                            0 < len(hit) and 20 * len(hit) >= len(own))
    assert any(values[-1] for values in expected.values())
    assert found_by(jobs.benchmark_overlap, spark, "doc_id", "n_words", "n_hit", "n_items", "items_sha256",
                    "contaminated") == expected


def test_archived_pages(spark):
    payloads = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{FOLDER}/pages.parquet").collect()}
    newest = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = {}
    for page_id, payload in payloads.items():
        response = newest[payload] == page_id
        expected[page_id] = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                             "response" if response else "revisit", None if response else newest[payload])
    assert found_by(jobs.archived_pages, spark, "page_id", "payload_bytes", "payload_digest", "record_type",
                    "refers_to") == expected


def test_url_verdicts(spark):
    def fits(rule, host, path):
        name, slash, start = rule.partition("/")
        return (host == name or host.endswith("." + name)) and path.startswith(slash + start)

    found = found_by(jobs.url_verdicts, spark, "page_id", "host", "path", "rule", "verdict")
    for page in spark.read.parquet(f"{FOLDER}/pages.parquet").collect():
        rest = (page.url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        rule = max((r for r in jobs.URL_RULES if fits(r, lower(host), path)), key=len, default=None)
        *parts, verdict = found.pop(page.page_id)
        assert parts == [lower(host), path, rule] and verdict in ("allow", "block")
        assert rule is None or verdict == jobs.URL_RULES[rule]
    assert not found


def test_document_shards(spark, texts):
    found = found_by(jobs.document_shards, spark, "doc_id", "size", "text_crc32", "shard", "slot")
    assert {doc_id: row[:2] for doc_id, row in found.items()} == {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode())) for doc_id, text in texts.items()}
    slots = defaultdict(list)
    for _, _, shard, slot in found.values():
        slots[shard].append(slot)
    assert set(slots) == set(range(jobs.SHARDS)) and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_document_scores(spark, texts):
    end = None
    tokens = {doc_id: [*words(lower(text)), end] for doc_id, text in texts.items()}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts}
    counts = Counter(token for doc_id, own in tokens.items() if not held_out[doc_id] for token in own)
    total = counts.total()
    found = found_by(jobs.document_scores, spark, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score",
                     "score")
    assert {doc_id: row[:4] for doc_id, row in found.items()} == {
        doc_id: (held_out[doc_id], len(own), sum(token in counts for token in own), total) for doc_id, own in tokens.items()}
    for doc_id, own in tokens.items():
        base = sum(math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))) for token in own)
        assert found[doc_id][4] == pytest.approx(base, rel=1e-9) and found[doc_id][5] < 0
    unseen = [row for row in found.values() if row[0]]
    assert sum(row[5] for row in unseen) > sum(row[4] for row in unseen)


def test_formatted_conversations(spark):
    turns = spark.read.parquet(f"{FOLDER}/conversations.parquet")
    by_conversation = defaultdict(list)
    for row in turns.collect():
        by_conversation[row.conv_id].append(row)
    found = {r.conv_id: r for r in chat_format.read_conversations(chat_format.format_conversations(turns)).collect()}
    assert {conv_id: r.n_turns for conv_id, r in found.items()} == {c: len(rows) for c, rows in by_conversation.items()}
    compared = 0
    for conv_id, rows in by_conversation.items():
        # Only distinct turn numbers give one order that a plain version can state.
        if None in {v for r in rows for v in (r.turn, r.role)} or len({r.turn for r in rows}) < len(rows):
            continue
        rows.sort(key=lambda r: r.turn)
        whole = "".join(f"{r.role}\n{r.text or ''}\n" for r in rows)
        learnt = "".join(r.text or "" for r in rows if r.role == "assistant")
        assert found[conv_id].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (found[conv_id].loss_chars, found[conv_id].loss_sha256) == (
            len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        compared += 1
    assert compared > len(by_conversation) / 3
