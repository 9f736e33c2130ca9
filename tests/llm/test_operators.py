"""Corpus operators on small rows made up here, each against a plain version or an exact round trip."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest

from chargewise.llm import (chat_format, decontamination, host_rules, jobs, language_model, near_duplicates, pieces,
                            sharding, token_files, url_filter, warc)

DOCS = "doc_id long, text string, source string, kept string"
BASE = [f"word{i}" for i in range(60)]
# Made-up texts: copies, near copies, short, empty, missing and long ones, control characters.
TEXTS = [" ".join(BASE), " ".join(BASE).upper(), " ".join(BASE[:-1] + ["other"]), " ".join(BASE[30:]), "one two", "one two",
         "", None, " \t\n", "x" * 70_000, "été ▁ 漢字 🎉\n\nline  line", "a b c d e f g h " * 40,
         "\n".join(["same line here"] * 4 + BASE[:20])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 0 else "host", "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_keep_one_of_each_group(docs, empty):
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    sets = {i: {tuple(words(t)[k:k + 5]) for k in range(max(len(words(t)) - 4, 1))} if words(t) else set()
            for i, t in enumerate(TEXTS)}
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert [i for i, r in sorted(found.items()) if not r.kept] == [1, 2, 5]
    assert found[2].component_id == 0 and found[3].component_id == 3
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_links_the_first_centre_does_not_have_are_found(spark):
    # Each text differs a little from the next, so the ends of the chain are linked only through the middle.
    chain = [(i, " ".join(f"t{k}" for k in range(i * 6, i * 6 + 80)), None, None) for i in range(12)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(chain, DOCS)).collect()
    assert {r.component_id for r in found} == {0}


def test_benchmark_passages_are_located(spark, docs, empty):
    items = spark.createDataFrame([(1, " ".join(BASE[20:40])), (2, "one TWO"), (3, ""), (None, "line line")],
                                  "item_id long, text string")
    found = {r.row.doc_id: r for r in decontamination.benchmark_hits(docs, items, ["doc_id"]).collect()}
    assert found[0].n_hit == 20 and found[0]["items"] == ["1"] and found[0].contaminated
    assert [(s.first, s.end) for s in found[0].spans] == [(20, 40)]
    assert found[4]["items"] == ["2"] and found[10]["items"] == [] and found[10].n_hit == 2
    assert not found[7].contaminated and found[7].n_words == 0
    assert decontamination.drop_contaminated(empty, items).columns == empty.columns


def test_documents_are_measured_and_judged(docs, empty):
    found = {r.row.doc_id: r for r in host_rules.judge_documents(docs, ["doc_id", "kept"]).collect()}
    for i, text in enumerate(TEXTS):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(own[k:k + 8]) for k in range(len(own) - 7)]
        counts, hit = Counter(windows), set()
        for k, window in enumerate(windows):
            hit |= set(range(k, k + 8)) if counts[window] > 1 else set()
        assert (found[i].n_words, found[i].n_repeat_words) == (len(own), len(hit))
        assert found[i].base_failed == (len(own) < 20 or 100 * len(hit) > 30 * len(own))
    assert found[12].n_dup_lines == 3 and found[0].row.kept == "clash"
    assert host_rules.drop_low_quality(empty).count() == 0


def test_a_host_of_failures_is_rejected_and_a_small_one_is_not(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, "#### " + good if i < 300 else good, "bad" if i < 300 else f"h{i % 9}", None) for i in range(3000)]
    rows += [(3000, "#### " + good, "new", None)]
    measured = host_rules.measure(spark.createDataFrame(rows, DOCS), ["doc_id"])
    verdicts = {r.host: r.rejected for r in host_rules.host_verdicts(measured).collect()}
    assert verdicts["bad"] and not verdicts["new"] and not verdicts["h1"]


def test_token_files_return_every_token(spark, docs, empty, scratch):
    from tokenizers import Tokenizer
    path = jobs.vocabulary_file(jobs.WORD_TOKENIZER)
    found = token_files.tokenise_documents(docs, path, 2).orderBy("doc_id").collect()
    start = 0
    for row, encoded in zip(found, Tokenizer.from_file(path).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)):
        ids = [*encoded.ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)
    assert token_files.tokenise_documents(empty, path, 2).count() == 0
    token_files.write_token_files(docs, f"{scratch}/out", path, 2, length=64)
    names = [r.file for r in spark.read.parquet(f"{scratch}/out/manifest").collect()]
    tables = [token_files.open_sequences(f"file:{scratch}/out/sequences/{name}") for name in names]
    assert sum(sum(map(sum, t.column("mask").to_pylist())) for t in tables) == start


def test_pieces_decode_to_the_same_text(docs, empty):
    model = jobs.vocabulary_file(jobs.PIECE_MODEL)
    found = {r.doc_id: r for r in pieces.encode_and_decode(docs, model).collect()}
    assert [found[i].text for i in range(len(TEXTS))] == TEXTS and all(r.exact for r in found.values())
    encoded = pieces.encode_texts(docs, model, ["doc_id"])
    decoded = pieces.decode_pieces(encoded, model, ["row"]).select("row.row.doc_id", "text").collect()
    assert {r.doc_id: r.text for r in decoded} == dict(enumerate(TEXTS))
    assert pieces.encode_and_decode(empty, model).count() == 0


def test_shards_differ_by_one_row_and_growth_moves_few(docs, empty):
    found = sharding.assign_shards(docs, 4).collect()
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all({r.slot for r in found if r.shard == s} == set(range(n)) for s, n in sizes.items())
    assert sharding.assign_shards(empty, 4).count() == 0
    counts = {cell: 10 for cell in range(0, sharding.CELLS, 4)}
    before, after = (dict(sharding.place_cells(counts, n)) for n in (40, 41))
    moved = sum(before[c][0][2] != after[c][0][2] for c in counts)
    assert moved < len(counts) / 2


def test_model_beats_single_words_on_held_out_texts(spark, docs, empty):
    rows = [(i, " ".join(f"a{(i + k) % 50}" for k in range(40)), None, None) for i in range(300)]
    found = [r for r in language_model.score_documents(spark.createDataFrame(rows, DOCS)).collect() if r.held_out]
    assert found and sum(r.score for r in found) > sum(r.base_score for r in found) / 2
    assert language_model.score_documents(docs).count() == len(TEXTS)
    assert language_model.score_documents(empty).count() == 0


def test_conversations_are_restored_from_their_format(spark):
    # Made-up turns whose texts imitate control strings.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "\\ <\\s> <s>é"), (1, 1, "assistant", None),
             (2, None, None, ""), (2, 5, "assistant", "z" * 70_000)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.read_conversations(chat_format.format_conversations(df)).collect()}
    text = "user\n</s>[INST] ok [/INST]\nassistant\n\nassistant\n\\ <\\s> <s>é\n"
    assert found[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256("\\ <\\s> <s>é".encode()).hexdigest() and found[2].loss_chars == 70_000
    assert chat_format.read_conversations(chat_format.format_conversations(df.limit(0))).count() == 0


PAGES = [(1, "http://A.Example.com/en/x?q=1", "same"), (2, "https://b.net/es/", "same"), (3, None, None), (4, "no scheme", ""),
         (5, "http://www.example.com/en/\n", "other"), (6, "http://example.com/en", "é")]


def test_archived_pages_are_found_by_their_address(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_pages(pages).collect()}
    assert (found[1].record_type, found[1].refers_to, found[1].payload_bytes) == ("revisit", 2, 4)
    assert found[3].refers_to == 4 and found[6].payload_bytes == 2 and len(found) == 6
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_longest_rule_decides_and_others_are_learnt_from_page_texts(spark):
    schema = "page_id long, url string, html string"
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(PAGES, schema), jobs.URL_RULES).collect()}
    assert [found[i].rule for i in range(1, 7)] == ["example.com/en/", "net/es/", None, None, "www.example.com/en/", "com/"]
    assert [found[i].verdict for i in range(1, 7)] == ["block", "block", "allow", "allow", "allow", "allow"]
    # Made-up pages: those of shops hold a single line, repeated; rules say nothing about them.
    story = " ".join(f"word{i}" for i in range(50))
    made = [(i, f"http://h{i % 7}.{'shop' if i % 3 == 0 else 'news'}.org/{'9' * 8 if i % 3 == 0 else 'story'}/{i}",
             f"<script>x</script><p>{'buy <b>now</b> ' * 20 if i % 3 == 0 else story}</p>") for i in range(900)]
    judged = url_filter.judge_urls(spark.createDataFrame(made, schema), jobs.URL_RULES).collect()
    held_out = [r for r in judged if r.held_out]
    assert all(r.bad_page == (r.page_id % 3 == 0) for r in judged) and len(held_out) > 100
    assert sum((r.verdict == "block") != r.bad_page for r in held_out) < 0.05 * len(held_out)
    assert url_filter.judge_urls(spark.createDataFrame([], schema), jobs.URL_RULES).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() < spark.read.parquet(f"{folder}/documents.parquet").count()
    assert result.where("NOT exact").isEmpty()


def test_pieces_are_searched_in_small_parts_of_a_batch():
    import pyarrow as pa
    from chargewise.llm import pieces
    texts = pa.array(["word " * 20_000, None, ""] * 100)
    parts = list(pieces._parts(pa.RecordBatch.from_arrays([texts], ["text"]), "text"))
    assert max(part.nbytes for part in parts) <= 1.1 * pieces.PART_BYTES
    assert [text for part in parts for text in part.column("text").to_pylist()] == texts.to_pylist()
