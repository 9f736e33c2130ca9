"""Packing, collocations and source differences against plain versions, on the small tables with odd rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from chargewise.llm import collocations, divergence, jobs, packing
from chargewise.llm.encoder import TextEncoder

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def rows(spark):
    return spark.read.parquet(f"{FOLDER}/documents.parquet").collect()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def test_remembered_words_give_the_ids_of_whole_texts(name, rows, monkeypatch):
    import pyarrow as pa
    from tokenizers import Tokenizer
    path = jobs.vocabulary_file(name)
    # Made-up texts that mix kinds of white space, apostrophes, special strings and letters beyond ASCII.
    parts = ["a", "B", "é", "é", " ", "  ", "\n", " ", "　", "'", "'s", "'LL", ",", "—", "5", "½", "漢", "İ", "\x1c",
             "<|endoftext|>", "<|", "🎉"]
    choose = np.random.default_rng(1)
    texts = [r.text for r in rows] + ["".join(choose.choice(parts, choose.integers(0, 30))) for _ in range(3000)]
    with open(path, encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    monkeypatch.setattr("chargewise.llm.encoder.REMEMBERED", 1000)
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    found = []
    for at in range(0, len(texts), 500):
        ids, ends = encoder.encode(pa.array(texts[at:at + 500], pa.string()))
        found += [run.tolist() for run in np.split(ids, ends[:-1])]
    assert found == expected


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_every_token_is_packed_once_without_padding(spark, rows):
    from tokenizers import Tokenizer
    path = jobs.vocabulary_file(jobs.BYTE_TOKENIZER)
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet").repartition(5)
    pieces = packing.pack_documents(docs, path, 1)
    found = pieces.collect()
    encoded = Tokenizer.from_file(path).encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    expected = {r.doc_id: np.array([*e.ids, 1], "<u4") for r, e in zip(rows, encoded)}
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for piece in found:
        of_doc[piece.doc_id].append(piece)
        of_sequence[piece.sequence_id].append(piece)
    assert of_doc.keys() == expected.keys()
    for doc_id, parts in of_doc.items():
        at = 0
        for piece in sorted(parts, key=lambda p: p.start):
            assert piece.start == at and piece.length > 0 and piece.doc_tokens == len(expected[doc_id])
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(expected[doc_id][piece.start:at])
        assert at == len(expected[doc_id])
    for parts in of_sequence.values():
        at = 0
        for piece in sorted(parts, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 2048 and at & (at - 1) == 0
    whole = {r.sequence_id: r.ids for r in packing.sequences(pieces).collect()}
    assert sum(map(len, whole.values())) == 2 * sum(map(len, expected.values()))


def test_similar_documents_share_sequences(spark):
    # Made-up documents on two subjects, in mixed order.
    subjects = [[f"{name}{i}" for i in range(200)] for name in ("river", "market")]
    choose = np.random.default_rng(2)
    docs = [(i, " ".join(choose.choice(subjects[i % 2], 100))) for i in range(400)]
    found = packing.pack_documents(spark.createDataFrame(docs, "doc_id long, text string"), jobs.vocabulary_file(
        jobs.BYTE_TOKENIZER), 1).collect()
    kinds = defaultdict(list)
    for piece in found:
        kinds[piece.sequence_id].append(piece.doc_id % 2)
    alike = sum(max(Counter(k).values()) for k in kinds.values())
    assert alike > 0.8 * len(found)


def plain_collocations(rows, min_count, top):
    f, n = Counter(), Counter()
    for row in rows:
        lang = row.lang if row.lang is not None else "und"
        for piece in re.split("[.,;:!?\n-\r]", lower(row.text)):
            words = re.findall("[^\x20\t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    covered = set()
    for lang, *words in candidates:
        if len(words) == 3:
            covered |= {p for p in ((lang, *words[:2]), (lang, *words[1:]))
                        if 100 * candidates[lang, *words] >= 50 * candidates[p]}
    found = defaultdict(list)
    for (lang, *words), a in candidates.items():
        if (lang, *words) not in covered:
            sides = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(sides))
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, n[lang], -score) for lang, best in found.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1)}


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_a_plain_count(spark, rows, top):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet").repartition(4)
    found = {tuple(r) for r in collocations.top_collocations(docs, top).collect()}
    assert found == plain_collocations(rows, 10, top)


def plain_differences(rows, top):
    count, documents, groups = Counter(), Counter(), defaultdict(set)
    for row in rows:
        lang, source = row.lang or "", row.source or ""
        groups[lang].add(source)
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower(row.text))
        count.update((lang, source, term) for term in terms)
        documents.update((lang, term) for term in set(terms))
    found = set()
    for lang, sources in groups.items():
        terms = [term for (of, term), n in documents.items() if of == lang and n >= 3]

        def shares(counts):
            return [1 + 10**9 * (c + 1) // (sum(counts) + len(terms)) for c in counts]
        counts = {s: [count[lang, s, t] for t in terms] for s in sources}
        own = {s: shares(c) for s, c in counts.items()}
        whole = shares([sum(c) for c in zip(*counts.values())])
        for s in sources:
            pairs = [(-sum((p - q)**2 // q for p, q in zip(own[s], own[o])), o.encode()) for o in sources - {s}]
            words = [(-((p - q)**2 // q), t.encode()) for t, c, p, q in zip(terms, counts[s], own[s], whole) if c and p > q]
            found |= {(lang, s, part, item.decode(), -value, rank) for part, best in (
                ("pair", sorted(pairs)), ("term", sorted(words)[:top])) for rank, (value, item) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("block", [500_000, 100])
def test_source_differences_equal_a_plain_comparison(spark, rows, block):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet").repartition(4)
    assert {tuple(r) for r in divergence.audit_sources(docs, block_counts=block).collect()} == plain_differences(rows, 200)


def test_empty_and_wordless_tables(spark):
    schema = "doc_id long, text string, lang string, source string, term string, n long"
    empty = spark.createDataFrame([], schema)
    wordless = spark.createDataFrame([(None, None, None, None, "x", 1), (2, " .\n", "en", "a", "x", 1), (2, "", "en", "b", "x", 1)],
                                     schema)
    path = jobs.vocabulary_file(jobs.BYTE_TOKENIZER)
    assert packing.pack_documents(empty, path, 1).count() == 0
    assert packing.pack_documents(wordless, path, 1).count() >= 3
    assert collocations.top_collocations(empty).count() == collocations.top_collocations(wordless).count() == 0
    assert divergence.audit_sources(empty).count() == 0
    assert {tuple(r) for r in divergence.audit_sources(wordless).collect()} == {
        ("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
