r"""Chat conversations as single training texts, with the spans to learn from.

Every turn is written as ``<s>[INST]role[/INST]text</s>``. Control strings that
occur inside a role or a text are broken up with a backslash (``</s>`` becomes
``<\/s>``, and a backslash is doubled), so no text can pose as a turn and
reading restores it exactly. The loss mask covers the texts of the assistant,
as ranges of characters of the formatted text.

Turns are assembled column-wise: all lengths are known beforehand, their
running sums say where each part goes, and headers and texts are copied into
one buffer that Arrow then reads as the texts of whole conversations.

A conversation of any length works: turns are spread over tasks in order, and
a conversation that spans batches or tasks is kept in several pieces, whose
order ``first_turn`` and ``piece`` give. Null roles and texts are empty. Turns
with the same number are ordered by role and text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chargewise.llm.store import prepare, stored
from chargewise.llm.words import text_bytes

BEFORE_ROLE, AFTER_ROLE, AFTER_TEXT = "<s>[INST]", "[/INST]", "</s>"
ASSISTANT = "assistant"
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
# Texts of at least so many bytes are copied one by one, shorter ones all at once.
_LARGE = 1 << 16

_PIECES = ("conv_id long, first_turn long, piece long, formatted string, "
           "loss array<struct<first: long, end: long>>")
_SPAN = pa.struct([("first", pa.int64()), ("end", pa.int64())])


def escape(texts: pa.Array) -> pa.Array:
    """Break up control strings inside texts."""
    texts = pc.replace_substring(texts.cast(pa.string()).fill_null(""), "\\", "\\\\")
    texts = pc.replace_substring_regex(texts, r"<(/?s>)", r"<\\\1")
    return pc.replace_substring_regex(texts, r"\[(/?INST\])", r"[\\\1")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _scatter(out: np.ndarray, at: np.ndarray, texts: pa.Array) -> None:
    """Copy each text to its place in ``out``."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    for row in np.flatnonzero(sizes >= _LARGE):
        out[at[row]:at[row] + sizes[row]] = data[offsets[row]:offsets[row + 1]]
    small = np.where(sizes < _LARGE, sizes, 0)
    ends = np.cumsum(small)
    steps = np.arange(ends[-1]) - np.repeat(ends - small, small)
    out[steps + np.repeat(at, small)] = data[steps + np.repeat(offsets[:-1], small)]


def assemble(conversations: np.ndarray, roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Format turns in order: the first row of each conversation, its text and its loss spans."""
    learn = pc.equal(roles.fill_null(""), ASSISTANT).to_numpy(zero_copy_only=False)
    roles, texts = escape(roles), escape(texts)
    fixed = [np.frombuffer(part.encode(), np.uint8) for part in (BEFORE_ROLE, AFTER_ROLE, AFTER_TEXT)]

    def starts_of_parts(role_sizes: np.ndarray, text_sizes: np.ndarray) -> np.ndarray:
        sizes = np.empty((len(role_sizes), 5), np.int64)
        sizes[:, [0, 2, 4]] = [len(part) for part in fixed]
        sizes[:, 1], sizes[:, 3] = role_sizes, text_sizes
        return np.concatenate([[0], np.cumsum(sizes.ravel())])

    at = starts_of_parts(pc.binary_length(roles).to_numpy(), pc.binary_length(texts).to_numpy())
    out = np.empty(at[-1], np.uint8)
    for k, part in zip((0, 2, 4), fixed):
        out[at[k:-1:5, None] + np.arange(len(part))] = part
    _scatter(out, at[1:-1:5], roles)
    _scatter(out, at[3:-1:5], texts)

    first = np.flatnonzero(np.append(True, conversations[1:] != conversations[:-1]))
    bounds = np.append(first, len(conversations))
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(at[bounds * 5]), pa.py_buffer(out)])
    chars = starts_of_parts(pc.utf8_length(roles).to_numpy(), pc.utf8_length(texts).to_numpy())
    begin = np.repeat(chars[first * 5], np.diff(bounds))
    spans = pa.StructArray.from_arrays([pa.array((chars[3:-1:5] - begin)[learn]), pa.array((chars[4:-1:5] - begin)[learn])],
                                       fields=list(_SPAN))
    learned = np.concatenate([[0], np.cumsum(learn)])[bounds].astype(np.int32)
    return first, formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(learned), spans)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    piece = 0
    for batch in batches:
        if batch.num_rows:
            first, formatted, loss = assemble(batch.column("conv_id").to_numpy(), batch.column("role"), batch.column("text"))
            heads = batch.take(pa.array(first))
            yield pa.RecordBatch.from_arrays(
                [heads.column("conv_id"), heads.column("turn"), pa.array(np.arange(piece, piece + len(first))), formatted,
                 loss], ["conv_id", "first_turn", "piece", "formatted", "loss"])
            piece += len(first)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and store the result.

    Turns without a ``conv_id`` belong to no conversation and are left out.
    Returns ``(conv_id, first_turn, piece, formatted, loss)``.
    """
    prepare(turns.sparkSession)
    ordered = (turns.selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn", "role", "text")
               .where("conv_id IS NOT NULL").repartitionByRange("conv_id", "turn")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return stored(ordered.mapInArrow(_format, _PIECES), "formatted-chats")


class _Reading:
    """What has been read of one conversation so far."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.chars = 0
        self.turn_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: list[dict[str, int]]) -> None:
        self.chars += len(formatted)
        for role, text in _TURN.findall(formatted):
            self.turns += 1
            self.turn_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        for span in loss:
            text = unescape(formatted[span["first"]:span["end"]])
            self.loss_chars += len(text)
            self.loss_hash.update(text.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.turn_hash.hexdigest(), self.loss_chars, self.loss_hash.hexdigest(), self.chars)


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for conv_id, formatted, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
            if current is None or current.conv_id != conv_id:
                done += [] if current is None else [current.row()]
                current = _Reading(conv_id)
            current.add(formatted, loss)
        yield _rows(done)
    if current is not None:
        yield _rows([current.row()])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(_DIGESTS.names, row)) for row in rows], schema=_DIGESTS)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back, streaming each one's pieces in order.

    Returns ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn", "piece")
    return ordered.mapInArrow(_read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
