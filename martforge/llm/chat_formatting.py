"""Training text of conversations, rebuilt from the events that a chat service logs.

A service logs a message as it happens: text streams in as deltas, a
regeneration throws away what was streamed, an edit replaces the whole text.
The log is split by conversation and message and sorted by sequence number, and
each message is folded into its final text.  A conversation is then written as
one string with a loss mask over what the assistant said.

A long conversation is split between its messages over several tasks and
parts, so no task holds more than one message and one part.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martforge.llm.shared import stored

# A turn is written as [INST]role[/INST]text</s>; <s> opens a document for most models that use these marks.
TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
# An invisible word joiner after its first character turns a control string into plain text; one more is added
# where there are some already, so taking one away restores every text.
JOINER = "\u2060"
CONTROL = re.compile(rf"(<(?={JOINER}*/?s>)|\[(?={JOINER}*/?INST\]))")
ESCAPED = re.compile(rf"(<(?={JOINER}+/?s>)|\[(?={JOINER}+/?INST\])){JOINER}")

# Characters of formatted text after which a long conversation starts another part, and a task hands on its rows.
PART_CHARS = 1_000_000
LEARNED_ROLE = "assistant"

KEYS = ("conv_id", "turn", "message")
PARTS = pa.schema([
    ("conv_id", pa.int64()), ("turn", pa.int64()), ("message", pa.string()), ("whole", pa.bool_()), ("formatted", pa.string()),
    ("loss_start", pa.list_(pa.int32())), ("loss_end", pa.list_(pa.int32())),
])
DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return CONTROL.sub(rf"\1{JOINER}", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def fold(events: Iterator[tuple[str | None, str | None, str | None]]) -> tuple[str, str]:
    """Role and final text of a message from its events (kind, role, text) in order."""
    speaker, pieces = "", []
    for kind, role, text in events:
        speaker = max(speaker, role or "")
        if kind in ("edit", "regenerate"):
            pieces.clear()
        if kind in ("delta", "edit"):
            pieces.append(text or "")
    return speaker, "".join(pieces)


class _Part:
    """Consecutive turns of one conversation as they are written."""

    def __init__(self, key: tuple):
        self.key, self.pieces, self.size, self.starts, self.ends = key, [], 0, [], []

    def add(self, role: str, text: str) -> None:
        head, body = f"[INST]{escape(role)}[/INST]", escape(text)
        if role == LEARNED_ROLE:
            self.starts.append(self.size + len(head))
            self.ends.append(self.size + len(head) + len(body))
        self.pieces += head, body, "</s>"
        self.size += len(head) + len(body) + len("</s>")

    def row(self, whole: bool) -> tuple:
        return (*self.key, whole, "".join(self.pieces), self.starts, self.ends)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _parts(events: Iterator[tuple], part_chars: int) -> Iterator[tuple]:
    """Rows of one task; its first and last conversation may go on in another task, so they never count as whole."""
    part, alone = None, False
    for key, found in groupby(events, key=lambda e: e[:3]):
        if part and (key[0] != part.key[0] or part.size >= part_chars):
            ended = key[0] != part.key[0]
            yield part.row(alone and ended)
            part, alone = None, ended
        part = part or _Part(key)
        part.add(*fold(e[3:] for e in found))
    if part:
        yield part.row(False)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size_of: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if size >= PART_CHARS:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def format_conversations(events: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Conversations as training text, from a log of ``conv_id``, ``turn``, ``message``, ``sequence``, ``kind``, ``role``, ``text``.

    ``turn`` and ``message`` order the messages of a conversation; several
    messages may share a turn.  ``kind`` is ``delta`` (adds ``text``),
    ``regenerate`` (drops what the message holds) or ``edit`` (replaces it);
    other kinds change nothing.  A message has the largest role among its
    events.  NULL roles and texts count as empty, NULL ids and turns are values
    of their own and come first, events of equal ``sequence`` go by kind and
    text, and other columns are ignored.  An empty log gives no rows.

    Each row is a part of a conversation: the ``turn`` and ``message`` it starts
    with, ``whole`` if it surely is all of the conversation, the ``formatted``
    text, and where the text to be learned starts and ends in it, in characters.
    Parts in order of ``turn`` and ``message`` make up the conversation; one
    ends with the turn that brings it to ``part_chars`` characters.
    """
    log = events.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("message").cast("string"),
        F.col("sequence").cast("long"), "kind", "role", "text",
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_parts(_rows(batches), part_chars), PARTS, lambda row: len(row[4]))

    return (
        log.repartitionByRange(*KEYS).sortWithinPartitions(*KEYS, "sequence", "kind", "text")
        .drop("sequence").mapInArrow(build, from_arrow_schema(PARTS))
    )


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _digests(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, found in groupby(parts, key=lambda p: p[0]):
        turns = learned = size = 0
        all_text, learned_text = hashlib.sha256(), hashlib.sha256()
        for _, formatted, starts, ends in found:
            size += len(formatted)
            for role, text in turns_of(formatted):
                turns += 1
                all_text.update(f"{role}\n{text}\n".encode())
            for start, end in zip(starts, ends, strict=True):
                text = unescape(formatted[start:end])
                learned += len(text)
                learned_text.update(text.encode())
        yield conv_id, turns, all_text.hexdigest(), learned, learned_text.hexdigest(), size


def conversation_digests(parts: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their parts: one row per conversation.

    ``turns_sha256`` covers role and text of every turn, each with a line feed
    after it; ``loss_chars`` and ``loss_sha256`` cover the text to be learned.
    Only conversations that may lie in several parts are brought together; their
    parts pass through one task one after the other, as the digest demands.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_digests(_rows(batches)), DIGESTS, lambda row: 200)

    text = ("conv_id", "formatted", "loss_start", "loss_end")
    split = parts.where("NOT whole").repartition("conv_id").sortWithinPartitions(*KEYS)
    schema = from_arrow_schema(DIGESTS)
    return parts.where("whole").select(*text).mapInArrow(digest, schema).union(split.select(*text).mapInArrow(digest, schema))


def formatted_conversation_digests(events: DataFrame) -> DataFrame:
    """Format the conversations of a log, store them, and return what the stored text holds."""
    return conversation_digests(stored(format_conversations(events), "conversations"))
