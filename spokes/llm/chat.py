"""Format conversations as token sequences with a loss mask, and read them back.

A turn reads ``[INST]role[/INST]text</s>``.  Role and text are encoded apart
and the three control strings are reserved IDs put between them, so nothing
that a text holds can become a control token.  In plain text the same holds
because control strings inside a text are escaped with a backslash after
their first character.  The mask covers the texts of the assistant.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.encoding import TextEncoder
from spokes.session import ship_package
from spokes.sinks.tables import store

ROLE, TEXT, END = CONTROLS = ("[INST]", "[/INST]", "</s>")
LEARNED_ROLE = "assistant"

_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROLS))
_TURN = pa.struct([("ids", pa.list_(pa.int32())), ("mask", pa.list_(pa.bool_()))])


def escaped(text: str) -> str:
    """``text`` without any control string: each gets one backslash more than it has."""
    return _PLAIN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescaped(text: str) -> str:
    """What ``escaped`` was given."""
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def _assembler(definition: str):
    def assemble(role: pa.Array, text: pa.Array) -> pa.Array:
        encoder = _encoder(definition)
        control = encoder.highest_id + 1 + np.arange(len(CONTROLS))
        roles, texts = role.to_pylist(), text.to_pylist()
        ids, counts = encoder.encode([escaped(s or "").encode() for pair in zip(roles, texts) for s in pair])
        parts = np.split(ids.astype(np.int32), np.cumsum(counts)[:-1])
        rows = []
        for i, name in enumerate(roles):
            segments = [control[:1], parts[2 * i], control[1:2], parts[2 * i + 1], control[2:]]
            ends = np.cumsum([len(s) for s in segments])
            place = np.arange(ends[-1])
            learned = (place >= ends[2]) & (place < ends[3]) & (name == LEARNED_ROLE)
            rows.append({"ids": np.concatenate(segments), "mask": learned})
        return pa.array(rows, _TURN)

    return assemble


_ENCODERS: dict[str, TextEncoder] = {}


def _encoder(definition: str) -> TextEncoder:
    """One encoder per worker and tokenizer."""
    if definition not in _ENCODERS:
        _ENCODERS[definition] = TextEncoder(definition, literal=True)
    return _ENCODERS[definition]


def formatted_turns(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """``conv_id, turn, role, ids, mask`` of every turn, stored in the shared folder.

    The sequence of a conversation is that of its turns one after another.
    The tokenizer must keep every character.  A NULL role or text is an
    empty one.
    """
    ship_package(turns.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        assemble = F.arrow_udf(_assembler(f.read()), "struct<ids:array<int>,mask:array<boolean>>").asNondeterministic()
    rows = turns.select("conv_id", "turn", "role", assemble("role", "text").alias("t"))
    return store(rows.select("conv_id", "turn", "role", "t.*"), "formatted_turns")


class _Digest:
    """Running digests of one conversation, whatever its length."""

    def __init__(self, conv_id) -> None:
        self.conv_id, self.turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, role: str, text: str, learned: str) -> None:
        self.turns += 1
        self.formatted_chars += len(role) + len(text) + sum(map(len, CONTROLS))
        self.all.update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
        learned = unescaped(learned)
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())

    def row(self) -> tuple:
        digests = self.all.hexdigest(), self.loss_chars, self.loss.hexdigest()
        return (self.conv_id, self.turns, *digests, self.formatted_chars)


_DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)
_DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def _reader(definition: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        first_control = encoder.highest_id + 1
        current = None
        for batch in batches:
            parts, done = [], []
            for ids, mask in zip(batch.column("ids"), batch.column("mask")):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                cuts = np.flatnonzero(ids >= first_control)
                parts += [ids[cuts[0] + 1 : cuts[1]], ids[cuts[1] + 1 : cuts[2]], ids[mask]]
            texts = encoder.decode(parts)
            for i, conv_id in enumerate(batch.column("conv_id").to_pylist()):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(*texts[3 * i : 3 * i + 3])
            yield _digests(done)
        if current:
            yield _digests([current.row()])

    return read


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(_DIGEST_SCHEMA.names, r)) for r in rows], _DIGEST_SCHEMA)


def conversation_digests(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """What the formatted turns say, one row per conversation, read from their IDs and masks.

    Turns come in the order of ``turn``, NULL first; turns with the same
    number are ordered by role and IDs.  Texts are decoded turn by turn, so
    a very long conversation needs no more memory than a short one.
    """
    ship_package(formatted.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = formatted.withColumn("conv_id", F.col("conv_id").cast("long"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "ids")
    return ordered.mapInArrow(_reader(definition), _DIGESTS)
