"""Token sequences of equal length in Arrow IPC files, and their reader.

The IDs of all documents, in ascending ``doc_id`` order, run through rows of
``length`` positions.  A file holds record batches with the columns

* ``ids``: fixed-size list of the token IDs,
* ``mask``: fixed-size list of flags, set where a position holds a token,
* ``ends``: fixed-size list of flags, set at each document's last token.

All batches but a file's last hold ``BATCH_ROWS`` rows and buffers are not
compressed, so a memory-mapped reader finds any sequence by its number and
uses it without a copy.  Only a file's last sequence is padded.  A second
file beside it lists the documents' IDs in order.

Tasks write files under names of their own and report them in the index
table.  A task that ran twice leaves a file that the index does not name.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.encoding import ENCODED_BYTES, TextEncoder
from spokes.llm.text import slices, texts_of
from spokes.session import new_token, shared_path, ship_package
from spokes.sinks.tables import store

#: Positions of a sequence.
LENGTH = 2048
#: Sequences of a record batch.
BATCH_ROWS = 64

INDEX_SCHEMA = "part int, path string, documents long, tokens long, sequences long"
DOCUMENTS_SUFFIX = ".documents"


def _lists(values: np.ndarray, length: int) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values), length)


class SequenceWriter:
    """Writes documents' token IDs one after another into one file."""

    def __init__(self, sink, ids_type: pa.DataType, length: int) -> None:
        flags = pa.list_(pa.bool_(), length)
        self.schema = pa.schema({"ids": pa.list_(ids_type, length), "mask": flags, "ends": flags})
        self._file = pa.ipc.new_file(sink, self.schema)
        self._dtype, self._length = ids_type.to_pandas_dtype(), length
        self._ids, self._ends = np.empty(0, self._dtype), np.empty(0, bool)
        self.tokens = self.sequences = self.documents = 0

    def add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        """Append documents: all their IDs, and how many each has (at least one)."""
        ends = np.zeros(len(ids), bool)
        ends[np.cumsum(counts) - 1] = True
        self.tokens, self.documents = self.tokens + len(ids), self.documents + len(counts)
        self._ids = np.concatenate([self._ids, ids.astype(self._dtype)])
        self._ends = np.concatenate([self._ends, ends])
        full = self._length * BATCH_ROWS
        whole = len(self._ids) // full * full
        for at in range(0, whole, full):
            self._write(self._ids[at : at + full], self._ends[at : at + full], full)
        self._ids, self._ends = self._ids[whole:], self._ends[whole:]

    def _write(self, ids: np.ndarray, ends: np.ndarray, used: int) -> None:
        columns = [ids, np.arange(len(ids)) < used, ends]
        self._file.write_batch(pa.record_batch([_lists(c, self._length) for c in columns], schema=self.schema))
        self.sequences += len(ids) // self._length

    def close(self) -> None:
        used = len(self._ids)
        if used:
            padding = -used % self._length
            self._write(np.pad(self._ids, (0, padding)), np.pad(self._ends, (0, padding)), used)
        self._file.close()


def _write_part(definition: str, end_id: int, length: int, folder: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition)
        highest = max(end_id, encoder.highest_id)
        ids_type = pa.uint16() if highest < 1 << 16 else pa.uint32()
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.arrow"
        store_at, target = fs.FileSystem.from_uri(path)
        writer = listed = None
        with ExitStack() as files:
            for batch in batches:
                if writer is None:
                    store_at.create_dir(target.rpartition("/")[0], recursive=True)
                    writer = SequenceWriter(files.enter_context(store_at.open_output_stream(target)), ids_type, length)
                    sink = files.enter_context(store_at.open_output_stream(target + DOCUMENTS_SUFFIX))
                    listed = files.enter_context(pa.ipc.new_file(sink, pa.schema([batch.schema.field("doc_id")])))
                for _, texts in slices(texts_of(batch.column("text")), ENCODED_BYTES):
                    ids, counts = encoder.encode(texts)
                    writer.add(np.insert(ids, np.cumsum(counts), end_id), counts + 1)
                listed.write_batch(batch.select(["doc_id"]))
            if writer is not None:
                writer.close()
        if writer is not None:
            row = {"part": part, "path": path, "documents": writer.documents}
            row |= {"tokens": writer.tokens, "sequences": writer.sequences}
            yield pa.RecordBatch.from_pylist([row], _INDEX)

    return write


_INDEX = pa.schema(
    {"part": pa.int32(), "path": pa.string(), "documents": pa.int64(), "tokens": pa.int64(), "sequences": pa.int64()}
)


def write_sequences(
    docs: DataFrame, tokenizer_file: str, end_id: int, length: int = LENGTH, folder: str | None = None
) -> DataFrame:
    """Encode all ``docs`` into sequence files; return their index, one row per file.

    Every text, NULL as an empty one, is followed by ``end_id``.  ``part``
    numbers the files in document order.  Rows that share an ID are ordered
    by text; a NULL ID comes first.  An empty table gives no files.
    ``folder`` defaults to a new one below the shared folder; it must be
    reachable from every executor.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    folder = folder or shared_path(spark, "token_files", new_token())
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return store(ordered.mapInArrow(_write_part(definition, end_id, length, folder), INDEX_SCHEMA), "token_index")


def documents_in(path: str) -> Iterator[tuple[object, np.ndarray, bool]]:
    """Each document's ID and token IDs, in order, from one file and its list of documents.

    A document that runs over several batches comes in several pieces; the
    last value tells whether a piece ends its document.
    """
    store_at, target = fs.FileSystem.from_uri(path)
    with store_at.open_input_file(target) as data, store_at.open_input_file(target + DOCUMENTS_SUFFIX) as names:
        listed, sequences = pa.ipc.open_file(names), pa.ipc.open_file(data)
        doc_ids = (d for i in range(listed.num_record_batches) for d in listed.get_batch(i).column(0).to_pylist())
        doc_id, ended = None, True
        for i in range(sequences.num_record_batches):
            ids, mask, ends = (c.flatten().to_numpy(zero_copy_only=False) for c in sequences.get_batch(i).columns)
            used, at = int(np.count_nonzero(mask)), 0
            while at < used:
                doc_id = next(doc_ids) if ended else doc_id
                ahead = int(np.argmax(ends[at:used]))
                ended = bool(ends[at + ahead])
                stop = at + ahead + 1 if ended else used
                yield doc_id, ids[at:stop], ended
                at = stop


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            rows, tokens, crc = [], 0, 0
            for doc_id, ids, ended in documents_in(path):
                tokens, crc = tokens + len(ids), zlib.crc32(ids.astype("<u4").tobytes(), crc)
                if not ended:
                    continue
                rows.append((doc_id, start, tokens, crc))
                start, tokens, crc = start + tokens, 0, 0
                if len(rows) == 10_000:
                    yield _checksums(rows)
                    rows = []
            yield _checksums(rows)


_CHECKSUMS = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()})


def _checksums(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_CHECKSUMS)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _CHECKSUMS)], schema=_CHECKSUMS)


def document_checksums(index: DataFrame) -> DataFrame:
    """Read the files back: ``doc_id, start, n_tokens, ids_crc32`` of every document.

    ``start`` counts the tokens of all documents before; the checksum is over
    the IDs as little-endian 32-bit integers.
    """
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = index.select("path", before.alias("start"))
    spread = files.repartition(max(1, index.count()))
    return spread.mapInArrow(_read_parts, "doc_id long, start long, n_tokens long, ids_crc32 long")
