"""Pack documents into token sequences of nearly equal length.

Each task packs its own documents, some two million tokens at a time, so no
text is shuffled.  The tokens of a batch form one stream, which is cut into
items: whole documents, several very short ones together, and whole sequences
out of long ones.  Karmarkar-Karp differencing deals the items to sequences:
of all partial partitions, the two that are least even are merged again and
again, the fullest part of one with the emptiest of the other.  If a sequence
comes out too full, the items are cut finer and dealt anew, and once they are
at their finest, the number of sequences rises by one each time.

Two kinds of small pieces keep padding low.  One percent of the tokens are cut
into grains, which even out what whole documents leave.  What doesn't fill a
sequence goes to sequences as long as a power of two, which need no padding.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.encoding import ENCODED_BYTES, TextEncoder
from spokes.llm.text import slices, texts_of
from spokes.session import ship_package
from spokes.sinks.tables import store

#: Tokens of a sequence.
LENGTH = 4096
#: Tokens that are packed together.
BATCH_TOKENS = 1 << 21
#: Tokens that a sequence is left short of its length on purpose, to take up what differencing leaves uneven.
SLACK = 8
#: Documents that end within the same stretch of so many tokens stay together.
SHORT = 256
#: Share of the tokens that is cut into grains, and their sizes.
GRAIN_SHARE = 0.01
GRAINS = (64, 32, 16, 8)
#: How often items are halved and grains doubled at most while sequences come out too full.
FINEST = 4

SEQUENCES = (
    "sequence_id long, ids array<int>, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint>>"
)
_PIECE = pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")])
_SEQUENCES = pa.schema({"sequence_id": pa.int64(), "ids": pa.list_(pa.int32()), "pieces": pa.list_(_PIECE)})


def even_partition(sizes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each item when the items are dealt to ``parts`` parts of nearly equal sums.

    A partial partition holds, for each part in ascending order, its size
    above the emptiest one and its group of items.  Merged groups get a
    number of their own, from which the items' parts are read at the end.
    """
    heap = []
    for item, size in enumerate(sizes.tolist()):
        above, group = np.zeros(parts, np.int64), np.full(parts, -1)
        above[-1], group[-1] = size, item
        heap.append((-size, item, above, group))
    heapq.heapify(heap)
    merged: list[tuple[int, int]] = []
    turn = len(heap)
    while len(heap) > 1:
        _, _, above, group = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        above, others = above + other[::-1], others[::-1]
        both = np.flatnonzero((group >= 0) & (others >= 0))
        held = np.maximum(group, others)
        held[both] = len(sizes) + len(merged) + np.arange(len(both))
        merged.extend(zip(group[both].tolist(), others[both].tolist()))
        order = np.argsort(above, kind="stable")
        above = above[order] - above[order[0]]
        heapq.heappush(heap, (-int(above[-1]), turn, above, held[order]))
        turn += 1
    part = [0] * (len(sizes) + len(merged))
    for p, group in enumerate(heap[0][3].tolist() if heap else []):
        if group >= 0:
            part[group] = p
    for i in range(len(merged) - 1, -1, -1):
        for group in merged[i]:
            part[group] = part[len(sizes) + i]
    return np.array(part[: len(sizes)], np.int64)


def _cut(starts: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of tokens cut where their running total passes the values ``at``."""
    upto = np.cumsum(sizes)
    edges = np.unique(np.concatenate([[0], upto, at])).astype(np.int64)
    source = np.searchsorted(upto, edges[:-1], "right")
    return starts[source] + edges[:-1] - (upto[source] - sizes[source]), np.diff(edges)


def _powers(tokens: int) -> np.ndarray:
    """Different powers of two that add up to ``tokens``, largest first."""
    return np.array([1 << b for b in range(tokens.bit_length() - 1, -1, -1) if tokens >> b & 1], np.int64)


def _at_most(limit: int, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges cut into pieces of ``limit`` tokens and what is left of each."""
    times = sizes // limit
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + 1
    return _cut(starts, sizes, np.repeat(np.cumsum(sizes) - sizes, times) + nth * limit)


def _items(ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of the items of documents that end at ``ends``; none is longer than a sequence."""
    kept = ends[np.append(ends[1:] // SHORT != ends[:-1] // SHORT, True)]
    return _at_most(length, np.concatenate([[0], kept[:-1]]), np.diff(kept, prepend=0))


def deal(counts: np.ndarray, length: int = LENGTH) -> dict[str, np.ndarray]:
    """Pieces of documents of ``counts`` tokens each, dealt to sequences of at most ``length`` tokens.

    Gives each piece's ``document``, ``start`` in the stream of all tokens,
    ``size`` and ``sequence``, in the order of the sequences.
    """
    ends = np.cumsum(counts)
    starts, sizes = _items(ends, length)
    full = sizes == length
    whole, starts, sizes = starts[full], starts[~full], sizes[~full]
    left = int(sizes.sum())
    parts = left // (length - SLACK)
    powers = _powers(left - parts * (length - SLACK))
    dealt = left - int(powers.sum())
    sequence, fine = np.zeros(0, np.int64), 0
    while left:
        grains = np.resize(GRAINS, (int(dealt * GRAIN_SHARE) << fine) * len(GRAINS) // sum(GRAINS) if parts > 1 else 0)
        at = np.concatenate([[dealt], dealt - np.cumsum(grains), dealt + np.cumsum(powers)])
        starts, sizes = _cut(*_at_most(length >> fine, starts, sizes), at[at > 0])
        place = np.cumsum(sizes)
        inside = place <= dealt
        sequence = parts + np.searchsorted(dealt + np.cumsum(powers), place)
        sequence[inside] = even_partition(sizes[inside], parts)
        if not parts or np.bincount(sequence[inside], sizes[inside]).max() <= length:
            break
        parts, fine = parts + (fine == FINEST), min(fine + 1, FINEST)
    starts = np.concatenate([starts, whole])
    sequence = np.concatenate([sequence, parts + len(powers) + np.arange(len(whole))])
    order = np.argsort(starts)
    starts, sequence = starts[order], sequence[order]
    edges = np.union1d(np.append(starts, ends[-1]), ends)
    begin, size = edges[:-1], np.diff(edges)
    sequence = sequence[np.searchsorted(starts, begin, "right") - 1]
    order = np.lexsort([begin, sequence])
    document = np.searchsorted(ends, begin, "right")
    return {k: v[order] for k, v in {"document": document, "start": begin, "size": size, "sequence": sequence}.items()}


def _sequences(doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, length: int, first: int) -> pa.RecordBatch:
    """One row per sequence of the given documents, numbered from ``first``."""
    dealt = deal(counts, length)
    document, start, size = dealt["document"], dealt["start"], dealt["size"]
    upto = np.cumsum(size)
    stream = ids[np.arange(upto[-1]) + np.repeat(start - (upto - size), size)]
    opens = np.flatnonzero(np.diff(dealt["sequence"], prepend=-1))
    pieces = pa.StructArray.from_arrays(
        [doc_ids.take(pa.array(document)), *map(pa.array, (start - (np.cumsum(counts) - counts)[document], size, counts[document]))],
        fields=list(_PIECE),
    )
    token_offsets = np.append((upto - size)[opens], upto[-1]).astype(np.int32)
    columns = [
        pa.array(first + np.arange(len(opens))),
        pa.ListArray.from_arrays(pa.array(token_offsets), pa.array(stream.astype(np.int32))),
        pa.ListArray.from_arrays(pa.array(np.append(opens, len(size)).astype(np.int32)), pieces),
    ]
    return pa.record_batch(columns, schema=_SEQUENCES)


def _pack(definition: str, end_id: int, length: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition)
        first = TaskContext.get().partitionId() << 32
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            doc_ids, ids, counts = zip(*held)
            held.clear()
            rows = _sequences(pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(counts), length, first)
            first += rows.num_rows
            for at in range(0, rows.num_rows, 256):
                yield rows.slice(at, 256)

        for batch in batches:
            for at, texts in slices(texts_of(batch.column("text")), ENCODED_BYTES):
                ids, counts = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                held.append((batch.column("doc_id").slice(at, len(texts)), ids, counts + 1))
                if sum(len(h[1]) for h in held) >= BATCH_TOKENS:
                    yield from packed()
        if held:
            yield from packed()

    return pack


def packed_sequences(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Store all ``docs`` as token sequences: ``sequence_id, ids, pieces``.

    ``ids`` holds at most ``length`` token IDs, without padding, and
    ``pieces`` tells which part of which document they are, one after
    another.  Every text, NULL as an empty one, is followed by ``end_id``.
    Repeated rows, equal or missing IDs are packed as documents of their own;
    an empty table gives no sequences.  ``sequence_id`` is unique, with gaps.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return store(texts.mapInArrow(_pack(definition, end_id, length), SEQUENCES), "packed_sequences")


PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def _read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces, ids = batch.column("pieces"), batch.column("ids")
        tokens, first = ids.flatten().to_numpy().astype("<u4"), ids.offsets.to_numpy()
        of = pieces.flatten()
        doc_id, start, length, doc_tokens = (of.field(name) for name in ("doc_id", "start", "length", "doc_tokens"))
        row = np.repeat(np.arange(batch.num_rows), np.diff(pieces.offsets.to_numpy()))
        ends = np.cumsum(length.to_numpy())
        begins = ends - length.to_numpy()
        crc = [zlib.crc32(tokens[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
        offset = begins - (first - first[0])[row]
        columns = [doc_id, start, length, pa.array(crc, pa.int64()), doc_tokens]
        yield pa.record_batch(
            [*columns, batch.column("sequence_id").take(pa.array(row)), pa.array(offset.astype(np.int64))],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
        )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of ``packed_sequences``: its place in document and sequence, and a checksum.

    The checksum is over the piece's IDs as little-endian 32-bit integers.
    """
    return sequences.mapInArrow(_read_pieces, PIECES)
