"""Token IDs of many texts with the ``tokenizers`` library.

Tokenizers that drop white space encode a text as its pieces between white
space, one after another.  Pieces repeat far more than texts do, so each
distinct piece is encoded once per worker and its IDs are looked up after
that.  Other tokenizers encode whole texts.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A Spark task has one core; more threads of the library only hold more memory.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Bytes of texts that are best encoded together: many of their words are the same.
ENCODED_BYTES = 2 << 20
#: Pieces remembered per worker before the memory is started afresh (about 150 bytes each).
REMEMBERED = 450_000

#: A word of small ASCII and any Latin-1 letters, perhaps with marks after it.
_PLAIN = re.compile(rb"((?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level models write for bytes: printable ones as they are, the rest from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in printable)}


_LETTERS = _byte_letters()
_PROBE = "Some words,\tAnd more\r\n\n  12 x's (b) . \x0bEND"


class TextEncoder:
    """Encodes UTF-8 texts; equal to ``Tokenizer.encode`` without special tokens added.

    With ``literal``, the names of special tokens in a text are ordinary text.
    """

    def __init__(self, definition: str, literal: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = literal
        self._special = [t.content.encode().lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        whole = self._encode([_PROBE])[0]
        self._by_piece = whole == [i for ids in self._encode(_PROBE.split()) for i in ids]
        self._any_case = self._by_piece and whole == self._encode([_PROBE.lower()])[0]
        self._forget()
        self._model = self._any_case and self._agrees("\xc9caf\xe9\xe0,".encode(), b"word.%%")
        self.highest_id = self._tokenizer.get_vocab_size(with_added_tokens=True) - 1

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids, self._first = array("I"), array("q", [0])

    def _agrees(self, *pieces: bytes) -> bool:
        """Whether words can go straight to the tokenizer's model."""
        self._learn_plain(list(pieces))
        at = [self._known[p] for p in pieces]
        return [self._ids[self._first[i] : self._first[i + 1]].tolist() for i in at] == self._encode([p.decode() for p in pieces])

    def _learn(self, pieces: list[bytes]) -> None:
        rest = self._learn_plain(pieces) if self._model else pieces
        for piece, ids in zip(rest, self._encode([p.decode() for p in rest]) if rest else []):
            self._remember(piece, ids)

    def _remember(self, piece: bytes, ids: list[int] | array) -> int:
        """Keep the IDs of a piece; return their number among all pieces."""
        self._known[piece] = at = len(self._first) - 1
        self._ids.extend(ids)
        self._first.append(len(self._ids))
        return at

    def _learn_plain(self, pieces: list[bytes]) -> list[bytes]:
        """Learn plain words straight from the tokenizer's model, without and with their marks; return the other pieces."""
        known, tokenize, rest = self._known, self._tokenizer.model.tokenize, []
        for piece in pieces:
            plain = _PLAIN.fullmatch(piece)
            if plain is None:
                rest.append(piece)
                continue
            word, marks = plain.groups()
            at = known.get(word)
            if at is None:
                letters = word.decode() if word.isascii() else word.decode().lower().encode().decode("latin-1").translate(_LETTERS)
                at = self._remember(word, [t.id for t in tokenize(letters)])
            if marks:
                after = known.get(marks)
                if after is None:
                    after = self._remember(marks, self._encode([marks.decode()])[0])
                ids, first = self._ids, self._first
                self._remember(piece, ids[first[at] : first[at + 1]] + ids[first[after] : first[after + 1]])
        return rest

    def _pieces(self, texts: list[bytes]) -> pa.ListArray:
        """The pieces between white space of each text, in lower case where that changes nothing."""
        whole = pa.array(texts, pa.large_binary()).cast(pa.large_string())
        if self._any_case:
            lower = pc.ascii_lower(whole)
            for name in self._special:
                named = pc.match_substring(lower, name.decode())
                lower = pc.if_else(named, whole, lower) if pc.any(named).as_py() else lower
            whole = lower
        return pc.ascii_split_whitespace(whole)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All IDs of ``texts`` in order, and how many each text has."""
        if not self._by_piece:
            found = self._encode([t.decode() for t in texts])
            counts = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter((i for ids in found for i in ids), np.uint32, counts.sum()), counts
        split = self._pieces(texts)
        pieces = split.flatten().dictionary_encode()
        distinct = pieces.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > REMEMBERED:
            self._forget()
        self._learn([p for p in distinct if p not in self._known])
        at = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        pool, first = np.frombuffer(self._ids, np.uint32), np.frombuffer(self._first, np.int64)
        sizes = first[at + 1] - first[at]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = pool[np.arange(upto[-1]) + np.repeat(first[at] - upto[:-1], sizes)]
        ends = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
        return ids, np.diff(upto[ends], prepend=0)

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each array of IDs."""
        return self._tokenizer.decode_batch([i.tolist() for i in ids], skip_special_tokens=False)
