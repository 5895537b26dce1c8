"""Byte-level BPE tokens of long texts, joined from those of their parts.

A text is encoded in halves, those in halves, and so on. Where two halves
meet, tokens can differ from those of the whole, so a window around the seam
is encoded again and replaces what both sides had there. The window grows
until the tokens outside can't change:

* In ordinary text, until it ends on both sides where the split pattern always
  cuts, whatever stands around: after a word, for instance. Tokens never
  cross such a place.
* Inside one long piece (a run of letters, signs or spaces), until its first and
  last tokens come out as they were. Tokens are those of the whole piece as soon
  as each two neighbours are those of their own bytes, and then all are.

Joining is associative, so any way of halving gives the same tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are split before their bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Parts of so many characters, and pieces of so many bytes, are encoded at once.
PART = 2_048
PIECE = 512

# Between which characters the split pattern always cuts. An apostrophe may
# belong to the letters after it, and a space to whatever follows.
_CUT = r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[^\s\p{L}\p{N}])(?=[\s\p{N}])|(?<=[^\s\p{L}\p{N}'])(?=\p{L})"
_NEXT_CUT = regex.compile(_CUT)
_LAST_CUT = regex.compile(rf"(?r){_CUT}")
_PIECES = regex.compile(SPLIT)


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of byte-pair ranks: base64 bytes and rank on each line.

    Read where the job starts and sent to the tasks, which need no such file.
    """
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class Codec:
    """Encodes and decodes with a vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        import tiktoken

        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._one_piece = self._encoding._core_bpe.encode_single_piece
        self._bytes = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> list[int]:
        """The tokens of a text of any length."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, low: int, high: int) -> list[int]:
        """The tokens of ``text[low:high]``, as if it stood alone."""
        if high - low <= PART:
            return self._encoding.encode_ordinary(text[low:high])
        middle = (low + high) // 2
        left, right = _cut_before(text, low, middle), _cut_after(text, middle, high)
        if right - left > PART:  # Halving a long piece again and again would encode it as often.
            pieces = _PIECES.finditer(text[left:right])
            inner = [token for piece in pieces for token in self.encode_piece(piece[0].encode())]
            return self._encode(text, low, left) + inner + self._encode(text, right, high)
        first, second = self._encode(text, low, middle), self._encode(text, middle, high)
        before = self._tokens_within(reversed(first), text[left:middle])
        after = self._tokens_within(iter(second), text[middle:right])
        first[len(first) - before :] = self._encoding.encode_ordinary(text[left:right])
        first += second[after:]
        return first

    def _tokens_within(self, tokens: Iterator[int], text: str) -> int:
        """How many of the tokens make up ``text``."""
        size, count = len(text.encode()), 0
        while size > 0:
            size -= len(self._bytes[next(tokens)])
            count += 1
        return count

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of bytes that the split pattern leaves together."""
        if len(piece) <= PIECE:
            return self._one_piece(piece)
        middle = len(piece) // 2
        return self._join(self.encode_piece(piece[:middle]), self.encode_piece(piece[middle:]))

    def _join(self, first: list[int], second: list[int]) -> list[int]:
        width = 4
        while True:
            head, tail = first[-width:], second[:width]
            window = self._one_piece(self.decode(head + tail))
            left_holds = width >= len(first) or window[0] == head[0]
            if left_holds and (width >= len(second) or window[-1] == tail[-1]):
                return first[:-width] + window + second[width:]
            width *= 2

    def decode(self, tokens: list[int]) -> bytes:
        """The bytes of the tokens: those of one half, then those of the other."""
        if len(tokens) <= PART:
            return b"".join([self._bytes[t] for t in tokens])
        middle = len(tokens) // 2
        return self.decode(tokens[:middle]) + self.decode(tokens[middle:])


def _cut_before(text: str, low: int, middle: int) -> int:
    """The last place before ``middle`` where a cut is certain, else ``low``."""
    found = _LAST_CUT.search(text, low + 1, middle)
    return found.start() if found else low


def _cut_after(text: str, middle: int, high: int) -> int:
    """The first place after ``middle`` where a cut is certain, else ``high``."""
    found = _NEXT_CUT.search(text, middle + 1, high)
    return found.start() if found else high


def encoded(text: Column, ranks: dict[bytes, int]) -> Column:
    """Column of a text's tokens, packed as unsigned 32-bit integers, lowest byte
    first, as training data is stored. Null texts are empty and have none."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks)
        for texts in batches:
            yield pa.array([np.array(codec.encode(t.as_py() or ""), "<u4").tobytes() for t in texts], pa.binary())

    return encode(text)


def decoded(tokens: Column, ranks: dict[bytes, int]) -> Column:
    """Column of the bytes that packed tokens stand for; none for null."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks)
        for packed in batches:
            yield pa.array([codec.decode(np.frombuffer(p.as_py() or b"", "<u4").tolist()) for p in packed], pa.binary())

    return decode(tokens)
