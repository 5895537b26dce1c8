"""Words of a text as 64-bit hashes, computed over whole arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are hashed in pieces of about so many characters, so that the
#: arrays behind a very long text stay small.
PIECE_CHARS = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

#: The words that :func:`word_hashes` hashes, as a regular expression.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# ASCII letters and digits, and every byte of a longer UTF-8 sequence, are of
# words (1); control characters and space of nothing (0); all others are signs (2).
_KIND = np.array([1 if chr(b).isalnum() or b >= 128 else 2 * (b > 32) for b in range(256)], np.uint8)


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, cut only at spaces."""
    start = 0
    while len(text) - start > size:
        cut = text.rfind(" ", start, start + size)
        if cut <= start:
            cut = text.find(" ", start + size)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, so that any of them can pick a bucket."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _hash_piece(text: str, stems: Sequence[int], signs: bool) -> np.ndarray:
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    kind = _KIND[data]
    inside = kind > 0 if signs else kind == 1
    kind = kind * inside
    edges = np.concatenate([[0], np.flatnonzero(kind[1:] != kind[:-1]) + 1, [len(data)]])
    lengths = np.diff(edges)[inside[edges[:-1]]]
    if not len(lengths):
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(lengths.max(), _MULTIPLIER))
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    offsets = np.arange(len(letters)) - np.repeat(first, lengths)
    terms = letters * powers[offsets]
    found = [np.add.reduceat(terms, first)]
    total, last = np.zeros(len(lengths), np.uint64), len(terms) - 1
    for k in range(max(stems, default=0)):
        total = total + np.where(lengths > k, terms[np.minimum(first + k, last)], 0).astype(np.uint64)
        if k + 1 in stems:
            found.append(total)
    return mix(np.concatenate(found))


def word_hashes(text: str | None, stems: Sequence[int] = (), signs: bool = False) -> np.ndarray:
    """One hash per word of the lower-cased text, in order.

    A word is a run of letters and digits of any alphabet. For each length in
    ``stems``, the hashes of the words' first so many bytes follow. With
    ``signs``, runs of punctuation and other ASCII signs are words, too. Null
    and empty texts have no words.
    """
    if not text:
        return np.zeros(0, np.uint64)
    found = [_hash_piece(piece, stems, signs) for piece in pieces(text) if piece]
    return found[0] if len(found) == 1 else np.concatenate(found)
