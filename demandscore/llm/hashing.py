"""Hash the words of many texts at once with numpy.

A word is a maximal run of bytes other than the six ASCII white-space characters (space, tab, line
feed, vertical tab, form feed, carriage return).  Every text of an Arrow column is hashed from the
column's own UTF-8 buffer, so no Python object is made per word: a word's hash is a polynomial over
random per-byte values modulo 2**64, and the hash of n consecutive words is a polynomial over the
words' hashes.  The random values are fixed, so all tasks and reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"

#: Texts are hashed in slices of about this many bytes, so the work space does not grow with a batch.
SLICE_BYTES = 1 << 21
#: A byte takes eight while words are hashed, so only about this many are worked on at a time.
HASHED_BYTES = 1 << 18

_BASE, _WORD_BASE = np.uint64(0x9E3779B97F4A7C1B), np.uint64(0xD6E8FEB86659FD93)


#: ASCII characters that are neither letters nor digits; between words when only letters and digits count.
MARKS = bytes(c for c in range(128) if not chr(c).isalnum())


def _byte_values(fold_case: bool, between: bytes) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    values[list(between)] = 0
    return values


_VALUES = {(fold, between): _byte_values(fold, between) for fold in (False, True) for between in (SPACES, MARKS)}
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(1 << n.bit_length(), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 2 * SLICE_BYTES:
            _powers[int(base)] = have
    return have[:n]


def _inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts: ``hashes`` in order, and text i's words at ``first[i]:first[i + 1]``.

    ``starts`` are byte positions in ``data``, the texts' joined UTF-8 bytes; text i's bytes are at
    ``edges[i]:edges[i + 1]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    data: np.ndarray
    edges: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the n words from each word on, and whether that many words of the text are left."""
        size = len(self.hashes)
        inside = np.arange(size) + n <= np.repeat(self.first[1:], self.counts)
        sums = np.zeros(size + n, dtype=np.uint64)
        np.cumsum(self.hashes * _powers_of(_WORD_BASE, size), out=sums[1 : size + 1])
        sums[size + 1 :] = sums[size]
        return mix((sums[n:] - sums[:size]) * _powers_of(_inverse(_WORD_BASE), size)), inside

    def whole(self) -> np.ndarray:
        """Hash of each text's whole word sequence; 0 where it has no word."""
        sums = np.zeros(len(self.hashes) + 1, dtype=np.uint64)
        np.cumsum(self.hashes * _powers_of(_WORD_BASE, len(self.hashes)), out=sums[1:])
        start, end = self.first[:-1], self.first[1:]
        shift = _powers_of(_inverse(_WORD_BASE), len(self.hashes) + 1)[start]
        return np.where(end > start, mix((sums[end] - sums[start]) * shift + (end - start).astype(np.uint64)), np.uint64(0))


def words_of(texts: pa.Array, fold_case: bool = False, between: bytes = SPACES) -> Words:
    """Hash every word of ``texts``; a null text has no words.

    ``fold_case`` lower-cases A-Z; ``between`` are the characters that separate words.
    """
    values = _VALUES[fold_case, between]
    texts = texts.cast(pa.large_string()).fill_null("")
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[edges[0] : edges[-1]] if raw is not None and raw.size else np.empty(0, np.uint8)
    edges = edges - edges[0]
    solid = (values != 0)[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    cuts = edges[:-1][np.diff(edges) > 0]  # a text's first byte begins a word whatever stands before it
    begins[cuts] = solid[cuts]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, edges)
    if not len(starts):
        return Words(np.empty(0, np.uint64), first, starts, data, edges)
    return Words(_word_hashes(values, data, starts), first, starts, data, edges)


def _word_hashes(values: np.ndarray, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the word at each of ``starts``; a hash does not depend on where its word stands."""
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.r_[np.searchsorted(starts, np.arange(0, len(data), HASHED_BYTES)), len(starts)])
    ends = np.r_[starts, len(data)][cuts]
    for i, j, start, end in zip(cuts, cuts[1:], ends, ends[1:]):
        terms = values[data[start:end]]
        terms *= _powers_of(_BASE, len(terms))
        at = starts[i:j] - start
        hashes[i:j] = mix(np.add.reduceat(terms, at) * _powers_of(_inverse(_BASE), len(terms))[at])
    return hashes


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts together hold about ``size`` bytes."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
    group = (np.cumsum(sizes) - sizes) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)
