"""Content-anchored blocks of fixed-width windows over token sequences.

Finding every window of ``width`` tokens that repeats in a corpus needs one
hash for each token position, which is several times the corpus itself. The
functions here make that affordable: every window picks as its *anchor* the
short gram of tokens inside it that has the smallest hash. Equal windows pick
equal anchors at equal offsets, and neighbouring windows mostly share their
anchor, so the windows of a document fall into *blocks* of consecutive
windows with one anchor. A block costs one row instead of dozens; windows are
looked at one by one only where blocks with the same anchor differ.

Sequences are arrays of 64-bit token values, many documents laid end to end.
Hashes are polynomials modulo 2**64 from one running sum, so the hash of any
span takes constant time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_POSITION_BITS = np.uint64(31)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the base and of its inverse, kept for the longest sequence so far."""

    up = _powers(_BASE, 1)
    down = _powers(_BASE_INVERSE, 1)

    @classmethod
    def reach(cls, length: int) -> None:
        if len(cls.up) < length:
            cls.up, cls.down = _powers(_BASE, length), _powers(_BASE_INVERSE, length)


class SpanHashes:
    """Hashes of any spans of one sequence; equal token spans have equal hashes."""

    def __init__(self, values: np.ndarray):
        _Powers.reach(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _Powers.up[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * _Powers.down[starts] + (ends - starts).astype(np.uint64))

    def every(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` tokens, by start."""
        count = max(len(self._sums) - width, 0)
        return mixed((self._sums[width:] - self._sums[:count]) * _Powers.down[:count] + np.uint64(width))


@dataclass
class Blocks:
    """Blocks of consecutive windows with one anchor; arrays with one entry a block."""

    first: np.ndarray  # start of the first window
    count: np.ndarray  # windows in the block
    anchor: np.ndarray  # start of the anchor gram
    anchor_hash: np.ndarray
    content_hash: np.ndarray  # of all tokens that the block's windows cover


def _smallest_gram(grams: np.ndarray, reach: int) -> np.ndarray:
    """Start of the smallest of the ``reach`` grams from each position on; ties go to the first."""
    packed = (grams >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    rows = -(-len(packed) // reach)
    table = np.full(rows * reach, np.iinfo(np.uint64).max, np.uint64)
    table[: len(packed)] = packed
    table = table.reshape(rows, reach)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(packed) - reach + 1
    smallest = np.minimum(behind[:count], ahead[reach - 1 : reach - 1 + count])
    return (smallest & np.uint64((1 << 31) - 1)).astype(np.int64)


def window_starts(lengths: np.ndarray, width: int) -> np.ndarray:
    """Starts of all windows that lie inside one document, for documents laid end to end."""
    inside = np.ones(int(lengths.sum()), bool)
    ends = np.cumsum(lengths)
    for end, length in zip(ends.tolist(), lengths.tolist()):
        inside[end - min(width - 1, length) : end] = False
    return np.flatnonzero(inside)


def window_blocks(hashes: SpanHashes, lengths: np.ndarray, width: int, gram: int) -> Blocks:
    """The blocks of all windows of ``width`` tokens, anchored by grams of ``gram`` tokens."""
    starts = window_starts(lengths, width)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Blocks(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    grams = hashes.every(gram)
    anchors = _smallest_gram(grams, width - gram + 1)[starts]
    breaks = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]))))
    first = starts[breaks]
    count = np.diff(np.append(breaks, len(starts)))
    anchor = anchors[breaks]
    return Blocks(first, count, anchor, grams[anchor], hashes.of(first, first + count - 1 + width))
