"""Find periodic stretches in texts: the same words over and over, as in loops of a broken generator or crawler.

A run is a stretch of words that repeats with some period and cannot be
extended. A run of period p holds two equal words at i and i + p for some
multiple i of p, so these places form a grid of n/1 + n/2 + n/3 + ... pairs.
How far the words after (and before) such a pair agree is answered by an index
over the suffixes that start at a *difference cover*: some of the places
modulo 31, chosen so that any two places reach the cover together within 31
steps. Only these suffixes are sorted; a few words are compared directly up to
the next common cover place, and a table of range minima gives the rest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnscope.llm.common import chunks, small_batches, text_bytes

#: Places modulo ``_CYCLE`` whose pairwise differences are all numbers from 0 to 30.
_COVER, _CYCLE = (1, 5, 11, 24, 25, 27), 31
#: Words of a run at least.
SHORTEST = 12
#: Bytes of text that are searched at once (a longer text comes alone), and pairs of the grid.
_CHUNK, _PAIRS = 1_000_000, 2_000_000


def _meeting_places() -> np.ndarray:
    """For each difference j - i, the place i in the cycle from which both i and j are in the cover."""
    places = np.zeros(_CYCLE, np.int64)
    for a in _COVER:
        for b in _COVER:
            places[(b - a) % _CYCLE] = a
    return places


class CommonPrefixes:
    """How many words agree from two places of a sequence on.

    The sequence has to end in a word that occurs nowhere else.
    """

    def __init__(self, words: np.ndarray):
        self._words, self._meet = words, _meeting_places()
        size = len(words)
        chains = [np.arange(first, size, _CYCLE) for first in _COVER]
        cover = np.concatenate(chains)
        padded = np.concatenate((words, np.full(_CYCLE, -1))).astype(">i4")
        blocks = np.lib.stride_tricks.sliding_window_view(padded, _CYCLE)[cover]
        ranks = [np.unique(np.ascontiguousarray(blocks).view(f"V{4 * _CYCLE}").ravel(), return_inverse=True)[1]]
        # The suffix one block later is the next entry of its chain; beyond a chain's end comes the empty one.
        ahead = np.arange(1, len(cover) + 1)
        ahead[np.cumsum([len(chain) for chain in chains if len(chain)]) - 1] = len(cover)
        steps = [ahead]
        while len(cover) and ranks[-1].max() + 1 < len(cover):
            following = np.append(ranks[-1] + 1, 0)[steps[-1]]
            ranks.append(np.unique(ranks[-1] * (len(cover) + 1) + following, return_inverse=True)[1])
            steps.append(np.append(steps[-1], len(cover))[steps[-1]])
        order = np.argsort(ranks[-1])
        self._place = np.zeros(size, np.int64)
        self._place[cover] = ranks[-1]
        # Blocks that neighbours in the order have in common, then the minima over 1, 2, 4, ... neighbours.
        common, a, b = np.zeros(max(len(cover) - 1, 0), np.int64), order[:-1], order[1:]
        for level in range(len(ranks) - 1, -1, -1):
            known = np.append(ranks[level], [-1])
            equal = (known[a] == known[b]) & (a < len(cover)) & (b < len(cover))
            common += equal << level
            jump = np.append(steps[level], len(cover))
            a, b = np.where(equal, jump[a], a), np.where(equal, jump[b], b)
        self._least = [common]
        while 2 << (len(self._least) - 1) <= len(common):
            last, half = self._least[-1], 1 << (len(self._least) - 1)
            self._least.append(np.minimum(last[:-half], last[half:]))

    def _compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, up to ``most``, one by one."""
        length, left = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        while len(left):
            left = left[self._words[a[left] + length[left]] == self._words[b[left] + length[left]]]
            length[left] += 1
            left = left[length[left] < most[left]]
        return length

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from each of ``a`` and its partner in ``b`` on; the two places differ."""
        gap = (self._meet[(b - a) % _CYCLE] - a) % _CYCLE
        length = self._compared(a, b, gap)
        far = np.flatnonzero(length == gap)
        if len(far):
            x, y = a[far] + gap[far], b[far] + gap[far]
            low, high = np.minimum(self._place[x], self._place[y]), np.maximum(self._place[x], self._place[y])
            level = np.frexp((high - low).astype(float))[1] - 1
            blocks = np.zeros(len(far), np.int64)
            for each in np.unique(level):
                here = level == each
                row = self._least[each]
                blocks[here] = np.minimum(row[low[here]], row[high[here] - (1 << each)])
            x, y = x + blocks * _CYCLE, y + blocks * _CYCLE
            length[far] += blocks * _CYCLE + self._compared(x, y, np.full(len(far), _CYCLE))
        return length


def _repeating(words: np.ndarray, lengths: np.ndarray, gram: int = SHORTEST // 2) -> np.ndarray:
    """True for each text in which some ``gram`` words in a row occur twice, as they do in every run."""
    if len(words) < gram:
        return np.zeros(len(lengths), bool)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    names = np.lib.stride_tricks.sliding_window_view(words, gram) @ (np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, gram + 1, dtype=np.uint64)).view(np.int64)
    keys = np.stack((owner[: len(names)], names))[:, owner[: len(names)] == owner[gram - 1 :]]
    keys = keys[:, np.lexsort(keys[::-1])]
    twice = (keys[:, 1:] == keys[:, :-1]).all(axis=0)
    found = np.zeros(len(lengths), bool)
    found[keys[0, 1:][twice]] = True
    return found


def find_runs(words: np.ndarray, lengths: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs of texts laid end to end: rows of text number, start in the text, length and smallest period.

    ``words`` holds a number for each word. A run has two periods and
    ``shortest`` words at least. Rows are ordered by text, start and period.
    """
    none = np.zeros((0, 4), np.int64)
    if not len(words):
        return none
    # A number of its own ends each text, forwards and backwards.
    ends = np.cumsum(lengths + 1)
    texts = np.full(ends[-1], -1, np.int64)
    inside = np.ones(ends[-1], bool)
    inside[ends - 1] = False
    texts[inside] = words
    texts[~inside] = words.max() + 1 + np.arange(len(lengths))
    after, before = CommonPrefixes(texts), CommonPrefixes(np.append(texts[-2::-1], words.max() + 1 + len(lengths)))
    owner = np.repeat(np.arange(len(lengths)), lengths // 2)
    period = np.arange(len(owner)) - np.repeat(np.cumsum(lengths // 2) - lengths // 2, lengths // 2) + 1
    pairs = np.cumsum((lengths[owner] - 1) // period)
    found = [none]
    for first in range(0, int(pairs[-1]) if len(pairs) else 0, _PAIRS):
        number = np.arange(first, min(first + _PAIRS, int(pairs[-1])))
        entry = np.searchsorted(pairs, number, side="right")
        p, text = period[entry], owner[entry]
        i = (number - (pairs[entry] - (lengths[text] - 1) // p)) * p
        begin = ends[text] - 1 - lengths[text]
        equal = texts[begin + i] == texts[begin + i + p]
        p, text, i, begin = p[equal], text[equal], i[equal], begin[equal]
        forth = after.of(begin + i, begin + i + p)
        kept = i > 0
        back = np.zeros(len(i), np.int64)
        last = len(texts) - 2
        back[kept] = np.minimum(before.of(last - (begin + i + p - 1)[kept], last - (begin + i - 1)[kept]), i[kept])
        # The first pair of the grid in a run reports it.
        run = (back < p) & (back + forth >= np.maximum(p, shortest - p))
        found.append(np.stack((text, i - back, back + forth + p, p), axis=1)[run])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch with a multiple of its period is no other run.
    smallest = np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run contains after its first period."""
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, runs[:, 1] + runs[:, 3], 1)
    np.add.at(steps, runs[:, 1] + runs[:, 2], -1)
    return [word for word, covers in zip(words, np.cumsum(steps).tolist()) if not covers]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in small_batches(batches):
        for start, texts in chunks(text_bytes(batch.column(1)), _CHUNK):
            split = [text.split() for text in texts]
            number = defaultdict(count().__next__)
            lengths = np.array([len(words) for words in split], np.int64)
            words = np.fromiter((number[word] for words in split for word in words), np.int64, lengths.sum())
            some = _repeating(words, lengths)
            runs = find_runs(words[np.repeat(some, lengths)], lengths[some])
            edges = np.searchsorted(runs[:, 0], np.arange(some.sum() + 1))
            listed, place = [], 0
            for row in range(len(split)):
                own = runs[:0]
                if some[row]:
                    own, place = runs[edges[place] : edges[place + 1]], place + 1
                if len(own):
                    split[row] = _without_repeats(split[row], own)
                listed.append([dict(zip(("start", "length", "period"), run)) for run in own[:, 1:].tolist()])
            ids = batch.column(0).slice(start, len(texts))
            yield pa.RecordBatch.from_arrays([ids, pa.array(listed, run_type), pa.array([b" ".join(words).decode() for words in split])], ["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each document's runs and its text with one period of each left: ``doc_id``, ``runs``, ``text``.

    ``runs`` is an array of ``start`` (word number from 0), ``length`` and
    ``period``, by start and period. Words are runs of bytes other than ASCII
    white space; those left are joined by blanks. Null and empty texts have no
    runs and an empty text.
    """
    return docs.select("doc_id", "text").mapInArrow(_search, "doc_id long, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    measured = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.array_join(lines, "").alias("lines"), "text")
    length, period = -F.col("longest.size"), F.col("longest.period")
    return measured.select(
        "doc_id",
        "n_runs",
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
