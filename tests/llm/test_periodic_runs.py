"""Periodic runs against a direct scan with every period."""

import random

import numpy as np
import pytest

from tests.llm.corpora import SCHEMA, documents, odd_texts
from turnscope.llm.periodic import _COVER, _CYCLE, CommonPrefixes, collapse_runs, find_runs


def runs_by_scan(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for place in range(len(words) - period + 1):
            if place == len(words) - period or words[place] != words[place + period]:
                if place - start >= max(period, shortest - period):
                    found.setdefault((start, place - start + period), period)
                start = place + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {place for start, length, period in runs for place in range(start + period, start + length)}
    return b" ".join(word for place, word in enumerate(words) if place not in gone).decode()


def test_any_two_places_reach_the_cover_together():
    assert {(a - b) % _CYCLE for a in _COVER for b in _COVER} == set(range(_CYCLE))


def looping_texts(seed, count):
    draw = random.Random(seed)
    for _ in range(count):
        size, letters = draw.choice([0, 1, 5, 30, 120, 400]), draw.choice([1, 2, 3, 10, 1000])
        words = [draw.randrange(letters) for _ in range(size)]
        if size > 20 and draw.random() < 0.7:
            start = draw.randrange(size)
            period = draw.randint(1, max((size - start) // 3, 1))
            words[start:] = [words[start + i % period] for i in range(size - start)]
            words[draw.randrange(size)] = draw.randrange(letters)
        yield words


def test_runs_match_a_scan_of_every_period():
    for seed in range(60):
        texts = list(looping_texts(seed, 5))
        found = find_runs(np.array([word for words in texts for word in words], np.int64), np.array([len(words) for words in texts]))
        expected = [(i, *run) for i, words in enumerate(texts) for run in sorted(runs_by_scan(words), key=lambda run: (run[0], run[2]))]
        assert list(map(tuple, found.tolist())) == expected


def test_common_prefixes_match_a_direct_comparison():
    draw = np.random.default_rng(1)
    words = np.append(np.tile(draw.integers(0, 3, 70), 6), 9)
    words[200] = 5
    a, b = draw.integers(0, len(words), 3000), draw.integers(0, len(words), 3000)
    a, b = a[a != b], b[a != b]
    direct = []
    for x, y in zip(a.tolist(), b.tolist()):
        length = 0
        while max(x, y) + length < len(words) and words[x + length] == words[y + length]:
            length += 1
        direct.append(length)
    assert CommonPrefixes(words).of(a, b).tolist() == direct


def test_texts_lose_all_but_the_first_period(spark):
    texts = odd_texts() + [(200 + i, "  ".join(f"w{word}" for word in words)) for i, words in enumerate(looping_texts(7, 60))]
    rows = collapse_runs(documents(spark, texts)).collect()
    expected = []
    for i, text in texts:
        words = (text or "").encode().split()
        runs = runs_by_scan(words) if len(words) < 1000 else []
        expected.append((i, sorted(runs, key=lambda run: (run[0], run[2])), collapsed(words, runs)))
    key = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted(((r.doc_id, list(map(tuple, r.runs)), r.text) for r in rows), key=key) == sorted(expected, key=key)
    assert sum(bool(runs) for _, runs, _ in expected) > 10


@pytest.mark.parametrize("text", ["a " * 11, "a b c d e f g h i j k l"])
def test_short_or_plain_texts_have_no_runs(spark, text):
    assert collapse_runs(documents(spark, [(1, text)])).first().runs == []


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
