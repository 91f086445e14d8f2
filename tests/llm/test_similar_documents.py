"""Groups of nearly equal shingle sets against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import SCHEMA, documents, odd_texts
from turnscope.llm.shingles import pairs_by_samples, similar_documents


def shingle_set(text, width=3):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def groups_by_all_pairs(texts, similarity=90):
    sets = [shingle_set(text) for _, text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if group[a] != group[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min((i for (i, _), other in zip(texts, group) if other == g and i is not None), default=None) for g in group}
    return Counter((i, len(s), smallest[g]) for (i, _), s, g in zip(texts, sets, group))


def chains(seed=3):
    """Families of texts in which each member differs from one before it in a few words, and short texts."""
    draw = random.Random(seed)
    number, texts = 1000, []
    for size in (60, 90, 200, 400):
        family = [[f"w{draw.randrange(300)}" for _ in range(size)]]
        for _ in range(45):
            words = list(draw.choice(family))
            for _ in range(draw.randint(0, size // 60)):
                words[draw.randrange(len(words))] = draw.choice(["New", "edit", f"x{draw.randrange(50)}"])
            family.append(words[: len(words) - draw.randint(0, 2)])
        for words in family:
            texts.append((number := number + 1, " ".join(words)))
    for _ in range(60):
        texts.append((number := number + 1, " ".join(draw.choices("ab", k=draw.randint(1, 12)))))
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("texts", [odd_texts(), chains()], ids=["odd", "chains"])
def test_groups_match_all_pairs(spark, texts):
    found = similar_documents(documents(spark, texts))
    expected = groups_by_all_pairs(texts)
    assert Counter(map(tuple, found.collect())) == expected
    assert len({group for _, _, group in expected}) < len(texts) - 10


def test_a_lower_similarity_finds_more(spark):
    texts = chains(4)[:120]
    found = similar_documents(documents(spark, texts), similarity=70)
    assert Counter(map(tuple, found.collect())) == groups_by_all_pairs(texts, 70)


def test_empty_table_and_refused_similarity(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_documents(empty).count() == 0
    with pytest.raises(ValueError, match="similarity"):
        similar_documents(empty, similarity=20)


def test_crowded_tokens_are_searched_in_blocks(spark, monkeypatch):
    texts = chains(8)[:150]
    monkeypatch.setattr("turnscope.llm.shingles._PAIRWISE", 2)
    monkeypatch.setattr("turnscope.llm.shingles._BLOCK_TOKENS", 700)
    assert Counter(map(tuple, similar_documents(documents(spark, texts)).collect())) == groups_by_all_pairs(texts)


def test_sets_that_share_one_passage_are_not_compared_whole(spark):
    # Sets of 100 tokens and their 11 first ones; similar sets have at least 6 of these in common.
    samples = {b"a": range(11), b"passage": [0, *range(20, 30)], b"copy": [*range(6), *range(20, 25)]}
    sets = spark.createDataFrame([(name, 100, list(sample)) for name, sample in samples.items()], "set binary, n long, sample array<int>")
    pairs = spark.createDataFrame([(b"a", b"passage"), (b"a", b"copy")], "a binary, b binary")
    assert [bytes(row.b) for row in pairs_by_samples(sets, pairs).collect()] == [b"copy"]
