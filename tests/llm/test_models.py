"""Trained models: exact parts by direct computation, learned parts by accuracy on held-out texts."""

import itertools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import SCHEMA, documents, odd_texts
from turnscope.llm.language import CLASSES, END, Vocabulary, WordClasses, WordTrees, _turn_features, language_scores
from turnscope.llm.quality import GOOD, fit, quality_score, train_quality


def made_up_quality(count):
    """Plain sentences (1), and shouted or symbol-ridden ones (0)."""
    draw, rows = random.Random(4), []
    for i in range(count):
        words = draw.choices(["the", "river", "of", "stone", "under", "a", "quiet", "hill", "runs", "north"], k=draw.randint(8, 60))
        good = i % 3 != 0
        rows.append((i, " ".join(words) + "." if good else " ".join(w.upper() + "!!" if i % 2 else w + "$$$" for w in words), int(good)))
    return rows


def test_quality_network_tells_held_out_texts_apart(spark):
    rows = made_up_quality(400)
    network = fit([text.encode() for _, text, _ in rows[:300]], np.array([label for *_, label in rows[:300]], np.float32))
    docs = documents(spark, [(i, text) for i, text, _ in rows[300:]] + [(1000, None), (1001, "")])
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(spark, network).alias("s")).collect()}
    assert np.mean([(scores[i] >= GOOD) == bool(label) for i, _, label in rows[300:]]) > 0.95
    assert scores[1000] == scores[1001] and all(0 <= s <= 1 for s in scores.values())
    labels = spark.createDataFrame([], "doc_id long, quality int")
    untrained = train_quality(docs, labels)
    assert docs.filter(quality_score(spark, untrained) >= 0).count() == docs.count()


def test_language_scores(spark):
    texts = odd_texts()
    learn = (F.col("doc_id") % 3 != 0) & F.col("doc_id").isNotNull()
    trained = [text for i, text in texts if i is not None and i % 3]
    counts = Counter(word for text in trained for word in (text or "").encode().lower().split())
    tokens, distinct = sum(counts.values()) + len(trained), len(counts) + 1
    unit = math.log10(tokens + distinct + 1)
    expected = Counter()
    for i, text in texts:
        words = (text or "").encode().lower().split()
        base = sum(math.log10(counts[w] + 1) - unit for w in words) + math.log10(len(trained) + 1) - unit
        expected[i, len(words) + 1, sum(counts[w] > 0 for w in words) + 1, tokens, round(base, 6)] += 1
    rows = language_scores(documents(spark, texts), learn).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == expected
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows if r.n_tokens > 1)
    assert language_scores(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_language_model_learns_from_the_words_before(spark):
    # Two made-up languages: a text stays in one, so the words before tell what may follow.
    draw = random.Random(9)
    kinds = [["thwa", "thin", "whit", "shoth"], ["ñora", "ciño", "ñeca", "quiño"]]
    texts = [(i, " ".join(draw.choices(kinds[i % 2], k=40))) for i in range(400)]
    scores = language_scores(documents(spark, texts), F.col("doc_id") < 300).filter("doc_id >= 300")
    sums = scores.agg(F.sum("score").alias("model"), F.sum("base_score").alias("base")).first()
    assert sums.model > 0.85 * sums.base


def test_language_model_tells_words_of_one_spelling_apart(spark):
    # Made-up words of the same letters, far more than classes, each always followed by the same one.
    words = ["".join(letters) for letters in itertools.product("ab", repeat=8)]
    random.Random(8).shuffle(words)
    texts = [(i, " ".join(words[(i * 37 + j) % 256] for j in range(200))) for i in range(1600)]
    scores = language_scores(documents(spark, texts), F.col("doc_id") < 1500).filter("doc_id >= 1500")
    sums = scores.agg(F.sum("score").alias("model"), F.sum("base_score").alias("base")).first()
    assert sums.model > 0.3 * sums.base


def test_each_distinct_word_is_looked_up_once():
    class Numbers(dict):
        asked = 0

        def get(self, word, default=None):
            self.asked += 1
            return super().get(word, default)

    numbers = Numbers({b"a": 0, b"b": 1, b" ": -2})
    vocabulary = Vocabulary(numbers, np.array([3, 2]), np.array([4, 5, END, 0], np.int32), WordClasses.learn([], np.zeros(0)))
    number, kind, first, words = vocabulary.tokens([b"a B new a " * 50, b"", b"b"])
    assert numbers.asked == 4 and first.tolist() == [0, 201, 202, 204]
    assert number.tolist() == [0, 1, -1, 0] * 50 + [-2, -2, 1, -2]
    assert kind[[0, 1, 200, 203]].tolist() == [4, 5, END, END] and 0 <= kind[2] < CLASSES
    assert words[2].as_py() == b"new"


def test_weights_of_a_words_turns_lie_side_by_side():
    trees = WordTrees.build(np.full(4096, 2), np.zeros(4096, np.int32), np.ones(CLASSES))
    contexts = np.arange(4, dtype=np.uint32).reshape(4, 1) + np.uint32(77)
    for word in (0, 1234, 4095):
        sizes, places = trees.turns(np.array([word]), np.array([0]))
        assert sizes[0] >= 12
        for feature in _turn_features(contexts, sizes, trees.nodes[places], 1 << 21):
            assert len(set(feature)) == sizes[0] and len(set(feature // 16)) <= 4
