"""Language-model scores from a hashed maximum-entropy model with class-factored softmax.

The probability of a word is the probability of its class after the words
before it, times the probability of the word among those of its class, after
the same words. Classes group words by spelling, which parts languages and
kinds of words. The class is predicted by a softmax over hashed features: the
last word, the word before it (skipping one), and the last two and three
classes. The word is predicted by a softmax in the form of a binary tree over
the class's words: each turn on the way to a word has weights for the last
word, the word before it, both together and the last two classes. Without
weights, the tree gives each word its share of the class's counts.

Every task runs gradient steps over its own documents; the weights are then
averaged feature by feature, weighted by how often a task saw the feature.
Word counts cover the whole corpus: frequent words are sent to every task,
the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.llm.common import chunks, held_out, read_table, row_key, text_bytes
from turnscope.llm.vocabulary import most_frequent, word_counts
from turnscope.plans.workspace import written

#: Word classes; one more holds the end of a text alone.
CLASSES = 15
END = CLASSES
#: Words whose counts every task holds; all others are joined.
FREQUENT_WORDS = 200_000
#: Frequent words that the classes are learned from, and buckets of letter pairs.
_CLASS_WORDS, _PAIRS = 20_000, 512
#: Tokens to one gradient step of the class predictor and of the trees.
STEP_TOKENS, TREE_TOKENS = 50_000, 10_000
#: Features that are sent together.
_BLOCK = 1 << 16
_TEMPLATES = 4
#: Stands for the end of a text; no word holds a blank.
_END_MARK = b" "
#: One document in this many is never learned from.
FOLDS = 7


def _pairs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter pairs of all words, edges included, and where each word's begin."""
    codes = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
    starts = np.concatenate(([0], np.cumsum([len(word) + 1 for word in words])[:-1])).astype(np.int64)
    return (codes[:-1] * 31 + codes[1:] * 7) % _PAIRS, starts


@dataclass
class WordClasses:
    """Centres of the classes in the space of letter pairs."""

    centres: np.ndarray
    offsets: np.ndarray

    def of(self, words: list[bytes]) -> np.ndarray:
        """Class of each word: the one whose centre is nearest to its letter pairs."""
        found = [np.zeros(0, np.int64)]
        for first in range(0, len(words), 5_000):
            pairs, starts = _pairs(words[first : first + 5_000])
            sums = np.add.reduceat(self.centres.take(pairs, axis=1, mode="clip"), starts, axis=1)
            sizes = np.diff(np.append(starts, len(pairs))).astype(np.float32)
            found.append(np.argmax(sums / np.sqrt(sizes) + self.offsets[:, None], axis=0))
        return np.concatenate(found)

    @classmethod
    def learn(cls, words: list[bytes], counts: np.ndarray) -> WordClasses:
        """Cluster words by k-means on their letter pairs; frequent words weigh more."""
        if not words:
            return cls(np.zeros((CLASSES, _PAIRS), np.float32), np.zeros(CLASSES, np.float32))
        pairs, starts = _pairs(words)
        sizes = np.diff(np.append(starts, len(pairs)))
        table = np.zeros((len(words), _PAIRS), np.float32)
        np.add.at(table, (np.repeat(np.arange(len(words)), sizes), pairs), 1)
        table /= np.sqrt(sizes)[:, None]
        weight = np.sqrt(counts).astype(np.float32)
        draw = np.random.default_rng(3)
        centres = table[draw.choice(len(words), CLASSES, p=weight / weight.sum())]
        for _ in range(12):
            nearest = np.argmax(table @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
            for number in np.unique(nearest):
                own = nearest == number
                centres[number] = np.average(table[own], axis=0, weights=weight[own])
        return cls(centres, -(centres**2).sum(axis=1) / 2)


@dataclass
class Vocabulary:
    """Frequent words by number with their counts and classes, and the classes of all others.

    The end of a text has number -2; the last two classes are its own and a
    place for words that are not frequent (-1).
    """

    numbers: dict[bytes, int]
    counts: np.ndarray
    word_class: np.ndarray
    classes: WordClasses

    def tokens(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.DictionaryArray]:
        """Tokens of all texts end to end, each text with its end.

        Word numbers (-1: not frequent, -2: end), classes, where each text
        begins, and the words themselves. Each distinct word is looked up once.
        """
        # Between blanks, each text splits into an empty string, its words, and another empty string, which is its end.
        padded = pa.array([b" %b " % text for text in texts], pa.binary()).view(pa.string())
        split = pc.ascii_split_whitespace(pc.ascii_lower(padded))
        coded, begins = split.values.dictionary_encode(), split.offsets.to_numpy()
        place = np.delete(coded.indices.to_numpy(), begins[:-1])
        dictionary = coded.dictionary.view(pa.binary())
        distinct = dictionary.to_numpy(zero_copy_only=False).tolist()
        distinct[0] = _END_MARK  # the empty string, which comes first
        numbers = np.fromiter(map(self.numbers.get, distinct, repeat(-1)), np.int32, len(distinct))
        kinds, unlisted = self.word_class[numbers], np.flatnonzero(numbers == -1)
        kinds[unlisted] = self.classes.of([distinct[i] for i in unlisted.tolist()])
        words = pa.DictionaryArray.from_arrays(pa.array(place), dictionary)
        return numbers[place], kinds[place], begins - np.arange(len(begins)), words


def _unlisted(number: np.ndarray, first: np.ndarray, words: pa.DictionaryArray) -> pa.MapArray:
    """For each text its words that are not frequent, with how often it holds them."""
    places, size = np.flatnonzero(number == -1), len(words.dictionary)
    text = np.searchsorted(first, places, side="right") - 1
    pairs, times = np.unique(text * size + words.indices.to_numpy()[places], return_counts=True)
    starts = np.searchsorted(pairs, np.arange(len(first)) * size)
    return pa.MapArray.from_arrays(pa.array(starts, pa.int32()), words.dictionary.take(pa.array(pairs % size)), pa.array(times, pa.int64()))


@dataclass
class WordTrees:
    """A Huffman tree over the words of each class: the turns from each word up to the root of its class.

    Words that are not frequent share one leaf in each class. ``prior`` is the
    logarithm of the odds of each turn by word counts alone. The numbers in
    ``nodes`` put up to four levels of a tree into one group of 16. Their
    weights lie side by side, so that a word's turns read few places in memory.
    """

    first: np.ndarray
    sizes: np.ndarray
    nodes: np.ndarray
    right: np.ndarray
    prior: np.ndarray

    @classmethod
    def build(cls, counts: np.ndarray, kinds: np.ndarray, others: np.ndarray) -> WordTrees:
        """Trees for frequent words with their counts and classes, and each class's count of all ``others``."""
        weights, group = np.concatenate((counts, others)), np.concatenate((kinds, np.arange(CLASSES)))
        leaves = len(weights)
        parent, right, prior = np.full(2 * leaves, -1), np.zeros(2 * leaves, bool), np.zeros(2 * leaves, np.float32)
        node = leaves
        for kind in range(CLASSES):
            own = np.flatnonzero(group == kind)
            heap = list(zip(weights[own].tolist(), own.tolist()))
            heapify(heap)
            while len(heap) > 1:
                (less, a), (more, b) = heappop(heap), heappop(heap)
                parent[a] = parent[b] = node
                right[b], prior[node] = True, np.log(more / less)
                heappush(heap, (less + more, node))
                node += 1
        places, groups = np.zeros(2 * leaves, np.uint32), 0
        for inner in range(node - 1, leaves - 1, -1):  # from the roots down
            above = int(places[parent[inner]])
            if parent[inner] < 0 or above % 16 >= 7:
                places[inner], groups = groups * 16, groups + 1
            else:
                places[inner] = above + above % 16 + 1 + right[inner]
        steps, at, leaf = [], np.arange(leaves), np.arange(leaves)
        while len(at):
            up = parent[at] >= 0
            at, leaf = at[up], leaf[up]
            steps.append((leaf, parent[at], right[at]))
            at = parent[at]
        leaf, nodes, turns = map(np.concatenate, zip(*steps))
        order = np.argsort(leaf, kind="stable")
        sizes = np.bincount(leaf, minlength=leaves + 1)  # the last leaf is the end of a text, alone in its class
        return cls(np.cumsum(sizes) - sizes, sizes, places[nodes[order]], turns[order], prior[nodes[order]])

    def turns(self, number: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Turns of all tokens: the number of each token's turns, and their places in ``nodes``."""
        leaf = np.where(number >= 0, number, len(self.sizes) - 1 - CLASSES + kind)
        sizes = self.sizes[leaf]
        return sizes, np.repeat(self.first[leaf] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _contexts(number: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """What stands before each token in the same text, one row for each template, as mixed 32-bit numbers.

    The first four rows are for classes, the last four for words.
    """
    begins = np.concatenate(([True], kind[:-1] == END))

    def back(values: np.ndarray, ended: int) -> np.ndarray:
        shifted = np.empty_like(values)
        shifted[1:] = values[:-1]
        shifted[begins] = ended
        return shifted

    word1, class1 = back(np.where(number == -1, kind + FREQUENT_WORDS, number), -2), back(kind, END)
    word2, class2 = back(word1, -2), back(class1, END)
    recent = class1 * 32 + class2
    columns = (recent * 32 + back(class2, END) + 9_000_017, word1, word2 + 7_000_003, recent + 5_000_011)
    mixed = [column.astype(np.uint32) * np.uint32(2654435761) for column in columns]
    return np.stack([*mixed, (mixed[1] ^ mixed[1] >> np.uint32(15)) * np.uint32(2246822519) + mixed[2]])


def _class_features(contexts: np.ndarray, buckets: int) -> np.ndarray:
    return (contexts[:_TEMPLATES] >> np.uint32(33 - buckets.bit_length())).astype(np.intp)


def _turn_features(contexts: np.ndarray, sizes: np.ndarray, nodes: np.ndarray, buckets: int) -> list[np.ndarray]:
    """Features of each turn: its node together with each context of its token; those of a group of nodes are neighbours."""
    salt, shift, place = (nodes >> np.uint32(4)) * np.uint32(3266489917), np.uint32(33 - buckets.bit_length()), nodes & np.uint32(15)
    token, features = np.repeat(np.arange(len(sizes)), sizes), []
    for context in contexts[-_TEMPLATES:]:
        mixed = (context ^ context >> np.uint32(16)).take(token, mode="clip") ^ salt
        features.append(((mixed ^ mixed >> np.uint32(15)) * np.uint32(2246822519) >> shift ^ place).astype(np.intp))
    return features


def _odds(trees: WordTrees, weights: np.ndarray, places: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    """Logarithm of the odds of each turn to the right."""
    return trees.prior[places] + sum(weights.take(feature, mode="clip") for feature in features)


def _word_logs(trees: WordTrees, weights: np.ndarray, contexts: np.ndarray, number: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Log10 probability of each token's word (or of all words that are not frequent) within its class."""
    sizes, places = trees.turns(number, kind)
    odds = _odds(trees, weights, places, _turn_features(contexts, sizes, trees.nodes[places], len(weights)))
    against = np.where(trees.right[places], -odds, odds)
    logs = (np.log(np.exp(-np.abs(against)).astype(np.float64) + 1) + np.maximum(against, 0)) / -np.log(10)
    return np.bincount(np.repeat(np.arange(len(number)), sizes), logs, len(number))


def _softmax(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Probability of each class (rows) for each token (columns)."""
    logits = weights[0].take(features[0], axis=0, mode="clip")
    for template in range(1, len(features)):
        logits += weights[template].take(features[template], axis=0, mode="clip")
    logits = np.ascontiguousarray(logits.T)
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits


class Trainer:
    """Gradient steps with a rate for each feature (Adagrad); the numbers of features follow the vocabulary."""

    def __init__(self, words: int) -> None:
        self.buckets = 1 << max(12, words.bit_length())
        self.weights = np.zeros((_TEMPLATES, self.buckets, CLASSES + 1), np.float32)
        self.squares = np.full((_TEMPLATES, self.buckets), 1e-3, np.float32)
        self.seen = np.zeros((_TEMPLATES, self.buckets), np.float32)
        self.turn_weights = np.zeros(self.buckets * 8, np.float32)
        self.turn_seen = np.zeros(self.buckets * 8, np.float32)

    def step(self, features: np.ndarray, kind: np.ndarray) -> None:
        error = _softmax(self.weights, features)
        error[kind, np.arange(len(kind))] -= 1
        error = error.astype(np.float64)
        places = np.empty(self.buckets, np.intp)
        for template, column in enumerate(features):
            sizes = np.bincount(column, minlength=self.buckets)
            used = np.flatnonzero(sizes)
            places[used] = np.arange(len(used))
            column, sizes = places.take(column, mode="clip"), sizes[used]
            slope = np.stack([np.bincount(column, row, len(used)) for row in error]) / sizes
            self.squares[template, used] += (slope**2).mean(axis=0)
            slope *= 0.3 / np.sqrt(self.squares[template, used]) * np.minimum(1, sizes / 20)
            self.weights[template, used] = self.weights[template].take(used, axis=0, mode="clip") - slope.astype(np.float32).T
            self.seen[template, used] += sizes

    def turn_step(self, trees: WordTrees, contexts: np.ndarray, number: np.ndarray, kind: np.ndarray) -> None:
        """One damped Newton step for each feature of the turns; ``turn_seen`` adds up the curvature."""
        sizes, places = trees.turns(number, kind)
        features = _turn_features(contexts, sizes, trees.nodes[places], len(self.turn_weights))
        chance = 1 / (1 + np.exp(-_odds(trees, self.turn_weights, places, features)))
        error, curve = 0.4 * (trees.right[places] - chance), chance * (1 - chance)
        for feature in features:
            np.add.at(self.turn_seen, feature, curve)
            np.add.at(self.turn_weights, feature, error / (self.turn_seen.take(feature, mode="clip") + np.float32(1)))


def _chunked(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, int, list[bytes]]]:
    for batch in batches:
        for start, texts in chunks(text_bytes(batch.column(column)), 500_000):
            yield batch, start, texts


_WEIGHTS = "part int, start long, features binary, seen binary, weights binary"


def _blocks(part: int, seen: np.ndarray, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The features that were seen, with their weights (one row each) in half precision, in blocks."""
    for start in range(0, len(seen), _BLOCK):
        rows = np.flatnonzero(seen[start : start + _BLOCK])
        data = [rows.astype(np.uint16), seen[start + rows], weights[start + rows].astype(np.float16)]
        columns = [pa.array([part], pa.int32()), pa.array([start]), *(pa.array([values.tobytes()], pa.binary()) for values in data)]
        yield pa.RecordBatch.from_arrays(columns, ["part", "start", "features", "seen", "weights"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted means of the weights of each feature; a task holds its blocks' sums only."""
    sums: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part, start, *data in zip(*(column.to_pylist() for column in batch.columns)):
            rows, seen, weights = (np.frombuffer(values, kind) for values, kind in zip(data, (np.uint16, np.float32, np.float16)))
            width = 1 if part else CLASSES + 1
            mass, total = sums.setdefault((part, start), (np.zeros(_BLOCK, np.float32), np.zeros((_BLOCK, width), np.float32)))
            mass[rows] += seen
            total[rows] += weights.reshape(-1, width) * seen[:, None]
    for (part, start), (mass, total) in sums.items():
        yield from (
            batch.set_column(1, "start", pa.array([start])) for batch in _blocks(part, mass, total / np.maximum(mass, 1e-30)[:, None])
        )


def train(docs: DataFrame, shared: Broadcast[tuple[Vocabulary, WordTrees]], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the class predictor and of the trees' turns, trained on all texts of ``docs``; ``words`` are frequent."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, trees = shared.value
        trainer = Trainer(words)
        for _, _, texts in _chunked(batches, 0):
            number, kind, _, _ = vocabulary.tokens(texts)
            contexts = _contexts(number, kind)
            features = _class_features(contexts, trainer.buckets)
            for first in range(0, len(kind), STEP_TOKENS):
                trainer.step(features[:, first : first + STEP_TOKENS], kind[first : first + STEP_TOKENS])
            for first in range(0, len(kind), TREE_TOKENS):
                at = slice(first, first + TREE_TOKENS)
                trainer.turn_step(trees, contexts[:, at], number[at], kind[at])
        yield from _blocks(0, trainer.seen.ravel(), trainer.weights.reshape(-1, CLASSES + 1))
        yield from _blocks(1, trainer.turn_seen, trainer.turn_weights)

    # Each task hands on a whole model, so there are as many tasks as cores, however many files the texts lie in.
    trained = docs.select("text").coalesce(docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(learn, _WEIGHTS)
    empty = Trainer(words)
    found = np.zeros((_TEMPLATES * empty.buckets, CLASSES + 1), np.float16), np.zeros((len(empty.turn_weights), 1), np.float16)
    for row in trained.repartition("part", "start").mapInArrow(_average, _WEIGHTS).toLocalIterator():
        weights = found[row["part"]]
        weights[row["start"] + np.frombuffer(row["features"], np.uint16).astype(np.int64)] = np.frombuffer(row["weights"], np.float16).reshape(-1, weights.shape[1])
    return found[0].reshape(_TEMPLATES, empty.buckets, -1), found[1].ravel()


def _class_totals(counts: DataFrame, classes: WordClasses) -> np.ndarray:
    """For each class its words' counts, each plus one, and one for all unknown words."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CLASSES, np.int64)
        for batch in batches:
            np.add.at(sums, classes.of(batch.column(0).to_pylist()), batch.column(1).to_numpy() + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(sums)], ["class", "n"])

    totals = np.ones(CLASSES + 1)
    for row in counts.select("word", "n").mapInArrow(total, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).collect():
        totals[row["class"]] += row["n"]
    return totals


def language_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text by a model learned from the texts where ``learn`` is true.

    Columns: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that occur in the training texts), ``train_tokens``, ``base_score`` (log10
    probability by word counts alone, plus one each) and ``score`` (log10
    probability by the model). Null counts as an empty text, which is an end
    alone. Rows that repeat an id and a text share one score.
    """
    spark = docs.sparkSession
    training = docs.filter(learn).select("text")
    counts = written(word_counts(training), "word-counts")
    texts = training.count()
    words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    tokens, distinct = words["n"] + texts, words["distinct"] + (texts > 0)
    frequent = most_frequent(counts, FREQUENT_WORDS).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    listed, numbers = frequent.column("word").to_pylist(), frequent.column("n").to_numpy()
    classes = WordClasses.learn(listed[:_CLASS_WORDS], numbers[:_CLASS_WORDS])
    kinds = np.append(classes.of(listed), [END, 0]).astype(np.int32)
    vocabulary = Vocabulary({word: i for i, word in enumerate(listed)} | {_END_MARK: -2}, numbers, kinds, classes)
    others = _class_totals(counts, classes)[:CLASSES] - np.bincount(kinds[:-2], numbers + 1, CLASSES)
    trees = WordTrees.build(numbers + 1, kinds[:-2], others)
    shared = spark.sparkContext.broadcast((vocabulary, trees))  # once, for training and scoring
    model = spark.sparkContext.broadcast((*train(training, shared, len(listed)), np.append(np.log10(others), 0.0), texts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (vocabulary, trees), (weights, turn_weights, other_logs, texts) = shared.value, model.value
        weights, turn_weights = weights.astype(np.float32), turn_weights.astype(np.float32)
        count_logs = np.append(np.log10(vocabulary.counts + 1.0), [np.log10(texts + 1.0), 0.0])  # the last two: end, not frequent
        for batch, start, part in _chunked(batches, 2):
            number, kind, first, words = vocabulary.tokens(part)
            contexts = _contexts(number, kind)
            features = _class_features(contexts, weights.shape[1])
            steps = [slice(i, i + TREE_TOKENS) for i in range(0, len(kind), TREE_TOKENS)]
            chance = np.concatenate([np.take_along_axis(_softmax(weights, features[:, at]), kind[None, at], axis=0)[0] for at in steps])
            within = np.concatenate([_word_logs(trees, turn_weights, contexts[:, at], number[at], kind[at]) for at in steps])
            # The counts of words that are not frequent are joined below.
            model_logs = np.log10(np.maximum(chance, 1e-30).astype(np.float64)) + within - np.where(number == -1, other_logs[kind], 0.0)
            logs = count_logs[number]
            known = (number >= 0) | ((number == -2) & (texts > 0))
            sums = [np.add.reduceat(values, first[:-1]) for values in (logs, model_logs, known.astype(np.int64))]
            rows = batch.slice(start, len(part))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(np.diff(first)), *map(pa.array, sums), _unlisted(number, first, words)],
                ["doc_id", "key", "n_tokens", "count_logs", "model_logs", "known", "others"],
            )

    scored = docs.select("doc_id", row_key().alias("key"), "text").mapInArrow(
        score, "doc_id long, key long, n_tokens long, count_logs double, model_logs double, known long, others map<binary,bigint>"
    )
    scored = written(scored, "frequent-word-scores")
    # Words that no task holds: their counts are joined, once for each word of a document.
    others = scored.dropDuplicates(["key"]).select("key", F.explode("others").alias("word", "times")).join(counts, "word")
    others = others.groupBy("key").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"), F.sum("times").alias("more"))
    logs, more = F.coalesce("logs", F.lit(0.0)), F.coalesce("more", F.lit(0))
    return scored.drop("others").join(others, "key", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + more).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("count_logs") + logs - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        (F.col("model_logs") + logs).alias("score"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, with the fold that was held out of training."""
    scores = language_scores(read_table(spark, folder, "documents"), ~held_out("doc_id", FOLDS))
    return scores.select("doc_id", held_out("doc_id", FOLDS).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
