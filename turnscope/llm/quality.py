"""Score text quality with a small convolutional network over bytes, written in NumPy.

The network reads a document as UTF-8 bytes. Each byte has a learned vector;
learned filters look at overlapping chunks of ``CHUNK`` bytes, one chunk every
``STEP`` bytes, over the whole text; the strongest response of each filter
anywhere in the text is kept; and a small layer combines them into the
probability that the text is good. It sees nothing but the text.

Training uses a bounded sample of labelled documents (``TRAINING_DOCUMENTS``),
so it takes the same time for any corpus. Scoring runs inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.llm.common import chunks, held_out, read_table, text_bytes

#: Bytes that a filter sees at once, and bytes from one chunk to the next.
CHUNK, STEP = 12, 4
VECTOR, FILTERS, HIDDEN = 8, 32, 16
#: Labelled documents that the network is fitted on, at the utmost.
TRAINING_DOCUMENTS = 4_000
#: Parameter updates of one fit, and documents to each.
UPDATES, BATCH = 900, 32
#: Documents with at least this score pass as good.
GOOD = 0.7
#: One document in this many is never learned from.
FOLDS = 4


@dataclass
class QualityNetwork:
    """Weights: byte vectors, filters, hidden layer and output."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 7) -> QualityNetwork:
        draw = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        vectors = draw.standard_normal((256, VECTOR)).astype(np.float32) * 0.5
        vectors[0] = 0
        biases = [np.zeros(size, np.float32) for size in (FILTERS, HIDDEN, 1)]
        return cls(vectors, normal(CHUNK * VECTOR, FILTERS), biases[0], normal(FILTERS, HIDDEN), biases[1], normal(HIDDEN, 1), biases[2])

    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.bias, self.hidden, self.hidden_bias, self.output, self.output_bias]

    def pooled(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's strongest response in each text; all responses; and where each text's begin.

        Texts lie end to end, each padded with zero bytes to a whole number of
        steps and then by a chunk, so no chunk sees two texts.
        """
        padded = [text.ljust((-(-len(text) // STEP) * STEP + CHUNK), b"\0") for text in texts]
        first = np.concatenate(([0], np.cumsum([len(text) // STEP for text in padded])))
        total = int(first[-1])
        codes = np.frombuffer(b"".join(padded) + bytes(CHUNK), np.uint8)
        rows = self.vectors.take(codes, axis=0).reshape(-1, STEP * VECTOR)
        span = STEP * VECTOR
        response = rows[:total] @ self.filters[:span]
        for part in range(1, CHUNK // STEP):
            response += rows[part : part + total] @ self.filters[part * span : (part + 1) * span]
        return np.maximum.reduceat(response, first[:-1], axis=0), response, first

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Probability of each text to be good; an empty text has one too."""
        strongest = self.pooled(texts)[0]
        layer = np.maximum(np.maximum(strongest + self.bias, 0) @ self.hidden + self.hidden_bias, 0)
        return 1 / (1 + np.exp(-(layer @ self.output + self.output_bias)[:, 0].astype(np.float64)))


def _gradients(net: QualityNetwork, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
    strongest, response, first = net.pooled(texts)
    active = np.maximum(strongest + net.bias, 0)
    layer = np.maximum(active @ net.hidden + net.hidden_bias, 0)
    score = 1 / (1 + np.exp(-(layer @ net.output + net.output_bias)))
    error = ((score - labels[:, None]) / len(texts)).astype(np.float32)
    to_layer = error @ net.output.T * (layer > 0)
    to_active = to_layer @ net.hidden.T * (active > 0)
    vectors, filters = np.zeros_like(net.vectors), np.zeros_like(net.filters)
    for i, text in enumerate(texts):
        winners = response[first[i] : first[i + 1]].argmax(axis=0)
        padded = np.frombuffer(text.ljust((first[i + 1] - first[i]) * STEP + CHUNK, b"\0"), np.uint8)
        seen = padded[winners[:, None] * STEP + np.arange(CHUNK)]
        filters += net.vectors[seen].reshape(FILTERS, -1).T * to_active[i]
        back = (net.filters.T * to_active[i][:, None]).reshape(FILTERS, CHUNK, VECTOR)
        np.add.at(vectors, seen.ravel(), back.reshape(-1, VECTOR))
    vectors[0] = 0
    return [vectors, filters, to_active.sum(0), active.T @ to_layer, to_layer.sum(0), layer.T @ error, error.sum(0)]


def fit(texts: list[bytes], labels: np.ndarray, seed: int = 7) -> QualityNetwork:
    """Fit a network with Adam; without any labelled text the untrained network is returned."""
    net = QualityNetwork.untrained(seed)
    if not texts:
        return net
    draw, order = np.random.default_rng(seed), np.zeros(0, np.int64)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    for update in range(1, UPDATES + 1):
        if len(order) < BATCH:
            order = np.concatenate((order, draw.permutation(len(texts))))
        chosen, order = order[:BATCH], order[BATCH:]
        rate = 0.01 * min(1.0, 2 * (1 - update / (UPDATES + 1)))
        for value, slope, (mean, square) in zip(net.parameters(), _gradients(net, [texts[i] for i in chosen], labels[chosen]), moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            value -= rate * (mean / (1 - 0.9**update)) / (np.sqrt(square / (1 - 0.999**update)) + 1e-8)
    return net


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityNetwork:
    """Fit the network on labelled documents outside the held-out fold.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Labels that are null or
    contradict each other are left out. Of the rest, the ``TRAINING_DOCUMENTS``
    with the smallest hash of the id are used, so a rerun uses the same ones.
    """
    sure = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id", FOLDS)).groupBy("doc_id")
    chosen = sure.agg(F.min("quality").alias("label"), F.max("quality").alias("other")).filter("label = other")
    chosen = chosen.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label")).orderBy("doc_id").collect()
    return fit([row["text"].encode() for row in rows], np.array([row["label"] for row in rows], np.float32))


def quality_score(spark: SparkSession, network: QualityNetwork, text: str = "text") -> Column:
    """A column with the score of each whole text, from 0 to 1; null counts as empty."""
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [shared.value.probabilities(part) for _, part in chunks(text_bytes(texts), 500_000)]
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return score.asNondeterministic()(F.col(text))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document, with the fold that was held out of training."""
    docs = read_table(spark, folder, "documents")
    network = train_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out("doc_id", FOLDS).alias("held_out"), quality_score(spark, network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
