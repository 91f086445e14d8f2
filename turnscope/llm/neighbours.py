"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors is linked into a neighbour graph, the graph is
cut into partitions of about equal size with few links between them, and a
small classifier learns which partitions a vector's neighbours lie in. Every
vector is then stored in its likeliest partition; a query visits its several
most probable ones, and the vectors there are ranked by exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from turnscope.llm.common import read_table

#: Vectors that the partitions are learned from, at the utmost.
SAMPLE = 8_000
#: Partitions, whatever the number of vectors: a sample of fixed size can tell only so many apart. Large ones are searched in blocks.
PARTITIONS = 32
#: Share of the sample's true neighbours that the visited partitions must hold; it sets how many are visited.
SAMPLE_RECALL = 0.98
NEIGHBOURS = 20
#: One vector in this many is a query.
QUERY_STEP = 20
#: Vectors and queries that meet in one task at once.
_BLOCK_ROWS, _BLOCK_QUERIES = 20_000, 2_000


@dataclass
class Partitions:
    """The classifier's weights, the number of partitions that a query visits, and the vectors' length."""

    weights: np.ndarray
    visits: int
    length: int

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        logits = np.hstack((vectors, np.ones((len(vectors), 1)))) @ self.weights
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _nearest(vectors: np.ndarray, count: int) -> np.ndarray:
    """Each sampled vector's nearest others."""
    found = []
    for first in range(0, len(vectors), 1000):
        scores = vectors[first : first + 1000] @ vectors.T
        scores[np.arange(len(scores)), first + np.arange(len(scores))] = -np.inf
        found.append(np.argpartition(-scores, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def balanced_partition(vectors: np.ndarray, near: np.ndarray, parts: int) -> np.ndarray:
    """Partition numbers for the graph's nodes: halved along the widest direction, then improved by moves.

    A node moves to the partition that holds most of its neighbours, as long
    as no partition grows beyond a tenth over its fair share.
    """
    part = np.zeros(len(vectors), np.int64)
    pieces = [np.arange(len(vectors))]
    while len(pieces) < parts:
        pieces.sort(key=len)
        widest = pieces.pop()
        centred = vectors[widest] - vectors[widest].mean(axis=0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = np.argsort(along, kind="stable")
        pieces += [widest[order[: len(order) // 2]], widest[order[len(order) // 2 :]]]
    for number, members in enumerate(pieces):
        part[members] = number
    sizes, most = np.bincount(part, minlength=parts), int(1.1 * len(vectors) / parts) + 1
    for _ in range(8):
        votes = np.zeros((len(vectors), parts), np.int32)
        np.add.at(votes, (np.arange(len(vectors))[:, None], part[near]), 1)
        gain = votes.max(axis=1) - votes[np.arange(len(vectors)), part]
        moved = 0
        for node in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            to = int(votes[node].argmax())
            if sizes[to] < most:
                sizes[part[node]] -= 1
                sizes[to] += 1
                part[node], moved = to, moved + 1
        if not moved:
            break
    return part


def learn_partitions(vectors: np.ndarray, parts: int, neighbours: int = NEIGHBOURS) -> Partitions:
    """Learn ``parts`` partitions from sampled vectors."""
    length = vectors.shape[1] if vectors.ndim == 2 else 0
    if parts < 2 or len(vectors) <= neighbours * 4:
        return Partitions(np.zeros((length + 1, 1)), 1, length)
    near = _nearest(vectors, neighbours)
    part = balanced_partition(vectors, near, parts)
    target = np.zeros((len(vectors), parts))
    np.add.at(target, (np.arange(len(vectors))[:, None], np.hstack((part[near], part[:, None]))), 1 / (neighbours + 1))
    inputs, weights = np.hstack((vectors, np.ones((len(vectors), 1)))), np.zeros((length + 1, parts))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    model = Partitions(weights, parts, length)
    for update in range(1, 301):
        slope = inputs.T @ (model.probabilities(vectors) - target) / len(vectors)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        weights -= 0.3 * (mean / (1 - 0.9**update)) / (np.sqrt(square / (1 - 0.99**update)) + 1e-12)
    chances = model.probabilities(vectors)
    place = np.argsort(np.argsort(-chances, axis=1), axis=1)  # of each partition in a query's order of visits
    needed = np.take_along_axis(place, chances.argmax(axis=1)[near], axis=1)
    model.visits = min(parts, int(np.quantile(needed, SAMPLE_RECALL, method="higher")) + 1)
    return model


def fit_partitions(sample: DataFrame, parts: int, neighbours: int = NEIGHBOURS) -> Partitions:
    """Learn partitions from the column ``vector`` of a bounded sample in one task; only the weights reach the driver."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).column("vector").combine_chunks()
        model = learn_partitions(_matrix(rows, len(rows[0])), parts, neighbours)
        yield pa.RecordBatch.from_pylist([{"weights": model.weights.tobytes(), "visits": model.visits, "length": model.length}])

    row = sample.select("vector").coalesce(1).mapInArrow(learn, "weights binary, visits long, length long").first()
    return Partitions(np.frombuffer(row["weights"]).reshape(row["length"] + 1, -1), row["visits"], row["length"])


def usable(vector: Column) -> Column:
    """True for vectors that are not null or all zero and hold no null or non-finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), length)


def _ranked(queries: pd.DataFrame, rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """The nearest rows of one block for each query, by exact inner product."""
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    left, right, ids = np.stack(queries["vector"]), np.stack(rows["vector"]), rows["vec_id"].to_numpy()
    found = []
    for first in range(0, len(left), 200):
        part, own = left[first : first + 200], queries["query_id"].to_numpy()[first : first + 200]
        rough = part @ right.T
        rough[own[:, None] == ids] = -np.inf
        least = np.partition(rough, -count, axis=1)[:, -count] if len(ids) > count else np.full(len(part), -np.finfo(float).max)
        slack = 1e-9 * np.abs(part).sum(axis=1) * np.abs(right).max()
        query, row = np.nonzero(rough >= np.maximum(least - slack, -np.finfo(float).max)[:, None])
        # Summed in one order for every pair, so that equal vectors get equal scores and ties are true ties.
        score = np.zeros(len(query))
        for place in range(part.shape[1]):
            score += part[query, place] * right[row, place]
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < count
        found.append(pd.DataFrame({"query_id": own[query[kept]], "vec_id": ids[row[kept]], "score": score[kept]}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, queries: Column, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` tells which rows
    are queries. Nearest means the largest inner product; ties go to the
    smaller id. Vectors that are null, zero or not finite take no part, nor do
    those whose length differs from most. Rows that repeat both id and vector
    count once, and rows with a query's own id are not its neighbours. Large
    partitions are searched in blocks, so copies of one vector cannot fill a
    task.
    """
    spark = vectors.sparkSession
    clean = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), queries.alias("asks"))
    lengths = clean.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = clean.filter(F.size("vector") == lengths["length"]).distinct()
    sample = clean.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE)
    model = fit_partitions(sample, PARTITIONS, count)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def likeliest(column: pa.Array) -> pa.Array:
        order = np.argsort(-shared.value.probabilities(_matrix(column, shared.value.length)), axis=1, kind="stable")
        return pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))

    placed = clean.withColumn("order", likeliest("vector"))
    stored = placed.select("vec_id", "vector", F.get("order", F.lit(0)).alias("part"))
    sizes = {row["part"]: row["count"] for row in stored.groupBy("part").count().collect()}
    blocks = F.create_map(*[F.lit(x) for part, size in sizes.items() for x in (part, -(-size // _BLOCK_ROWS))])
    held = F.create_map(*[F.lit(x) for part, size in sizes.items() for x in (part, size)])
    # Visit the planned number of partitions, and more where these hold too few vectors.
    enough = F.aggregate(
        "order",
        F.struct(F.lit(0).alias("visits"), F.lit(0).cast("long").alias("rows")),
        lambda seen, part: F.when((seen["visits"] >= model.visits) & (seen["rows"] > count), seen).otherwise(
            F.struct((seen["visits"] + 1).alias("visits"), (seen["rows"] + F.coalesce(held[part], F.lit(0))).alias("rows"))
        ),
    )["visits"]
    asking = placed.filter("asks").withColumn("part", F.explode(F.slice("order", F.lit(1), enough))).filter(blocks[F.col("part")].isNotNull())
    crowds = {row["part"]: -(-row["count"] // _BLOCK_QUERIES) for row in asking.groupBy("part").count().collect()}
    if not crowds:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    crowd = F.create_map(*[F.lit(x) for pair in crowds.items() for x in pair])
    asking = asking.select(
        F.col("vec_id").alias("query_id"),
        "vector",
        "part",
        F.pmod(F.xxhash64("vec_id"), crowd[F.col("part")]).cast("int").alias("crowd"),
        F.explode(F.sequence(F.lit(0), (blocks[F.col("part")] - 1).cast("int"))).alias("block"),
    )
    stored = stored.filter(crowd[F.col("part")].isNotNull()).select(
        "vec_id",
        "vector",
        "part",
        F.explode(F.sequence(F.lit(0), (crowd[F.col("part")] - 1).cast("int"))).alias("crowd"),
        F.pmod(F.xxhash64("vec_id"), blocks[F.col("part")]).cast("int").alias("block"),
    )
    keys = ("part", "crowd", "block")
    found = asking.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(lambda a, b: _ranked(a, b, count), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of one embedding in ``QUERY_STEP``, searched among all."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
