"""Prefix trie of conversations: which openings they share, and what caching these would save.

A node is a distinct sequence of first turns. Totals over a node's subtree
are summed in bands of levels: every node adds to its ancestors inside its own
band only, then the totals of the bands' top nodes pass from band to band,
deepest first. With as many levels in a band as there are bands, both the
rows for each node and the rounds stay near the root of the greatest depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from turnscope.plans.workspace import written

#: Levels of a band at least.
BAND_LEVELS = 4
_PIECE = 1_000_000


def words_in(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII white space."""
    return F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long")


@F.arrow_udf(ArrayType(BinaryType()))
def _prefixes(turns: pa.Array) -> pa.Array:
    """Digests of a conversation's first 0, 1, 2, ... turns."""
    paths = []
    for contents in turns.to_pylist():
        running = blake2b(digest_size=16)
        path = [running.digest()]
        for content in contents or []:
            running.update(content.encode())
            path.append(running.digest())
        paths.append(path)
    return pa.array(paths, pa.list_(pa.binary()))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """For each conversation: ``conv_id``, ``path`` (its nodes from the root on) and ``words`` of its turns.

    Only digests of the texts are gathered. Turns with one number are taken in
    the order of role and digest.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    digests = turns.select("conv_id", F.struct("turn", role.alias("role"), content.alias("content"), words_in(text).alias("words")).alias("turn"))
    paths = digests.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        paths = conversations.select("conv_id").distinct().join(paths, "conv_id", "left")
    return paths.select("conv_id", _prefixes(F.col("turns.content")).alias("path"), F.coalesce("turns.words", F.array().cast("array<bigint>")).alias("words"))


def _id_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one node joined into texts of about ``_PIECE`` characters."""

    def piece(node: bytes, ids: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array(ids[:1], pa.int64()), pa.array([",".join(map(str, ids))])], ["node", "first", "ids"])

    node, ids = None, []
    for batch in batches:
        for owner, number in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if ids and (owner != node or len(ids) * 8 > _PIECE):
                yield piece(node, ids)
                ids = []
            node = owner
            ids.append(number)
    if ids:
        yield piece(node, ids)


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node, read piece by piece."""

    def digest(node: bytes, running) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], ["node", "ends_sha256"])

    node, running = None, None
    for batch in batches:
        for owner, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if running is not None and owner == node:
                running.update(b"," + ids.encode())
            else:
                if running is not None:
                    yield digest(node, running)
                node, running = owner, sha256(ids.encode())
    if running is not None:
        yield digest(node, running)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each ``node``'s ``conv_id`` values, ascending and joined by commas.

    Sorting and joining is spread over ranges, so a node where very many
    conversations end leaves one task only the joined text to digest.
    """
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_id_pieces, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_id_digests, "node binary, ends_sha256 string")


def subtree_totals(nodes: DataFrame, levels: int, deepest: int) -> DataFrame:
    """Sums of ``leaf`` and ``saved`` over each node's subtree: ``node``, ``n_leaves``, ``saved_tokens``.

    ``nodes`` has ``node``, ``depth`` and ``above``: the ancestors in its band
    and itself, or for the top node of a band the ancestors in the band above
    and itself.
    """
    sums = [F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")]
    top = (F.col("depth") % levels == 0) & (F.col("depth") > 0)
    inside = F.when(top, F.slice("above", -1, 1)).otherwise(F.col("above"))
    own = written(nodes.select(F.explode(inside).alias("node"), "leaf", "saved").groupBy("node").agg(*sums), "band-totals")
    tops = written(nodes.filter(top).select("node", "depth", F.slice("above", 1, F.size("above") - 1).alias("above")).join(own, "node"), "band-tops")
    parts, passed = [own], None
    for depth in range(deepest // levels * levels, 0, -levels):
        complete = tops.filter(F.col("depth") == depth).select("node", "above", "leaf", "saved")
        if passed is not None:
            below = passed.select("node", F.col("leaf").alias("more_leaf"), F.col("saved").alias("more_saved"))
            added = complete.join(below, "node", "left")
            complete = added.select("node", "above", *[(F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name) for name in ("leaf", "saved")])
        passed = written(complete.select(F.explode("above").alias("node"), "leaf", "saved").groupBy("node").agg(*sums), "passed-totals")
        parts.append(passed)
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole.groupBy("node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, levels: int | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null texts and
    roles count as empty, null turn numbers come first. ``conversations``
    lists the ids when some have no turns at all. The root, with depth 0, is the
    empty opening. Without conversations there are no nodes.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``
    (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children in the subtree), ``saved_tokens`` (words that need
    no second computation if each opening is kept) and ``ends_sha256``, a digest
    of the members that end here.
    """
    paths = written(conversation_paths(turns, conversations), "conversation-paths")
    deepest = paths.agg(F.max(F.size("path"))).first()[0]
    deepest = deepest - 1 if deepest else 0
    levels = levels or max(BAND_LEVELS, isqrt(deepest))
    steps = paths.select("conv_id", "words", "path", F.posexplode("path").alias("depth", "node"))
    band = F.floor((F.col("depth") - 1) / levels) * levels
    # The top node of a band takes the whole band above, others what lies between the band's top and them.
    first = F.when(F.col("depth") == 0, 0).when(F.col("depth") % levels == 0, band).otherwise(F.floor(F.col("depth") / levels) * levels).cast("int")
    steps = steps.select(
        "conv_id",
        "depth",
        "node",
        F.get("path", F.col("depth") - 1).alias("parent"),
        F.coalesce(F.get("words", F.col("depth") - 1), F.lit(0)).alias("words"),
        F.slice("path", first + 1, F.col("depth") - first + 1).alias("above"),
    )
    same = [F.first(name).alias(name) for name in ("depth", "parent", "words", "above")]
    nodes = written(steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same), "trie-nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")
    valued = nodes.select("node", "depth", "above", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = end_digests(paths.select(F.element_at("path", -1).alias("node"), "conv_id"))
    joined = nodes.join(subtree_totals(valued, levels, deepest), "node").join(ends, "node", "left").join(parents, "parent", "left")
    return joined.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
