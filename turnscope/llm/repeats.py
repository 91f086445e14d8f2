"""Find every window of a fixed number of tokens that repeats in a corpus, and the stretches they cover.

The search narrows down in three passes; each groups rows by a longer part of
the text than the one before and keeps only the groups that can still repeat:

1. the anchors of all blocks of windows (see ``windows``);
2. the whole content of blocks whose anchor repeats. If it repeats too, so do
   all the block's windows, and one row has settled dozens of them;
3. window by window, the blocks that share an anchor and differ elsewhere,
   one block for each distinct content (or, where only earlier documents count,
   every block of that content in its first document).

Counts are combined in each task before a shuffle, so text that fills a third
of the corpus costs a row a task. Tokens are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnscope.llm.common import chunks, key_filter, small_batches, text_bytes
from turnscope.llm.windows import SpanHashes, window_blocks
from turnscope.plans.workspace import written

#: Bytes of text that are hashed at once; a longer text is hashed alone.
_CHUNK = 250_000


@dataclass(frozen=True)
class Repeats:
    """What repeats: ``values`` turns texts into token values and token counts, one after the other.

    With ``earlier`` a window counts as repeated if a document with a smaller
    id has it; otherwise if it occurs anywhere else, the same document included.
    """

    values: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    width: int
    gram: int
    earlier: bool


def _blocks(what: Repeats) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keys, owners = (batch.column(i).to_numpy() for i in (0, 1))
            for start, texts in chunks(text_bytes(batch.column(2)), _CHUNK):
                values, lengths = what.values(texts)
                found = window_blocks(SpanHashes(values), lengths, what.width, what.gram)
                ends = np.cumsum(lengths)
                doc = np.searchsorted(ends, found.first, side="right")
                first = found.first - (ends - lengths)[doc]
                columns = [keys[start + doc], owners[start + doc], first.astype(np.int32), found.count.astype(np.int32), found.anchor_hash.view(np.int64), found.content_hash.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["key", "owner", "first", "count", "anchor", "content"])

    return cut


def _single_windows(what: Repeats) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows for single windows: of each text those that ``asked`` lists."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["window", "key", "at", "copies", "owner"]
        for batch in small_batches(batches):
            keys, texts = batch.column(0).to_numpy(), text_bytes(batch.column(1))
            for row, (key, text) in enumerate(zip(keys, texts)):
                asked = batch.column(2)[row].values
                first, count, copies, owner = (asked.field(i).to_numpy() for i in range(4))
                at = np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
                hashes = SpanHashes(what.values([text])[0]).every(what.width)[at]
                columns = [hashes.view(np.int64), np.full(len(at), key), at.astype(np.int32), np.repeat(copies, count), np.repeat(owner, count)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    return cut


def repeated_stretches(docs: DataFrame, what: Repeats) -> DataFrame:
    """Runs of repeated windows: ``key`` and ``runs``, an array of the first window and the number of windows.

    ``docs`` has ``key`` (one for each distinct document), ``owner`` (its id,
    not null) and ``text``. Documents without repeats are not listed.
    """
    texts = docs.select("key", "owner", "text")
    blocks = texts.mapInArrow(_blocks(what), "key long, owner long, first int, count int, anchor long, content long")

    def repeats(least: str, most: str, copies: str) -> Column:
        return F.col(least) < F.col(most) if what.earlier else F.col(copies) > 1

    anchors = blocks.groupBy("anchor").agg(F.min("owner").alias("least"), F.max("owner").alias("most"), F.count("*").alias("copies"))
    repeated = key_filter(F.col("anchor"), anchors.filter(repeats("least", "most", "copies")))
    kept = written(blocks.filter(repeated(F.col("anchor"))), "repeated-blocks")

    # The first and the last place of a content in the document with the smallest id; they differ if it repeats in there.
    source = F.min(F.struct("owner", "key", "first", "count"))
    last = F.min(F.struct("owner", F.bitwise_not("key").alias("key"), F.bitwise_not("first").alias("first")))
    places = [source.alias("source"), F.count("*").alias("copies")]
    contents = kept.groupBy("anchor", "content").agg(*places, *([last.alias("last")] if what.earlier else []))
    if what.earlier:
        again = (F.col("source.key") != F.bitwise_not("last.key")) | (F.col("source.first") != F.bitwise_not("last.first"))
        contents = contents.withColumn("again", again).drop("last")
    contents = written(contents, "block-contents")
    settled = kept.join(contents.select("anchor", "content", "copies", F.col("source.owner").alias("least")), ["anchor", "content"])
    settled = settled.filter(F.col("owner") > F.col("least") if what.earlier else F.col("copies") > 1).select("key", "first", "count")

    sources = contents.groupBy("anchor").agg(
        F.min("source.owner").alias("least"), F.max("source.owner").alias("most"), F.count("*").alias("contents"), F.min("copies").alias("fewest")
    )
    differing = sources.filter("least < most" if what.earlier else "contents > 1 and fewest = 1").select("anchor")
    openers = contents.select("anchor", "source.*", "copies")
    if what.earlier:
        # No smaller id settles a content's places in its first document, so each of them is asked about.
        repeating = contents.filter("again").select("anchor", "content", F.col("source.owner").alias("owner"), "copies")
        inside = kept.join(repeating, ["anchor", "content", "owner"]).select("anchor", "owner", "key", "first", "count", "copies").distinct()
        openers = contents.filter("not again").select("anchor", "source.*", "copies").union(inside)
    asked = openers.join(differing, "anchor").groupBy("key").agg(F.collect_list(F.struct("first", "count", "copies", "owner")).alias("asked"))
    asked = written(asked, "asked-windows")
    wanted = key_filter(F.col("key"), asked)
    distinct = texts.filter(wanted(F.col("key"))).select("key", "text").join(asked, "key").dropDuplicates(["key"])
    windows = written(distinct.mapInArrow(_single_windows(what), "window long, key long, at int, copies long, owner long"), "single-windows")
    totals = windows.groupBy("window").agg(F.min("owner").alias("least"), F.max("owner").alias("most"), F.sum("copies").alias("total")).filter(repeats("least", "most", "total"))
    # Contents with several copies are settled above.
    open_windows = windows if what.earlier else windows.filter("copies = 1")
    totals = written(totals.select("window", "least"), "repeated-windows")
    likely = key_filter(F.col("window"), totals)(F.col("window"))
    single = open_windows.select("window", "key", "at", "owner").filter(likely).join(totals, "window")
    single = single.filter(F.col("owner") > F.col("least")) if what.earlier else single
    runs = settled.union(single.select("key", "at", F.lit(1)))
    return runs.groupBy("key").agg(F.collect_set(F.struct("first", "count")).alias("runs"))


def covered(runs: list[tuple[int, int]], length: int, width: int) -> np.ndarray:
    """True for each of ``length`` tokens that a window of a run covers."""
    steps = np.zeros(length + 1, np.int64)
    for first, count in runs:
        steps[first] += 1
        steps[first + count - 1 + width] -= 1
    return np.cumsum(steps[:-1]) > 0


def with_runs(docs: DataFrame, what: Repeats) -> DataFrame:
    """``docs`` with the column ``runs``, null where nothing repeats."""
    runs = written(repeated_stretches(docs, what), "repeated-runs")
    found = key_filter(F.col("key"), runs)(F.col("key"))
    marked = docs.withColumn("listed", found)
    listed = marked.filter("listed").drop("listed").join(runs, "key", "left")
    return listed.unionByName(marked.filter("not listed").drop("listed"), allowMissingColumns=True)
