"""Word counts of a whole corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnscope.llm.common import small_batches, text_bytes

#: Distinct words that a task counts before it passes its counts on.
_FLUSH = 100_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def taken(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in small_batches(batches):
        for text in text_bytes(batch.column(0)):
            counts.update(text.lower().split())
            if len(counts) > _FLUSH:
                yield taken(counts)
                counts = Counter()
    yield taken(counts)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each word of the texts, lower-cased in A-Z, with its count: ``word`` (binary), ``n``.

    Words are runs of bytes other than ASCII white space. Tasks count before
    they shuffle, so a word that fills a third of the corpus costs one row a
    task. Null and empty texts have no words.
    """
    partial = docs.select(F.col(text).alias("text")).mapInArrow(_count_words, "word binary, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int, count: str = "n") -> DataFrame:
    """The rows with the highest counts, ``most`` at the utmost.

    The cut lies between two of the size classes of counts (eight to each
    doubling), so that no global sort is needed and equal counts stay together.
    """
    size_class: Column = F.floor(F.log2(F.col(count)) * 8)
    kept, lowest = 0, None
    for row in sorted(counts.groupBy(size_class.alias("c")).count().collect(), reverse=True):
        kept += row["count"]
        if kept > most:
            break
        lowest = row["c"]
    return counts.filter(size_class >= lowest if lowest is not None else F.lit(False))
