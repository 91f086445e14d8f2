"""Remove passages of three or more lines that occurred before, anywhere in the corpus.

Every run of three consecutive lines is a window. A window that already
occurred, in a document with a smaller id or earlier in the same one, loses
its lines; overlapping windows merge, so a long repeated passage goes whole.
Lines of a window's first occurrence always stay, also where a passage
overlaps its own repetition. Single repeated lines stay. The work is DataFrame
functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.llm.common import read_table, row_key

WINDOW_LINES = 3


def _window_hashes(lines: Column) -> Column:
    """Two independent hashes for each run of consecutive lines, so that no chance match removes text."""

    def hashed(start: Column) -> Column:
        run = [F.get(lines, start + i) for i in range(WINDOW_LINES)]
        return F.struct(F.xxhash64(*run).alias("a"), F.xxhash64(F.lit("again"), *reversed(run)).alias("b"))

    starts = F.sequence(F.lit(0), F.size(lines) - WINDOW_LINES)
    return F.when(F.size(lines) >= WINDOW_LINES, F.transform(starts, hashed))


def repeated_line_windows(docs: DataFrame) -> DataFrame:
    """Where repeated windows start: ``key`` of the document, and two arrays of line numbers from 0.

    ``firsts`` holds first occurrences, those with the smallest id (null last),
    then key, then line; ``starts`` holds the later ones, which are to be
    removed. Documents without later ones are left out. Counts are combined in
    each task before the shuffle.
    """
    lines = docs.select("doc_id", row_key().alias("key"), F.split("text", "\n").alias("lines"))
    windows = lines.select(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key").alias("doc"), F.posexplode(_window_hashes(F.col("lines"))).alias("start", "window")
    )
    windows = windows.withColumn("at", F.struct("doc", "start"))
    first = windows.groupBy("window").agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1")
    repeated, later = windows.join(first, "window"), F.col("at") > F.col("first")
    starts = F.collect_set(F.when(later, F.col("start"))).alias("starts")
    firsts = F.collect_set(F.when(~later, F.col("start"))).alias("firsts")
    return repeated.groupBy(F.col("doc.key").alias("key")).agg(starts, firsts).filter(F.size("starts") > 0)


def _covered_lines(starts: str) -> Column:
    return F.flatten(F.transform(starts, lambda s: F.sequence(s, s + (WINDOW_LINES - 1))))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``; all rows and other columns stay.

    A document may end up with an empty text. Null texts and texts of fewer
    than three lines are left alone. Rows that repeat both id and text count
    as one document. Where there is a column ``n_chars``, it follows the text.
    Two columns of counts are added in a struct ``line_dedup``: ``n_lines``
    before and ``n_removed``.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), row_key().alias("key"))
    joined = keyed.join(repeated_line_windows(docs), "key", "left")
    lines = F.split("row.text", "\n")
    removed = F.array_except(_covered_lines("starts"), _covered_lines("firsts"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    # The array of one element holds the split lines, so that they are split once for each row.
    rebuilt = F.get(F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n")), F.lit(0))
    text = F.when(F.col("starts").isNull(), F.col("row.text")).otherwise(rebuilt)
    changed = joined.select("row", text.alias("text"), F.coalesce(F.size(lines), F.lit(0)).alias("lines"), F.size(F.coalesce(removed, F.array().cast("array<int>"))).alias("gone"))
    columns = {name: F.col(f"row.`{name}`") for name in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("gone") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    counts = F.struct(F.greatest("lines", F.lit(0)).cast("long").alias("n_lines"), F.col("gone").cast("long").alias("n_removed"))
    return changed.select(*[column.alias(name) for name, column in columns.items()], counts.alias("line_dedup"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after line deduplication, and how many lines it had and lost."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "text", "line_dedup.*")
