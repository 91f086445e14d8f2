"""Find benchmark passages in a corpus with a prefix-filtered set join.

A benchmark item is cut into windows of ten consecutive words, the sets to
look for. A document that contains a window contains its rarest word, so only
that word, the window's prefix in the order of rarity, is joined with the
documents' words. Where it occurs, the window could only start at one place;
places too close to either end of the document are dropped, and the words at
the others are compared one by one. The work is DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.llm.common import ascii_lower, broadcast_if_small, read_table, row_key

WINDOW_WORDS = 10
#: Everything in ASCII that is neither a letter nor a digit.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text, lower-cased in A-Z: runs of letters, digits and anything beyond ASCII. Null gives none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BETWEEN), "")


def item_windows(items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of each item: ``item_id`` and ``window``, an array of words.

    An item of fewer words is one window; one without words has none.
    """
    words = items.select("item_id", words_of(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (width - 1), F.lit(1)))
    return words.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, width))).alias("window")).distinct()


def window_prefixes(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """The windows with their rarest word in all documents (``word``) and its place (``place``, from 0).

    Words that no document has come first of all, so their windows meet nothing.
    """
    placed = windows.select("item_id", "window", F.posexplode("window").alias("place", "word"))
    wanted = broadcast_if_small(placed.select("word").distinct())
    spread = docs.select(F.explode(words_of(F.col("text"))).alias("word")).join(wanted, "word", "left_semi").groupBy("word").count()
    ranked = placed.join(broadcast_if_small(spread), "word", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    rarest = ranked.groupBy("item_id", "window").agg(F.min(F.struct("count", "word", "place")).alias("rarest"))
    return rarest.filter("rarest.count > 0").select("item_id", "window", "rarest.word", "rarest.place")


def contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """For each document: ``key``, ``n_words``, and in ``found`` the occurrences of windows.

    An occurrence is a struct of ``start`` (word number from 0), ``words`` (the
    window's length) and ``item_id``. Every row of ``docs`` is kept; its
    columns are in the struct ``row``. Null texts have no words.
    """
    prefixes = broadcast_if_small(window_prefixes(docs, item_windows(items, width)))
    words = docs.select(row_key().alias("key"), F.posexplode(words_of(F.col("text"))).alias("at", "word"))
    places = words.join(prefixes, "word").withColumn("start", F.col("at") - F.col("place")).filter("start >= 0")
    places = places.groupBy("key").agg(F.collect_set(F.struct("start", "window", "item_id")).alias("places"))
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), row_key().alias("key"))

    def compared(words: Column) -> Column:
        here = F.filter("places", lambda p: F.slice(words, p["start"] + 1, F.size(p["window"])) == p["window"])
        found = F.transform(here, lambda p: F.struct(p["start"].alias("start"), F.size(p["window"]).alias("words"), p["item_id"].alias("item_id")))
        return F.struct(F.size(words).cast("long").alias("n_words"), found.alias("found"))

    # The array of one element holds the words, so that each text is cut once.
    result = F.get(F.transform(F.array(words_of(F.col("row.text"))), compared), F.lit(0))
    return rows.join(places, "key", "left").select("row", "key", result.alias("result")).select("row", "key", "result.*")


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no window of any item occurs, with all their columns."""
    clean = contamination(docs, items).filter(F.coalesce(F.size("found"), F.lit(0)) <= 0)
    return clean.select(*[F.col(f"row.`{name}`").alias(name) for name in docs.columns])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the number of words inside benchmark windows and the items that they come from."""
    checked = contamination(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    found = F.coalesce("found", F.array().cast("array<struct<start:int,words:int,item_id:bigint>>"))
    hit = F.array_distinct(F.flatten(F.transform(found, lambda f: F.sequence(f["start"], f["start"] + f["words"] - 1))))
    items = F.array_sort(F.array_distinct(F.transform(found, lambda f: f["item_id"].cast("string"))))
    measured = checked.select(F.col("row.doc_id").alias("doc_id"), "n_words", F.size(hit).cast("long").alias("n_hit"), items.alias("items"))
    return measured.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
