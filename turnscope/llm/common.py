"""Helpers shared by the corpus jobs: reading tables, keys for documents, written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other capitals, such as É, stay."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a document's id and text.

    Rows that repeat both share the key and every decision about them; rows
    that repeat only the id keep keys of their own.
    """
    return F.xxhash64(F.col(doc_id), F.col(text))


def held_out(doc_id: str, folds: int) -> Column:
    """True for the documents kept for evaluation: one in ``folds``, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 2, F.lit(False))


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def chunks(texts: list[bytes], most: int) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of neighbouring texts of about ``most`` bytes, with the index of the first; a longer text comes alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, texts[first:]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 250) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows`` at the utmost, so that a worker holds few texts at once as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def per_batch(make: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that turns each batch into one batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield make(batch)

    return run


#: Rows of a table that is sent to every executor, at the utmost.
BROADCAST_ROWS = 500_000


def broadcast_if_small(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``frame`` for a broadcast join after counting its rows; larger ones are joined by shuffles."""
    return F.broadcast(frame) if frame.limit(rows + 1).count() <= rows else frame


#: Words of 64 bits in a key filter: 16 MB, whatever the number of keys.
FILTER_WORDS = 1 << 21


def key_filter(keys: Column, frame: DataFrame) -> Callable[[Column], Column]:
    """A test that is true for all 64-bit ``keys`` of ``frame`` and for few others.

    It saves the shuffle of rows that a later join would drop anyway; the join
    or grouping after it decides. The filter has a fixed size: with very many
    keys it lets more rows pass, and results stay the same.
    """
    place = F.xxhash64(keys)
    bits = frame.groupBy(F.pmod(place, F.lit(FILTER_WORDS)).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftrightunsigned(place, 40), F.lit(64)).cast("int"))).alias("bits")
    )
    rows = bits.toArrow()
    table = np.zeros(FILTER_WORDS, np.uint64)
    table[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    shared = frame.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def known(places: pa.Array) -> pa.Array:
        hashes = places.to_numpy()
        bit = ((hashes.view(np.uint64) >> np.uint64(40)) % np.uint64(64)).astype(np.uint64)
        return pa.array((shared.value[hashes % FILTER_WORDS] >> bit) & np.uint64(1) == 1)

    return lambda column: known(F.xxhash64(column))
