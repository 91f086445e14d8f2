"""Remove byte strings that occur more than once in a corpus, as a suffix array would find them.

Two suffixes that agree in their first ``THRESHOLD`` bytes mark a repeated
string. Suffixes are not sorted: these windows are grouped by the run of
``DIGIT`` bytes inside them that has the smallest hash, then by their whole
content (see ``repeats``), and groups of a single window drop out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.llm.common import read_table, row_key, small_batches, text_bytes
from turnscope.llm.repeats import Repeats, covered, with_runs
from turnscope.llm.windows import mixed

THRESHOLD = 200
DIGIT = 128
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def _byte_values(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return _BYTE_VALUES[np.frombuffer(b"".join(texts), np.uint8)], np.array([len(text) for text in texts], np.int64)


REPEATED_BYTES = Repeats(_byte_values, THRESHOLD, DIGIT, earlier=False)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = []
        for text, runs in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
            if runs:
                gone = covered([(run["first"], run["count"]) for run in runs], len(text), THRESHOLD)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            else:
                kept, spans = text, 0
            rows.append((len(text), len(text) - len(kept), spans, kept))
        counts = [pa.array(column, pa.int64()) for column in list(zip(*rows))[:3]] if rows else [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array([row[3] for row in rows], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Each document without the bytes that a repeated string of ``THRESHOLD`` bytes covers.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (binary, as a cut may part a character). All
    copies go, the first one too. Null counts as empty; repeated rows are
    copies of each other; matches never cross documents.
    """
    keyed = docs.select("doc_id", row_key().alias("key"), F.lit(0).cast("long").alias("owner"), "text")
    marked = with_runs(keyed, REPEATED_BYTES)
    return marked.select("doc_id", "text", "runs").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """What byte-level deduplication removes from every document, with a digest of the rest."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
