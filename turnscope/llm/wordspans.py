"""Remove long word sequences that an earlier document already has.

All runs of ``WINDOW`` consecutive words are windows. They are grouped by the
short run inside them that has the smallest hash, then by their whole content
(see ``repeats``). A document loses the words of the windows that a document
with a smaller id has too. Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from turnscope.llm.common import read_table, row_key, small_batches, text_bytes
from turnscope.llm.repeats import Repeats, covered, with_runs

WINDOW = 50
#: Words of the grams that mark where paths are cut.
GRAM = 12


def _word_values(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    split = [text.split() for text in texts]
    return np.array([xxh64_intdigest(word) for words in split for word in words], np.uint64), np.array([len(words) for words in split], np.int64)


EARLIER_WORDS = Repeats(_word_values, WINDOW, GRAM, earlier=True)
_LAST = (1 << 63) - 1


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        totals, removed, kept = [], [], []
        for text, runs in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
            words = text.split()
            totals.append(len(words))
            if runs:
                gone = covered([(run["first"], run["count"]) for run in runs], len(words), WINDOW)
                words = [word for word, out in zip(words, gone.tolist()) if not out]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Each document without the words that a window also found in a smaller ``doc_id`` covers.

    Columns: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words
    left, joined by blanks. Null and empty texts have no words. A null id
    counts as larger than all others. Rows with the same id never remove each
    other's words.
    """
    keyed = docs.select("doc_id", row_key().alias("key"), F.coalesce("doc_id", F.lit(_LAST)).alias("owner"), "text")
    marked = with_runs(keyed, EARLIER_WORDS)
    return marked.select("doc_id", "text", "runs").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string")


def repeated_words_report(spark: SparkSession, folder: str) -> DataFrame:
    """What word-level deduplication removes from every document, with a digest of the rest."""
    return remove_repeated_words(read_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
