"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

A fingerprint has 64 bits: bit by bit the majority over the hashes of a
document's word shingles. Two documents are near copies if at most
``MOST_BITS`` bits differ.

To find such pairs, fingerprints are cut into three segments. Four differing
bits over three segments leave at least one segment with at most one of them,
and two segments that differ by at most one bit agree once that bit is
struck out. So every segment is indexed once for each bit struck out, equal
entries meet in a bucket, and the whole fingerprints are compared there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from turnscope.llm.common import read_table, row_key, text_bytes
from turnscope.llm.components import components
from turnscope.plans.workspace import written

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
#: First bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Buckets with more fingerprints than this are linked by a search instead of pair by pair.
_PAIRWISE = 48


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: words are runs of bytes other than white space, A-Z counts as a-z; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1]))[: max(len(words) - shingle + 1, 1)].tolist()
    ends = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], "<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """A column with the fingerprint of each whole text, as a signed 64-bit number; null counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(value, shingle) for value in text_bytes(texts)], np.uint64).view(np.int64))

    return fingerprints.asNondeterministic()(text)


def _entries() -> Column:
    """The index entries of a fingerprint: each segment with each of its bits struck out, tagged by that bit."""
    entries = []
    for first, width in SEGMENTS:
        segment = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))
        entries += [segment.bitwiseAND(F.lit(((1 << width) - 1) ^ (1 << bit))).bitwiseOR(F.lit((first + bit) << 32)) for bit in range(width)]
    return F.array(*entries)


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _home(difference: np.ndarray) -> np.ndarray:
    """The one entry, among those where a pair meets, that reports it: the first segment's, with its differing bit struck out."""
    home = np.full(len(difference), -1, np.int64)
    for first, width in reversed(SEGMENTS):
        part = (difference >> np.uint64(first)) & np.uint64((1 << width) - 1)
        near = np.bitwise_count(part) <= 1
        home[near] = first + np.bitwise_count(np.maximum(part, 1)[near] - np.uint64(1))
    return home


def _spanning_links(members: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join everything in a bucket that near pairs connect, one link for each member at most."""
    links, waiting = [], members
    while len(waiting) > 1:
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            node = frontier.pop()
            near = _differing(waiting, node) <= most
            found, waiting = waiting[near], waiting[~near]
            links.append((np.full(len(found), node, np.uint64), found))
            frontier.extend(found)
    return links


def _bucket_links(entries: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints sorted by entry."""
    edges = np.flatnonzero(np.concatenate(([True], entries[1:] != entries[:-1], [True])))
    sizes = np.diff(edges)
    links = []
    for bucket in np.flatnonzero(sizes > _PAIRWISE):
        links += _spanning_links(prints[edges[bucket] : edges[bucket + 1]], most)
    small = np.repeat(sizes <= _PAIRWISE, sizes)
    entries, prints = entries[small], prints[small]
    for lag in range(1, min(_PAIRWISE, len(entries))):
        together = np.flatnonzero(entries[lag:] == entries[:-lag])
        if not len(together):
            break
        a, b = prints[together], prints[together + lag]
        near = _differing(a, b) <= most
        a, b, entry = a[near], b[near], entries[together][near] >> 32
        here = _home(a ^ b) == entry
        links.append((a[here], b[here]))
    if not links:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(side) for side in zip(*links))


def near_links(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints which chains of near pairs connect.

    Buckets hold distinct fingerprints, eight bytes each, whatever the number
    of documents behind them. Small buckets report each near pair once; large
    ones report a spanning set, so a group of n near copies gives about n
    links and not n squared. The index finds every pair up to five differing
    bits, as one of its three segments then has one at most; a larger ``most``
    is an error.
    """
    if most >= 2 * len(SEGMENTS):
        raise ValueError(f"the index finds pairs of up to {2 * len(SEGMENTS) - 1} differing bits, not {most}")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def linked(entries: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            a, b = _bucket_links(entries, prints, most)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            entries = np.concatenate((entries, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy().view(np.uint64)))
            if len(entries) >= 200_000:
                whole = int(np.searchsorted(entries, entries[-1]))  # the last bucket may go on in the next batch
                if whole:
                    yield linked(entries[:whole], prints[:whole])
                    entries, prints = entries[whole:], prints[whole:]
        if len(entries):
            yield linked(entries, prints)

    indexed = prints.select(F.explode(_entries()).alias("entry"), "fingerprint")
    return indexed.repartition("entry").sortWithinPartitions("entry").mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """Each document's fingerprint and group: ``doc_id``, ``key``, ``fingerprint``, ``component``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that chains of near pairs
    reach. Texts without words share fingerprint 0 and are linked like others.
    A null id counts as larger than all others. ``component`` names the group
    by one of its fingerprints. ``key`` tells apart rows that repeat an id with
    another text.
    """
    prints = written(docs.select("doc_id", row_key().alias("key"), simhash(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    member = components(near_links(first.select("fingerprint"), most)).withColumnRenamed("node", "fingerprint")
    joined = first.join(member, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = joined.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "key", "fingerprint", "component", "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each group the row with the smallest id stays, with all its columns.

    Where rows repeat that id, one of them stays.
    """
    groups = near_duplicate_groups(docs)
    chosen = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")).alias("kept"))
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), row_key().alias("key"))
    # Rows that repeat both id and text share a key; one of them stays.
    first = rows.join(chosen.select(F.col("kept.key").alias("key")), "key", "left_semi").groupBy("key").agg(F.first("row").alias("row"))
    return first.select(*[F.col(f"row.`{name}`").alias(name) for name in docs.columns])
