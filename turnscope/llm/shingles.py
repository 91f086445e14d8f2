"""Group documents whose sets of word shingles are nearly equal.

Two sets of that kind share a token among the first few of each, whatever the
order that all tokens are put in. The index holds these prefixes under an
order that puts rare tokens first, so that sets meet at few tokens. Under an
order by chance, similar sets share a good part of their first tokens, not only
one. Sets that meet are compared by such samples first, and only those that
pass are compared whole.

Equal sets are one entry from the start. Where many sets meet, all are first
compared with one of them, so a large group of near copies costs about one
comparison for each member and token. What still belongs to different groups
there is compared inside tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from turnscope.llm.common import key_filter, read_table, row_key, small_batches, text_bytes
from turnscope.llm.components import components
from turnscope.llm.vocabulary import most_frequent, word_counts
from turnscope.llm.windows import mixed
from turnscope.plans.workspace import written

SHINGLE_WORDS = 3
#: Percent of the union of two sets that must be in both.
SIMILARITY = 90
#: Words whose counts order the tokens; all others count as equally rare. Only the speed depends on it.
FREQUENT_WORDS = 200_000
#: Sets at one token that are compared pair by pair at once.
_PAIRWISE = 16
#: Tokens of the sets that one task compares with each other, for each of two blocks.
_BLOCK_TOKENS = 500_000
_STEPS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def word_sizes(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the corpus's most frequent words, sorted, and the binary logarithm of each one's count."""
    top = most_frequent(written(word_counts(docs), "word-counts"), FREQUENT_WORDS).toArrow()
    hashes = np.array([xxh64_intdigest(word) for word in top.column("word").to_pylist()], np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.log2(top.column("n").to_numpy().astype(float) + 1).astype(np.uint64)[order]


def tokens_of(text: bytes, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of a text's distinct shingles, the place of each one's first word, and hashes of all words.

    A text of fewer words is one shingle; one without words has none.
    """
    words = np.array([xxh64_intdigest(word) for word in text.lower().split()], np.uint64)
    width = min(width, len(words))
    if not width:
        return words, np.zeros(0, np.int64), words
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        joined = mixed(joined * np.uint64(_STEPS[0]) + words[i : i + len(joined)])
    return *np.unique(joined, return_index=True), words


def _orders(tokens: np.ndarray, first: np.ndarray, words: np.ndarray, sizes: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Two numbers for each token: by its rarest word, and by chance."""
    known, logs = sizes
    found = np.zeros(len(words), np.uint64)
    if len(known):
        place = np.minimum(np.searchsorted(known, words), len(known) - 1)
        found = np.where(known[place] == words, logs[place], found)
    width = min(SHINGLE_WORDS, len(words))
    found = np.stack([found[first + i] for i in range(width)])
    return [(found.min(axis=0) << np.uint64(56)) | (tokens >> np.uint64(8)), mixed(tokens * np.uint64(_STEPS[1]))]


_PROFILE = "doc_id long, key long, n long, set binary, first array<long>, sample array<int>"


def _profiles(sizes, similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow``: the size and a digest of each document's set, and its prefixes."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, digests, prefixes = [], [], ([], [])
            for text in text_bytes(batch.column(2)):
                tokens, places, words = tokens_of(text)
                counts.append(len(tokens))
                digests.append(blake2b(tokens.tobytes(), digest_size=16).digest())
                # Two similar sets differ in so few tokens that one is left among this many of each.
                most = len(tokens) - -(-similarity * len(tokens) // 100) + 1 if len(tokens) else 0
                for prefix, numbers in zip(prefixes, _orders(tokens, places, words, sizes.value) if most else [tokens] * 2):
                    prefix.append(np.sort(np.partition(numbers, most - 1)[:most] if most else numbers).view(np.int64))
            ends = np.concatenate(([0], np.cumsum([len(prefix) for prefix in prefixes[0]]))).astype(np.int32)
            # A sample only rules pairs out, for which half of each number will do.
            first, sample = [np.concatenate(prefix) for prefix in prefixes]
            lists = [pa.ListArray.from_arrays(ends, values) for values in (first, sample.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), *lists], ["doc_id", "key", "n", "set", "first", "sample"])

    return profile


def _token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        tokens = [tokens_of(text)[0].view(np.int64) for text in text_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.list_(pa.int64()))], ["key", "tokens"])


def _enough(shared: Column, similarity: int) -> Column:
    """True if two sets of ``a_n`` and ``b_n`` tokens with ``shared`` common ones are similar."""
    return shared * (100 + similarity) >= (F.col("a_n") + F.col("b_n")) * similarity


def _side(sets: DataFrame, side: str, *columns: str) -> DataFrame:
    return sets.select(F.col("set").alias(side), *[F.col(name).alias(f"{side}_{name}") for name in columns])


def _token_sets_of(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The whole sets, ``tokens``, of the documents with a ``key`` in ``keys``."""
    wanted = key_filter(F.col("key"), keys)
    keyed = docs.select(row_key().alias("key"), "text")
    return keyed.filter(wanted(F.col("key"))).mapInArrow(_token_sets, "key long, tokens array<long>").dropDuplicates(["key"])


def pairs_by_samples(sets: DataFrame, pairs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Those of the candidates ``a``, ``b`` whose samples share as many tokens as those of similar sets.

    Of the first tokens that two sets have in common, each set has only those
    before them that the other lacks. So a sample misses no more common tokens
    than its set has tokens of its own.
    """
    both = pairs.join(_side(sets, "a", "n", "sample"), "a").join(_side(sets, "b", "n", "sample"), "b")
    common = F.ceil((F.col("a_n") + F.col("b_n")) * similarity / (100 + similarity) - 1e-6)
    least = common + F.least(F.size("a_sample") - F.col("a_n"), F.size("b_sample") - F.col("b_n"))
    # Counted by what is missing, as two tokens may have the same half.
    found = F.size("b_sample") - F.size(F.array_except("b_sample", "a_sample"))
    return both.filter(found >= least).select("a", "b", "a_n", "b_n")


def _shared(one: np.ndarray, sets: np.ndarray, starts: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many members of ``one`` each of the sets laid end to end holds; ``room`` is a table of zeros."""
    room[one] = 1
    counts = np.add.reduceat(room[sets], starts, dtype=np.int64)
    room[one] = 0
    return counts


class _Meeting:
    """Sets that meet in one task, with what is needed to compare one of them with many others."""

    def __init__(self, rows: pa.Table, similarity: int):
        rows = rows.combine_chunks()
        self.similarity, self.columns = similarity, {}
        for name in {"sample", "tokens"} & set(rows.column_names):
            parts = rows.column(name).chunk(0)
            self.columns[name] = np.unique(parts.flatten().to_numpy(), return_inverse=True)[1], np.concatenate(([0], np.cumsum(parts.value_lengths().to_numpy())))
        self.names, self.sizes = rows.column("set").to_pylist(), rows.column("n").to_numpy()
        self.room = np.zeros(max(len(values) for values, _ in self.columns.values()), np.int8)
        self.group = np.unique(rows.column("group").to_pylist(), return_inverse=True)[1]

    def outside_largest_group(self) -> np.ndarray:
        """Members of the largest group are met by all others and need not look for them."""
        return np.flatnonzero(self.group != np.bincount(self.group).argmax())

    def of_other_groups(self, one: int) -> np.ndarray:
        """Sets of other groups whose size allows them to be similar to ``one``."""
        sizes = self.sizes
        return np.flatnonzero((self.group != self.group[one]) & (100 * np.minimum(sizes, sizes[one]) >= self.similarity * np.maximum(sizes, sizes[one])))

    def sharing_enough(self, one: int, others: np.ndarray, name: str) -> np.ndarray:
        """Those of ``others`` that share enough with ``one``, by their samples or by all tokens."""
        if not len(others):
            return others
        values, ends = self.columns[name]
        lengths = ends[others + 1] - ends[others]
        starts = np.cumsum(lengths) - lengths
        picked = values[np.arange(lengths.sum()) + np.repeat(ends[others] - starts, lengths)]
        shared = _shared(values[ends[one] : ends[one + 1]], picked, starts, self.room)
        common = -(-self.similarity * (self.sizes[others] + self.sizes[one]) // (100 + self.similarity))
        return others[shared >= common + np.minimum(lengths - self.sizes[others], ends[one + 1] - ends[one] - self.sizes[one])]


def _with_partners(similarity: int) -> Callable[[pa.Table], pa.Table]:
    """A function for ``applyInArrow``: the sets that may, by their samples, be similar to one of another group."""

    def keep(rows: pa.Table) -> pa.Table:
        met = _Meeting(rows, similarity)
        kept = np.zeros(rows.num_rows, bool)
        for one in met.outside_largest_group():
            others = met.sharing_enough(one, met.of_other_groups(one), "sample")
            kept[others] = True
            kept[one] |= len(others) > 0
        return rows.select(["leader", "set", "n", "group"]).filter(pa.array(kept))

    return keep


def _linked_within(similarity: int) -> Callable[[pa.Table], pa.Table]:
    """A function for ``applyInArrow``: links among sets that may be similar, one for each group that joins another."""

    def link(rows: pa.Table) -> pa.Table:
        met, links = _Meeting(rows, similarity), []
        for one in met.outside_largest_group():
            for other in met.sharing_enough(one, met.sharing_enough(one, met.of_other_groups(one), "sample"), "tokens"):
                if met.group[other] != met.group[one]:
                    links.append((met.names[one], met.names[other]))
                    met.group[met.group == met.group[other]] = met.group[one]
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})

    return link


def _meeting(members: DataFrame, sets: DataFrame, across: bool, tokens: DataFrame | None = None) -> GroupedData:
    """The ``members`` of each leader, with their samples and ``tokens``, grouped by the tasks in which they meet.

    Leaders with many words behind them are cut into blocks. With ``across``
    every two blocks meet in a task of their own; without it each block meets
    the leader only, who has to be a member.
    """
    weights = members.groupBy("leader").agg(F.ceil(F.sum("n") / _BLOCK_TOKENS).cast("int").alias("blocks"))
    placed = members.join(weights, "leader").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = placed.select("leader", "set", "n", "group", "block", F.explode(everywhere if across else F.when(F.col("set") == F.col("leader"), everywhere).otherwise(F.array("block"))).alias("other"))
    place = (F.least("block", "other"), F.greatest("block", "other")) if across else (F.col("other"), F.col("other"))
    met = placed.join(sets.select("set", "key", "sample"), "set")
    # The whole sets come last, so that they are sent once to be matched and once to each task.
    met = met.join(tokens, "key") if tokens is not None else met
    return met.drop("key").groupBy("leader", place[0].alias("low"), place[1].alias("high"))


def links_below_leaders(docs: DataFrame, sets: DataFrame, members: DataFrame, across: bool, similarity: int = SIMILARITY) -> DataFrame:
    """Links between the groups of ``members``, which have ``leader``, ``set``, ``n`` and ``group``.

    The sets of one leader are compared inside tasks, so that only links leave
    them (see ``_meeting``).
    """
    tokens = _token_sets_of(docs, sets.join(members.select("set").distinct(), "set").select("key"))
    return _meeting(members, sets, across, tokens).applyInArrow(_linked_within(similarity), "a binary, b binary")


def _candidates(members: DataFrame, hubs: DataFrame, similarity: int) -> DataFrame:
    """Pairs of a hub and a later member at one token that are in different groups and could be similar by size and place."""
    hubs = hubs.select("token", *[F.col(name).alias(f"a_{name}") for name in ("set", "n", "at", "group")])
    met = hubs.join(members.select("token", *[F.col(name).alias(f"b_{name}") for name in ("set", "n", "at", "group")]), "token")
    later = F.struct("a_at", "a_n", "a_set") < F.struct("b_at", "b_n", "b_set")
    # Tokens before this one can only be common with tokens before it, and so for those after it.
    most = F.least("a_at", "b_at") + 1 + F.least(F.col("a_n") - F.col("a_at"), F.col("b_n") - F.col("b_at")) - 1
    met = met.filter(later & (F.col("a_group") != F.col("b_group")) & _enough(most, similarity))
    return met.select(F.col("a_set").alias("a"), F.col("b_set").alias("b")).distinct()


def similar_groups(docs: DataFrame, sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The group of each distinct set that is similar to another: ``set`` and ``group``, a set that chains of similar pairs reach.

    Sets at a token that few share are compared pair by pair. Where many meet,
    all are first compared with one of them, which groups most near copies.
    Only tokens whose members still belong to different groups are searched
    whole.
    """
    index = sets.select("set", "n", F.posexplode("first").alias("at", "token"))
    shared = index.groupBy("token").agg(F.count("*").alias("members")).filter("members > 1")
    shared = written(shared, "token-counts")
    met = key_filter(F.col("token"), shared)
    members = written(index.filter(met(F.col("token"))).join(shared, "token").withColumn("group", F.col("set")), "shared-tokens")
    place = F.row_number().over(Window.partitionBy("token").orderBy("at", "n", "set"))
    first = members.withColumn("place", place).filter(F.col("place") <= _PAIRWISE)
    hubs = first.filter((F.col("place") == 1) | (F.col("members") <= _PAIRWISE))
    pairs = written(pairs_by_samples(sets, _candidates(members, hubs, similarity), similarity), "met-pairs")
    # Each set goes to the tasks of those that it may be similar to, not both sets to a task for every pair.
    first_sides = pairs.select(F.col("a").alias("leader"), F.col("a").alias("set"), F.col("a_n").alias("n")).distinct()
    below = first_sides.union(pairs.select("a", "b", "b_n")).withColumn("group", F.col("set"))
    links = links_below_leaders(docs, sets, below, across=False, similarity=similarity)

    def grouped(links: DataFrame) -> DataFrame:
        return written(components(links).select(F.col("node").alias("set"), F.col("component").alias("group")), "similar-groups")

    groups = grouped(links)
    many = members.filter(F.col("members") > _PAIRWISE).drop("group").join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    divided = many.groupBy("token").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.min("set").alias("leader")).filter("least < most")
    # Tokens of one passage mostly have the same first member; together they send each set to a task once.
    left = many.join(divided.select("token", "leader"), "token").select("leader", "set", "n", "group").distinct()
    near = _meeting(left, sets, across=True).applyInArrow(_with_partners(similarity), "leader binary, set binary, n long, group binary")
    left = written(near.distinct(), "divided-tokens")
    return grouped(groups.select(F.col("set").alias("a"), F.col("group").alias("b")).union(links_below_leaders(docs, sets, left, across=True, similarity=similarity)))


def similar_documents(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Size of each document's shingle set and its group: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that chains of similar
    documents reach. Texts without words, null ones too, have no shingles and
    are linked with nothing. Repeated rows are similar to each other; a null
    id counts as larger than all others. A similarity of less than 50 percent
    is an error.
    """
    if not 50 <= similarity <= 100:
        raise ValueError(f"similarity must be from 50 to 100 percent, not {similarity}")
    sizes = docs.sparkSession.sparkContext.broadcast(word_sizes(docs))
    keyed = docs.select("doc_id", row_key().alias("key"), "text")
    profiles = written(keyed.mapInArrow(_profiles(sizes, similarity), _PROFILE), "shingle-profiles")
    sets = written(profiles.filter("n > 0").drop("doc_id").dropDuplicates(["set"]), "distinct-sets")
    first = profiles.filter("n > 0").groupBy("set").agg(F.min("doc_id").alias("first"))
    joined = first.join(similar_groups(docs, sets, similarity), "set", "left").withColumn("group", F.coalesce("group", "set"))
    smallest = joined.groupBy("group").agg(F.min("first").alias("component_id"))
    named = joined.join(smallest, "group").select("set", "component_id")
    linked = profiles.filter("n > 0").select("doc_id", "n", "set").join(named, "set").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return linked.union(profiles.filter("n = 0").select("doc_id", "n", "doc_id"))


def similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count of every document and the group of nearly equal ones that it belongs to."""
    return similar_documents(read_table(spark, folder, "documents"))
