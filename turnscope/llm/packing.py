"""Pack tokenised documents into training sequences next to lexically related ones.

Documents are sorted by min-hashes of all their tokens, in which rare tokens
weigh more, and cut into shards of a bounded number of pieces. The more two
texts have in common, wherever it stands, the likelier they share a shard. Each shard gets an inverted index scored by BM25, with the
document frequencies of the whole corpus. A sequence starts from the largest
unused piece, asks the index for its nearest unused neighbours and takes them
in that order until its window is full; the last one is cut to fit.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

from turnscope.llm.common import LOWER, UPPER, read_table, row_key
from turnscope.plans.workspace import written

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Token ids stay below this, so document frequencies take a table of fixed size.
VOCABULARY = 1 << 16
#: Pieces in one inverted index.
SHARD_PIECES = 512
#: Min-hashes in a document's signature, 16 bits each.
_MIN_HASHES = 3
#: Words whose tokens a Python worker remembers.
_REMEMBERED = 400_000
#: Texts that are encoded together.
_TEXTS = 1000
#: Letters and marks that most words consist of.
_LETTERS, _MARKS = UPPER + LOWER + "".join(map(chr, (*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)))), ".,;:!?#$%&*"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_MARKS}]*$"
_K1, _B = 1.2, 0.75


def _listed(values: pa.Array) -> list:
    """The same as ``to_pylist`` for texts or bytes, several times faster."""
    return values.to_numpy(zero_copy_only=False).tolist()


class WordTokens:
    """Token ids of texts, one distinct word at a time.

    The tokenizer drops white space and never joins what it parts, so the
    words of a text can be encoded on their own and remembered. Most words are
    plain letters, with marks at the end or without. A tokenizer that only
    lower-cases such words and parts the marks from them spends most of its
    time on looking for other cases, so its model gets these parts directly,
    many at a time; tokens that end a part tell where the next one begins.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._parts = Tokenizer(self._tokenizer.model)
        self._parts.pre_tokenizer = Sequence([CharDelimiterSplit(" "), ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._last = np.zeros(VOCABULARY, bool)
        self._last[[i for token, i in self._tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self._plain = self._takes_plain_words_as_they_are()
        self._known: dict[bytes, bytes] = {}

    def _takes_plain_words_as_they_are(self) -> bool:
        normalizer, split = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        if normalizer is None or split is None or len(self._encoded_parts(_LETTERS + _MARKS)) != len(_LETTERS + _MARKS):
            return False
        parted = [[part for part, _ in by.pre_tokenize_str(text)] for by, text in ((split, _LETTERS.lower() + _MARKS), (self._parts.pre_tokenizer, f"{_LETTERS.lower()} {_MARKS}"))]
        return normalizer.normalize_str(_LETTERS + _MARKS) == _LETTERS.lower() + _MARKS and parted[0] == parted[1]

    def _encoded_parts(self, parts: str | list[str]) -> list[bytes]:
        """Ids of parts that are lower-case letters or marks alone."""
        texts = [" ".join(parts[i : i + 1000]) for i in range(0, len(parts), 1000)]
        ids = np.array([i for encoded in self._parts.encode_batch_fast(texts, add_special_tokens=False) for i in encoded.ids], "<u2")
        data, ends = ids.tobytes(), (np.flatnonzero(self._last[ids]) * 2 + 2).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, words: pa.Array) -> None:
        """Remember the ids of new words."""
        plain = pc.and_(pc.match_substring_regex(words, _PLAIN_WORD), self._plain)
        others, words = _listed(words.filter(pc.invert(plain))), words.filter(plain)
        both = pa.concat_arrays([pc.utf8_lower(pc.utf8_rtrim(words, _MARKS)), pc.utf8_ltrim(words, _LETTERS)]).dictionary_encode()
        parts = _listed(both.dictionary.cast(pa.binary()))
        new = [part for part in parts if part and part not in self._known]
        self._known.update(zip(new, self._encoded_parts([part.decode() for part in new])))
        ids = pa.array([self._known[part] if part else part for part in parts], pa.binary()).take(both.indices)
        ids = pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")
        self._known.update(zip(_listed(words.cast(pa.binary())), _listed(ids)))
        encoded = self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self._known.update((word.encode(), struct.pack(f"<{len(ids)}H", *ids)) for word, ids in zip(others, (e.ids for e in encoded)))

    def ids(self, texts: pa.Array | list[bytes]) -> pa.Array | list[bytes]:
        """Ids of each text as little-endian unsigned 16-bit numbers; a list of UTF-8 texts gives a list."""
        if isinstance(texts, list):
            return self.ids(pa.array(texts, pa.binary()).cast(pa.string())).to_pylist()
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = _listed(words.dictionary.cast(pa.binary()))
        self._learn(words.dictionary.filter(pa.array([word not in self._known for word in distinct], pa.bool_())))
        found = pa.array(map(self._known.__getitem__, distinct), pa.binary()).take(words.indices)
        # The words that came first stay, as frequent words are among them.
        while len(self._known) > _REMEMBERED:
            self._known.popitem()
        # The ids of all words lie end to end, so a text's are those from its first word to the next text's.
        starts = np.frombuffer(found.buffers()[1], np.int32)[: len(found) + 1] if len(found) else np.zeros(1, np.int32)
        bounds = starts[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds), found.buffers()[2]])


@lru_cache(maxsize=1)
def _tokens(path: str) -> WordTokens:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokens(path)


def token_ids(text: Column, tokenizer: str) -> Column:
    """A column with each whole text's token ids, two bytes each, and the end-of-text id. Null counts as empty."""
    end = np.array([END_OF_TEXT], "<u2").tobytes()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts.cast(pa.string()), "")
        ids = [_tokens(tokenizer).ids(texts.slice(i, _TEXTS)) for i in range(0, len(texts), _TEXTS)]
        return pc.binary_join_element_wise(pa.concat_arrays(ids), end, b"") if ids else pa.array([], pa.binary())

    return encode.asNondeterministic()(text)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, documents = np.zeros(VOCABULARY, np.int64), 0
    for batch in batches:
        for ids in batch.column(0).to_pylist():
            counts[np.unique(np.frombuffer(ids, "<u2"))] += 1
        documents += batch.num_rows
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(counts[seen], documents))], ["token", "n"])


def inverse_frequencies(tokens: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """BM25 weight of each token id over all documents, and whether several documents hold it.

    At most ``VOCABULARY`` counts reach the driver.
    """
    rows = tokens.select("ids").mapInArrow(_document_frequencies, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    counts = {row["token"]: row["n"] for row in rows}
    total, spread = counts.pop(-1, 0), np.zeros(VOCABULARY)
    spread[list(counts)] = list(counts.values())
    return np.log1p((total - spread + 0.5) / (spread + 0.5)).astype(np.float32), spread > 1


class _Shard:
    """An inverted index over pieces: for each token its pieces and their BM25 weights."""

    def __init__(self, pieces: list[np.ndarray], weights: np.ndarray):
        sizes = [len(piece) for piece in pieces]
        lengths = np.array(sizes, np.float32)
        norm = _K1 * (1 - _B + _B * lengths / lengths.mean())
        # A piece's number and a token id in one number each, so that one sort groups the tokens of all pieces.
        tokens = np.repeat(np.arange(len(pieces), dtype=np.uint32) * VOCABULARY, sizes) + np.concatenate(pieces)
        tokens.sort()
        starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
        piece, token = np.divmod(tokens[starts].astype(np.int64), VOCABULARY)
        count = np.diff(np.append(starts, len(tokens))).astype(np.float32)
        self.terms = np.split(token, np.searchsorted(piece, np.arange(1, len(pieces))))
        order = np.argsort(token.astype(np.uint16), kind="stable")
        self.piece = piece[order]
        self.weight = (weights[token] * count * (_K1 + 1) / (count + norm[piece]))[order]
        self.first = np.searchsorted(token[order], np.arange(VOCABULARY + 1))

    def scores(self, query: int, count: int) -> np.ndarray:
        """BM25 score of each piece for all distinct tokens of piece ``query``."""
        terms = self.terms[query]
        first, sizes = self.first[terms], self.first[terms + 1] - self.first[terms]
        postings = np.repeat(first - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
        return np.bincount(self.piece[postings], self.weight[postings], minlength=count)


def pack_shard(pieces: list[np.ndarray], weights: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (piece, start in the piece, length).

    All sequences are full except for the last, which is cut into powers of
    two, so nothing needs padding.
    """
    shard = _Shard(pieces, weights)
    left = np.array([len(piece) for piece in pieces])
    used, sequences = np.zeros(len(pieces), np.int64), []
    by_size, cut = iter(np.argsort(-left, kind="stable").tolist()), None
    while left.any():
        # A piece that was cut to fit goes on at once; it is the only one used in part.
        seed = cut if cut is not None and left[cut] else next(i for i in by_size if left[i])
        near = shard.scores(seed, len(pieces))
        near[seed] = np.inf
        near[left == 0] = -1
        sequence, room = [], size
        for piece in np.argsort(-near, kind="stable")[: int((left > 0).sum())].tolist():
            taken = min(room, int(left[piece]))
            sequence.append((piece, int(used[piece]), taken))
            used[piece] += taken
            left[piece] -= taken
            room -= taken
            if not room:
                break
        sequences.append(sequence)
        cut = sequence[-1][0]
    return sequences[:-1] + _powers_of_two(sequences[-1]) if sequences else []


def _powers_of_two(sequence: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut one sequence into sequences whose lengths are powers of two, longest first."""
    parts, rest = [], sequence
    while rest:
        total = sum(length for _, _, length in rest)
        room, part, later = 1 << (total.bit_length() - 1), [], []
        for piece, start, length in rest:
            taken = min(room, length)
            if taken:
                part.append((piece, start, taken))
            if length > taken:
                later.append((piece, start + taken, length - taken))
            room -= taken
        parts.append(part)
        rest = later
    return parts


_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, id_bytes: int = 2) -> DataFrame:
    """Pieces of all documents with their places in sequences of ``size`` tokens.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (little-endian, ``id_bytes`` each), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Whole stretches of ``size`` tokens of a long
    document are sequences of their own; the rest of it joins its neighbours.
    A null or empty text is its end-of-text id alone. Repeated rows are packed
    each on its own.
    """
    tokens = written(docs.select("doc_id", row_key().alias("key"), token_ids(F.col("text"), tokenizer).alias("ids")), "token-ids")
    frequencies, common = inverse_frequencies(tokens)
    weights = docs.sparkSession.sparkContext.broadcast(frequencies)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        waiting: list[tuple[int, np.ndarray, int]] = []

        def full() -> pa.RecordBatch:
            nonlocal rows
            columns, rows = list(zip(*rows)), []
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [field.split()[0] for field in _PIECES.split(", ")])

        def place() -> None:
            nonlocal sequence, waiting
            for parts in pack_shard([ids[start:] for _, ids, start in waiting], weights.value, size):
                offset = 0
                for piece, used, length in parts:
                    doc, ids, start = waiting[piece]
                    begin = start + used
                    rows.append((doc, begin, length, ids[begin : begin + length].astype(f"<u{id_bytes}").tobytes(), len(ids), sequence, offset))
                    offset += length
                sequence += 1
            waiting = []

        for batch in batches:
            for doc, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.frombuffer(data, "<u2")
                whole = len(ids) // size * size
                for start in range(0, whole, size):
                    rows.append((doc, start, size, ids[start : start + size].astype(f"<u{id_bytes}").tobytes(), len(ids), sequence, 0))
                    sequence += 1
                if whole < len(ids):
                    waiting.append((doc, ids, whole))
                if len(waiting) == SHARD_PIECES:
                    place()
                if len(rows) > 2000:
                    yield full()
        if waiting:
            place()
        if rows:
            yield full()

    spread = tokens.select("doc_id", "ids", _signature(F.col("ids"), token_orders(frequencies, common)).alias("near"), "key")
    return spread.repartitionByRange("near", "key").sortWithinPartitions("near", "key", "doc_id").select("doc_id", "ids").mapInArrow(packed, _PIECES)


def token_orders(weights: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Random orders of all token ids (one row each), as places; a token comes early with a chance that grows with its weight.

    Tokens that no two documents share come last.
    """
    draws = np.random.default_rng(7).exponential(size=(_MIN_HASHES, VOCABULARY)) / np.maximum(weights, 1e-6)
    return np.argsort(np.argsort(np.where(common, draws, np.inf), axis=1, kind="stable"), axis=1).astype(np.uint16)


def _signature(ids: Column, orders: np.ndarray) -> Column:
    """A number that texts tend to share the more of their tokens agree: each order's first token in the text."""

    @F.arrow_udf("long")
    def signature(values: pa.Array) -> pa.Array:
        found = np.zeros(len(values), np.int64)
        for i, value in enumerate(values.to_pylist()):
            tokens = np.frombuffer(value, "<u2")
            for order in orders:
                found[i] = found[i] << 16 | int(order[tokens].min())
        return pa.array(found)

    return signature(ids)


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Places of all pieces of all documents, with a checksum of each piece's ids.

    ``tokenizer`` is the path of the tokenizer file; without it, the file
    ``TOKENIZER_FILE`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    # Four bytes for each id, so that Spark itself computes the checksums and no second Python worker runs beside the packing.
    pieces = pack(read_table(spark, folder, "documents"), path, id_bytes=4)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
