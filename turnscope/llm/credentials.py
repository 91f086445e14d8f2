"""Find secrets in texts: fixed patterns, and values near credential words that are hard to guess.

Fixed patterns catch assignments (``password = ...``), access keys and long
hexadecimal strings. Other values that follow a credential word (``passphrase
is ...``, ``pwd: ...``) are judged by how many guesses an informed attacker
needs: the cheapest way to build the value from words, dates, repeats,
keyboard walks and brute-force characters. Hard values are secrets;
``the password is incorrect`` is not. A value that a fixed pattern covers only
in part, because it holds other characters, is judged whole as well.
"""

from __future__ import annotations

import re
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.llm.common import read_table
from turnscope.llm.vocabulary import most_frequent, word_counts
from turnscope.plans.workspace import written

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
#: A word begins and ends beside a character that is no letter or digit, or where lower case turns to upper case.
_WORD_START = r"(?:(?<![a-z0-9])|(?-i:(?<=[a-z0-9])(?=[A-Z])))"
_WORD_END = r"(?:(?![a-z0-9])|(?-i:(?<=[a-z])(?=[A-Z])))"
_WORDS = rf"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[ _-]?key|(?:access|private|client)[ _-]?(?:key|secret)|credentials?|login){_WORD_END}"
#: A credential word, alone or in a longer name such as ``DB_PASSWORD`` or ``secretKey``, and the value after it on the line.
#: The rest of a name holds no further credential word, so a long name is read once.
CREDENTIAL = re.compile(
    rf"""{_WORD_START}{_WORDS}(?:[_.-]*+(?!{_WORDS})(?-i:[A-Z]++[a-z0-9]*+|[a-z0-9]++))*+["']?[ \t]*+(?:(?:is|are|was)[ \t]|:=|=>|[:=])[ \t]*+["'`]?([^\s"'`<>]{{6,}})""",
    re.IGNORECASE | re.ASCII,
)
#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "guess")
#: A value that takes this many guesses (as a power of ten) or more is a secret.
HARD_TO_GUESS = 10.0
#: Words of the corpus that an attacker tries, most frequent first.
DICTIONARY_WORDS = 20_000

_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_WALKS = "|".join(_ROWS + tuple(row[::-1] for row in _ROWS))
_DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
_UNLEET = str.maketrans("013457@$!", "oleastasi")
_LONGEST_WORD = 24


def _character_cost(character: str) -> float:
    return 1.0 if character.isdigit() else log10(26) if character.isascii() and character.isalpha() else log10(33) if character.isascii() else 3.0


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Power of ten of the guesses needed for ``value``: the minimum over all ways to cut it into parts.

    ``best[i]`` is the least cost of the first ``i`` characters. Each part
    adds the logarithm of its own guesses and a little for the choice of a cut.
    Parts have a bounded length or are runs of a repeated unit, so the time
    grows with the length of the value.
    """
    size, lowered = len(value), value.lower()
    plain = lowered.translate(_UNLEET)
    best = [0.0] + [float("inf")] * size
    dates = {}
    runs: dict[tuple[int, int], float] = {}
    for start in range(size):
        if match := _DATE.match(value, start):
            dates[start] = (match.end(), log10(365 * 120) if match.end() - start > 4 else 2.1)
    for start in range(size):
        base = best[start] + (0.3 if start else 0.0)

        def reach(end: int, cost: float) -> None:
            best[end] = min(best[end], base + cost)

        best[start + 1] = min(best[start + 1], best[start] + _character_cost(value[start]))
        if start in dates:
            reach(*dates[start])
        for end in range(start + 3, min(size, start + _LONGEST_WORD) + 1):
            rank = ranks.get(lowered[start:end])
            if rank is None and (rank := ranks.get(plain[start:end])) is not None:
                rank *= 4
            if rank is not None:
                reach(end, log10(rank + 1) + (0.3 if value[start:end] != lowered[start:end] else 0.0))
        end = start + 3
        while end <= size and lowered[start:end] in _WALKS:
            reach(end, log10(len(_WALKS) * (end - start)))
            end += 1
        for unit in (1, 2, 3, 4):
            end = start + unit
            while value[end : end + unit] == value[start : start + unit] and end + unit <= size:
                end += unit
                cost = sum(map(_character_cost, value[start : start + unit])) + log10((end - start) / unit)
                if runs.get((unit, end), float("inf")) <= base + cost:
                    break  # An earlier start of this run is cheaper here, and so at every later end.
                runs[unit, end] = base + cost
                reach(end, cost)
    return best[size]


def find_secrets(text: str, ranks: dict[str, int]) -> list[tuple[str, int, int, float | None]]:
    """All spans of ``text``: kind, start, end (in code points) and guess cost, ordered by start and kind."""
    spans: list[tuple[str, int, int, float | None]] = []
    if ":" in text or "=" in text:
        spans += [("assign", m.start(), m.end(), guess_cost(m[2], ranks)) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    spans += [("access", m.start(), m.end(), None) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", m.start(), m.end(), None) for m in HEX_STRING.finditer(text)]
    known = sorted((start, end) for _, start, end, _ in spans)
    passed = covered = 0
    for m in CREDENTIAL.finditer(text):
        start, end = m.span(1)
        end = start + len(m[1].rstrip(".,;:!?)"))
        while passed < len(known) and known[passed][0] <= start:
            covered, passed = max(covered, known[passed][1]), passed + 1
        if end - start >= 6 and end > covered:
            cost = guess_cost(text[start:end], ranks)
            if cost >= HARD_TO_GUESS:
                spans.append(("guess", start, end, cost))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


_SPANS = "array<struct<kind:string,start:bigint,end:bigint,guesses:double>>"


def dictionary(docs: DataFrame) -> dict[str, int]:
    """Ranks of the corpus's most frequent words of three letters or more, ``DICTIONARY_WORDS`` at the utmost."""
    words = word_counts(docs).withColumn("word", F.col("word").cast("string")).filter(F.col("word").rlike("^[a-z]{3,24}$"))
    top = sorted(most_frequent(written(words, "dictionary-words"), DICTIONARY_WORDS).collect(), key=lambda row: (-row["n"], row["word"]))
    return {row["word"]: rank for rank, row in enumerate(top, 1)}


def secret_spans(docs: DataFrame, ranks: dict[str, int], text: str = "text") -> Column:
    """A column with the secret spans of each text: kind, start, end and the power of ten of the guesses.

    Null and empty texts have no spans. Texts are searched whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf(_SPANS)
    def find(texts: pa.Array) -> pa.Array:
        keys = ("kind", "start", "end", "guesses")
        found = [[dict(zip(keys, span)) for span in find_secrets(value or "", shared.value)] for value in texts.to_pylist()]
        kinds = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guesses", pa.float64())])
        return pa.array(found, pa.list_(kinds))

    return find.asNondeterministic()(F.col(text))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern spans and the list of all spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secret_spans(docs, dictionary(docs)).alias("found"))

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(_listed(F.filter("found", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
        of_kind("guess").alias("n_guess"),
    )
