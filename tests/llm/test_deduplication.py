"""Deduplication jobs against direct searches over small tables."""

import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import SCHEMA, documents, odd_texts
from turnscope.llm.bytespans import remove_repeated_bytes
from turnscope.llm.components import components
from turnscope.llm.lines import dedup_lines
from turnscope.llm.simhash import near_duplicate_groups, one_of_each_group
from turnscope.llm.wordspans import remove_repeated_words


def covered(starts, width, length):
    return {place for start in starts for place in range(start, min(start + width, length))}


def test_repeated_bytes_match_a_count_of_all_strings(spark):
    texts = odd_texts()
    data = [(i, (text or "").encode()) for i, text in texts]
    strings = Counter(text[p : p + 200] for _, text in data for p in range(len(text) - 199))
    expected = []
    for i, text in data:
        gone = covered([p for p in range(len(text) - 199) if strings[text[p : p + 200]] > 1], 200, len(text))
        spans = sum(p - 1 not in gone for p in gone)
        expected.append((i, len(text), len(gone), spans, bytes(b for p, b in enumerate(text) if p not in gone)))
    rows = remove_repeated_bytes(documents(spark, texts)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows) == Counter(expected)
    assert sum(row[2] for row in expected) > 3000


def without_earlier_words(texts):
    """Id, words, removed words and the text left, by a search for each window in all smaller ids."""
    split = [(i, (text or "").encode().split()) for i, text in texts]
    order = {i: float("inf") if i is None else i for i, _ in split}
    first = {}
    for i, words in split:
        for p in range(len(words) - 49):
            window = tuple(words[p : p + 50])
            first[window] = min(first.get(window, float("inf")), order[i])
    result = []
    for i, words in split:
        gone = covered([p for p in range(len(words) - 49) if first[tuple(words[p : p + 50])] < order[i]], 50, len(words))
        result.append((i, len(words), len(gone), b" ".join(w for p, w in enumerate(words) if p not in gone).decode()))
    return result


def test_repeated_words_match_a_search_in_earlier_documents(spark):
    texts = odd_texts()
    expected = without_earlier_words(texts)
    rows = remove_repeated_words(documents(spark, texts)).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in rows) == Counter(expected)
    assert sum(row[2] for row in expected) > 500


def test_a_document_that_repeats_itself_loses_every_copy_of_an_earlier_passage(spark):
    words = [f"w{n * n % 9973}" for n in range(400)]
    base, passage = words[:200], words[40:120]
    texts = [(3, " ".join(words[200:220] + passage)), (5, " ".join(base + words[220:250] + base)), (5, " ".join(words[250:260] + base)), (9, " ".join(base))]
    expected = without_earlier_words(texts)
    assert [row[2] for row in expected] == [0, 160, 80, 200]
    rows = remove_repeated_words(documents(spark, texts)).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in rows) == Counter(expected)


def simhash_by_bits(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark):
    texts = odd_texts()
    prints = [simhash_by_bits(text) for _, text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min((i for (i, _), other in zip(texts, group) if other == g and i is not None), default=None) for g in group}
    expected = Counter((i, value, smallest[g]) for (i, _), value, g in zip(texts, prints, group))
    docs = documents(spark, texts)
    got = Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == expected
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_a_large_group_of_near_copies_stays_together(spark):
    # Fingerprints in one chain, each one bit from the next, and strangers far away.
    from turnscope.llm.simhash import near_links

    prints, value = [0], 0
    for step in range(300):
        value ^= 1 << (step * 7 % 64)
        prints.append(value)
    near = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in set(prints)], "fingerprint long")
    found = components(near_links(near))
    assert found.count() == len(set(prints)) and found.select("component").distinct().count() == 1


def test_distances_beyond_the_index_are_refused():
    from turnscope.llm.simhash import near_links

    with pytest.raises(ValueError, match="up to 5"):
        near_links(None, 6)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1100)] + [(5, 5), (7, 1000)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1100)]}


def windows_of(lines):
    return [tuple(lines[p : p + 3]) for p in range(len(lines) - 2)]


def lines_by_hand(texts):
    """Windows in the order of id and line; a later occurrence loses its lines, but for those of any first occurrence."""
    counts = Counter(w for _, text in {t for t in texts if t[1] is not None} for w in windows_of(text.split("\n")))
    seen, result = set(), {}
    for i, text in sorted({t for t in texts if t[1] is not None}, key=lambda t: (t[0] is None, t[0] or 0)):
        lines = text.split("\n")
        gone, kept = set(), set()
        for p, window in enumerate(windows_of(lines)):
            if window in seen:
                gone |= {p, p + 1, p + 2}
            elif counts[window] > 1:
                kept |= {p, p + 1, p + 2}
            seen.add(window)
        result[i, text] = "\n".join(line for p, line in enumerate(lines) if p not in gone - kept)
    return result


def test_repeated_line_windows(spark):
    notice = "All rights reserved\nCopy freely\nNo warranty\nThe end"
    texts = [(1, "a\n" + notice + "\nb"), (2, notice), (3, "x\ny\n" + notice + "\nz"), (4, "a\na\na\na\na"), (5, "Copy freely\nNo warranty")]
    texts += [(6, None), (7, ""), (2, notice), (None, notice + "\nlast")]
    docs = documents(spark, texts)
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "line_dedup"]
    expected = lines_by_hand(texts)
    rows = {(r.doc_id, r.text, r.n_chars) for r in result.collect()}
    assert rows == {(i, expected.get((i, text), text), len(expected.get((i, text), text) or "")) for i, text in texts}
    assert (4, "a\na\na", 5) in rows and (2, "", 0) in rows and result.count() == len(texts)


def test_the_first_copy_stays_whole_where_a_passage_overlaps_itself(spark):
    texts = [(1, "x\ny\nx\ny\nx\nz"), (2, "p\np\np\np"), (3, "q\nr\ns\nq\nr\ns\nq\nr\ns")]
    kept = {r.doc_id: r.text.replace("\n", "") for r in dedup_lines(documents(spark, texts)).collect()}
    assert kept == {1: "xyxz", 2: "ppp", 3: "qrsqr"}
    draw = random.Random(11)
    texts = [(i, "\n".join(draw.choices("abc", k=draw.randint(0, 14)))) for i in range(300)]
    assert {(r.doc_id, r.text) for r in dedup_lines(documents(spark, texts)).collect()} == {(i, text) for (i, _), text in lines_by_hand(texts).items()}


@pytest.mark.parametrize("job", [remove_repeated_bytes, remove_repeated_words, dedup_lines, near_duplicate_groups, one_of_each_group])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
