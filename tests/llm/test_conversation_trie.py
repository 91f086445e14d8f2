"""The conversation trie against a dictionary of all openings; the chat turns are made up."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from turnscope.llm.tries import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def nodes_by_hand(conversations):
    """``conversations``: id to a list of (role, text) in order."""
    members, children = defaultdict(list), defaultdict(set)
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def subtree(node):
        yield node
        for child in children[node]:
            yield from subtree(child)

    rows = []
    for node, ids in members.items():
        below = list(subtree(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), len(children[node]), sum(not children[n] for n in below), saved, sha256(ends.encode()).hexdigest()))
    return Counter(rows)


def made_up(seed, count, longest):
    draw = random.Random(seed)
    lines = [("user", "Hello there"), ("user", "hello  there\t"), ("assistant", "Yes"), ("", ""), ("user", "one two three"), ("use", "rYes")]
    return {i * 3: [draw.choice(lines[: 2 + draw.randrange(5)]) for _ in range(draw.randint(0, longest))] for i in range(count)}


@pytest.mark.parametrize("levels", [None, 1, 2, 3])
def test_nodes_match_a_dictionary(spark, levels):
    conversations = made_up(1, 60, 9) | {1000: [("user", "loop")] * 25, 1001: [("user", "loop")] * 24}
    rows = [(i, at, role or None, text or None, "x", 1) for i, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rows = [(i, None if at == 0 else at, *rest) for i, at, *rest in rows]
    random.Random(2).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations] * 2, "conv_id long")
    nodes = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids, levels)
    assert Counter(map(tuple, nodes.collect())) == nodes_by_hand(conversations)


def test_without_conversations_there_are_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_turn_rows_are_turns_of_their_own(spark):
    rows = [(1, 1, "user", "a", "x", 1)] * 2 + [(2, 1, "user", "a", "x", 1)]
    nodes = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((n.depth, n.n_convs) for n in nodes) == [(0, 2), (1, 2), (2, 1)]
