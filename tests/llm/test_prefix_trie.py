"""The trie of conversations against a plain-Python version. All turns are made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from changejoin.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations):
    """Nodes from a dictionary of id to list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, who in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(who) - 1) * len(node[-1][1].encode()) if node else 0
    sha = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(who), len(node), min(members[node[:-1]]) if node else -1, len(who), children[node], leaves[node],
                   saved[node], sha(ends[node])) for node, who in members.items())


def found(df):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                   r.saved_bytes, r.ends_sha256) for r in df.collect())


def talk(rng, longest):
    return [("user" if i % 2 else "assistant", "é" * int(rng.integers(0, 3))) for i in range(rng.integers(0, longest))]


@pytest.mark.parametrize("partitions", ["1", "8", "61"])
def test_nodes_equal_a_plain_version_however_paths_are_cut(spark, partitions):
    rng, talks = np.random.default_rng(int(partitions)), {}
    for c in rng.permutation(400).tolist():
        talks[c * 300 - 7000] = talk(rng, 7)
    for c in range(70_000, 70_150):  # many copies, over several stretches of ids
        talks[c * 1000] = [("system", "be brief"), ("user", "hi")]
    talks[5] = [("system", "be brief")] + [("user", str(i)) for i in range(300)]
    talks[6] = talks[5] + [("user", "more")]
    rows = [(c, i, r, t) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    table, ids = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in talks], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert found(prefix_trie.prefix_trie(spark, table, ids)) == expected(talks)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_odd_rows(spark):
    rows = [(1, None, None, "a"), (1, 0, "user", None), (1, 0, "user", None), (2, 3, "", "a"), (None, 1, "user", "b"), (3, 1, "a", "b"), (4, 1, "ab", "")]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS path", "2 AS n")
    talks = {1: [("", "a"), ("user", ""), ("user", "")], 2: [("", "a")], 3: [("a", "b")], 4: [("ab", "")]}
    assert found(prefix_trie.prefix_trie(spark, table)) == expected(talks)
    assert prefix_trie.prefix_trie(spark, table.limit(0)).count() == 0
    silent = spark.createDataFrame([(8,), (9,)], "conv_id long")
    assert found(prefix_trie.prefix_trie(spark, table.limit(0), silent)) == expected({8: [], 9: []})


def test_every_opening_parenthesis_finds_its_partner():
    rng = np.random.default_rng(4)
    steps, depth = [], 0
    while len(steps) < 30_000 or depth:
        up = depth == 0 or (len(steps) < 30_000 and rng.random() < 0.52)
        steps.append(1 if up else -1)
        depth += steps[-1]
    stack, partner = [], {}
    for i, s in enumerate(steps):
        stack.append(i) if s == 1 else partner.__setitem__(stack.pop(), i)
    opens = np.flatnonzero(np.array(steps) == 1)
    assert prefix_trie.Parentheses(np.array(steps)).find_close(opens).tolist() == [partner[i] for i in opens]
