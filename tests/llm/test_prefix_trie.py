"""The trie of conversations against one built from all prefixes. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"  # node: a clashing name


def plain(rows, turnless=()):
    convs = {c: [] for c in turnless}
    for conv, _, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        convs.setdefault(conv, []).append((role or "", text or ""))
    members, kids, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        if path:
            kids[path[:-1]] += 1
    for path, convs_here in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not kids[path]
            saved[path[:depth]] += (len(convs_here) - 1) * len(path[-1][1].encode()) if path else 0
    ends = {path: ",".join(str(c) for c in sorted(m) if len(convs[c]) == len(path)) for path, m in members.items()}
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), kids[p], leaves[p], saved[p],
                   hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items())


def built(turns, **options):
    nodes, ends = prefix_trie.conversation_trie(turns, **options)
    joined = nodes.join(prefix_trie.digest_ends(ends), "node", "left").na.fill(-1).na.fill(hashlib.sha256().hexdigest())
    return sorted(map(tuple, joined.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256").collect()))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    rows = []
    for conv in range(120):
        for turn in range(rng.choice([1, 2, 3, 6])):
            rows.append((conv * 7 - 50, turn if turn else None, rng.choice(["user", "assistant", None]) if turn == 2 else "user", rng.choice(["hi", "é🙂", "", None]), "x"))
    for conv in range(1000, 1060):  # one conversation many times
        rows += [(conv, turn, "user", f"same {turn}", "x") for turn in range(4)]
    for conv in range(2000, 2020):  # each leaves the path of the others one turn later
        rows += [(conv, turn, "user", "on" if turn < conv - 2000 else "off", "x") for turn in range(conv - 1999)]
    rows += [(3000, 1, "user", "twice", "x")] * 2 + [(3001, 1, "us", "ertwice", "x"), (None, 1, "user", "nobody", "x"), (3002, 1, "user", "long " * 50000, "x")]
    return rows + [(3003, turn, "user", str(turn % 3), "x") for turn in range(700)]


@pytest.mark.parametrize("shard", [{}, {"shard_convs": 7}, {"shard_turns": 20}])
def test_trie_equals_all_prefixes(spark, rows, shard):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    turnless = spark.createDataFrame([(5000,), (5001,), (1000,)], "conv_id long")
    assert built(turns, turnless=turnless, **shard) == plain(rows, (5000, 5001, 1000))


def test_no_conversations(spark):
    assert built(spark.createDataFrame([], SCHEMA)) == []
