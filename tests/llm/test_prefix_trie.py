"""The prefix trie against plain recounting; all turns are made up for the tests."""

import hashlib
import random
import zlib

import pytest

from tooltally.llm import prefix_trie
from tooltally.llm.prefix_trie import build_trie, hashed_turns, ordered_turns, share_openings

SCHEMA = "conv_id long, turn long, role string, text string, node string, n_convs int"


def expected_trie(rows):
    """Every node from the definition: lists of conversations per prefix, sums over all nodes below."""
    talks = {}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(ts)] for c, ts in talks.items()}
    members = {}
    for conv, own in talks.items():
        h = zlib.crc32(str(conv).encode()) % 6
        whole = tuple(talks.get(conv - conv % 100, [])[:h] + own[h:])
        for d in range(len(whole) + 1):
            members.setdefault(whole[:d], []).append((conv, d == len(whole)))
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(str(c) for c in sorted(c for c, end in convs if end))
        found.append((min(convs)[0], len(node), min(members[node[:-1]])[0] if node else None, len(convs),
                      sum(m[:-1] == node for m in members if m), len(leaves),
                      sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found)


def _trie(spark, rows):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, build_trie(share_openings(hashed_turns(ordered_turns(frame)))).collect()))


@pytest.fixture(scope="module")
def talks():
    pick = random.Random(4)
    rows = []
    for conv in [*range(0, 60), *range(95, 130), *range(205, 215)]:  # conversation 200 is missing
        for turn in range(pick.randint(1, 7)):
            rows.append((conv, turn, pick.choice(["user", "assistant"]), pick.choice(["yes", "no", "é", ""])))
    rows += [(300 + k, t, "user", "hello") for k in range(30) for t in range(3)]  # equal ones
    rows += [(7, 1, "user", "again"), (7, None, None, None), (8, 2, "", "a"), (8, 2, "a", ""), rows[0], rows[0]]
    return rows


def test_every_node_has_its_figures(spark, talks):
    assert _trie(spark, talks) == expected_trie(talks)


def test_children_of_large_families_and_long_lists_of_ends(spark, talks, monkeypatch):
    monkeypatch.setattr(prefix_trie, "HOT_CHILDREN", 3)
    monkeypatch.setattr(prefix_trie, "ID_RUN", 4)
    assert _trie(spark, talks) == expected_trie(talks)


def test_no_turns_no_nodes(spark):
    assert _trie(spark, []) == []


def test_rows_without_a_conversation_are_left_out(spark):
    assert _trie(spark, [(None, 1, "user", "a"), (1, 1, "user", "a" * 100_000)]) == expected_trie([(1, 1, "user", "a" * 100_000)])
