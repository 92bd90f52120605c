"""The conversation trie against a plain dictionary of all openings."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from lexiscope.llm import conversation_trie as trie

COLUMNS = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_trie(rows):
    """Every opening of the rebuilt conversations with all its numbers, counted one by one."""
    own = {}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            own.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [(role, text) for *_, role, text in sorted(turns)] for c, turns in own.items()}
    members, ends = {}, {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt = own.get(c - c % 5, [])[:h] + turns[h:]
        for depth in range(len(rebuilt) + 1):
            members.setdefault(tuple(rebuilt[:depth]), []).append(c)
        ends.setdefault(tuple(rebuilt), []).append(c)
    found = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        listed = ",".join(map(str, sorted(ends.get(node, []))))
        found.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), leaves, saved,
                   hashlib.sha256(listed.encode()).hexdigest()))
    return found


def found_trie(spark, rows):
    ordered = trie.conversation_turns(spark.createDataFrame(rows, COLUMNS))
    found = trie.prefix_trie(trie.with_shared_histories(ordered)).collect()
    assert len(set(found)) == len(found)
    return {tuple(r[c] for c in trie.NODE_COLUMNS) for r in found}


@pytest.mark.parametrize(("turns_per_tree", "range_turns"), [(trie.TURNS_PER_TREE, trie.RANGE_TURNS), (1, 1), (40, 2)])
def test_openings_of_random_conversations(spark, monkeypatch, turns_per_tree, range_turns):
    monkeypatch.setattr(trie, "TURNS_PER_TREE", turns_per_tree)
    monkeypatch.setattr(trie, "RANGE_TURNS", range_turns)
    chance, rows = random.Random(8), []
    # Made-up chats of a few different turns, many of them equal, with missing values and repeated turn numbers.
    for conv_id in chance.sample(range(130), 90):
        rows += [(conv_id, chance.choice([None, turn, turn, turn, 3]), chance.choice(["user", "user", None, ""]), chance.choice(["a", "a", "é", None, "b"]), "x")
                 for turn in range(chance.choice([1, 3, 6, 12]))]
    assert found_trie(spark, rows + [(None, 0, "user", "lost", "x")]) == plain_trie(rows)


def test_one_conversation_many_times_and_a_very_long_one(spark):
    rows = [(5 * c, turn, "user", text, "x") for c in range(300) for turn, text in enumerate(["hello", "long " * 2000])]
    rows += [(5 * 300, turn, "user", "hello", "x") for turn in range(300)]
    found = found_trie(spark, rows)
    assert len(found) == 302 and (0, 0, None, 301, 1, 2, 300 * 5 + 299 * 10_000, trie.NO_MEMBERS) in found


def test_no_conversations(spark):
    assert found_trie(spark, []) == set()
    assert found_trie(spark, [(None, 0, "user", "lost", "x")]) == set()
