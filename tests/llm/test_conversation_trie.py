"""The trie of conversations against one built turn by turn in memory."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from deskhouse.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def _expected(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    least = lambda path: min((c for c in members[path] if c is not None), default=None)
    rows = {}
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = sorted(c for c in own if c is not None and conversations[c] == path)
        words = lambda p: len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        rows[path] = (least(path), len(path), least(path[:-1]) if path else None, len(own),
                      sum(len(p) == len(path) + 1 for p in below),
                      sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below) for p in below),
                      sum((len(members[p]) - 1) * words(p) for p in below),
                      hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return sorted(rows.values(), key=str)


@pytest.mark.parametrize("height", [2, 3, 16])
def test_equals_trie_built_in_memory(spark, height, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BAND_HEIGHT", height)
    monkeypatch.setattr(conversation_trie, "PIECE_IDS", 3)
    rng = random.Random(height)
    # Made-up turns; many conversations begin alike and some are copies.
    texts = ["a b", "a  b", "", "c\td e", "ab"]
    conversations = {c: tuple((rng.choice("ua"), rng.choice(texts[:2])) for _ in range(rng.randrange(1, 9)))
                     for c in range(-3, 60)}
    conversations[70] = tuple(("u", t) for t in texts * 5)
    conversations |= {c: conversations[70] for c in range(71, 90)}
    conversations[None] = conversations[70][:4]
    rows = [(c, None if n == 0 else n * 3, r, t, "x") for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    rows = [(c, n, r, None if t == "" and rng.random() < 0.5 else t, x) for c, n, r, t, x in rows]
    rng.shuffle(rows)
    conversations |= {100: (), 101: ()}
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS),
                                          spark.createDataFrame([(100,), (101,), (70,)], "conv_id long")).collect()
    assert sorted(map(tuple, found), key=str) == _expected(conversations)


def test_no_turns(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert conversation_trie.prefix_trie(nothing).count() == 0
    only = conversation_trie.prefix_trie(nothing, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(5, 0, None, 1, 0, 1, 0)]


def test_repeated_turn_numbers_have_one_order(spark):
    rows = [(c, 1, "u", t, None) for c in (1, 2) for t in ("x", "y", "z", "z")][::-1]
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.depth, r.n_convs) for r in found) == [(d, 2) for d in range(5)]
