"""Exact copies against grouping by the whole normalised text."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from deskhouse.llm import exact_copies

DOCS = "doc_id long, text string, row string, digest int"


def _rows():
    # Made-up texts with copies, odd white space, repeated rows and missing ids.
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefg", k=rng.randrange(1, 6))) for _ in range(150)]
    rows = [(i, re.sub(" ", lambda _: rng.choice([" ", "  ", "\t", "\n \r", "\x0b"]), rng.choice(texts)), "r", 1)
            for i in rng.sample(range(-500, 500), 600)]
    hot = [(i, "one hot\ttext", "r", 2) for i in range(1000, 1400)]
    odd = [(7000, None, "r", 1), (7001, "", None, None), (7002, " ", "r", 1), (7003, "\n\t", "r", 1), (7004, " a", "r", 1),
           (7005, " a", "r", 1), (7006, "x" * 300_000, "r", 1), (7006, "x" * 300_000, "r", 1), (None, "x" * 300_000, "r", 1),
           (None, "lone", "r", 1), (None, "lone", "r", 1), (1001, "one hot text", "r", 3)]
    rows += hot + odd
    rng.shuffle(rows)
    return rows


def _groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return groups


@pytest.mark.parametrize("partitions", [1, 3, 70])
def test_equals_grouping_by_text(spark, partitions, monkeypatch):
    monkeypatch.setattr(exact_copies, "ROUND_BITS", 3)
    rows = _rows()
    marked = exact_copies.mark_copies(spark.createDataFrame(rows, DOCS).repartition(partitions), "text", "doc_id").collect()
    order = lambda i: (i is None, i or 0)
    found = defaultdict(list)
    for r in marked:
        found[bytes(r.digest)].append(r)
    expected = {hashlib.sha256(text.encode()).digest(): ids for text, ids in _groups(rows).items()}
    assert found.keys() == expected.keys()
    for digest, ids in expected.items():
        own = found[digest]
        assert sorted((r.id for r in own), key=order) == sorted(ids, key=order)
        assert {(r.keep_id, r.group_size) for r in own} == {(min(ids, key=order), len(ids))}
        assert [r.id for r in own if r.kept] == [min(ids, key=order)]


def test_one_row_of_each_text_stays_whole(spark):
    rows = _rows()
    kept = exact_copies.drop_copies(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "row", "digest"]
    kept = [tuple(r) for r in kept.collect()]
    assert set(kept) <= set(rows) and len(kept) == len(_groups(rows))
    assert {k: v[0] for k, v in _groups(kept).items()} == \
        {k: min(v, key=lambda i: (i is None, i or 0)) for k, v in _groups(rows).items()}


def test_no_rows(spark):
    assert exact_copies.mark_copies(spark.createDataFrame([], DOCS), "text", "doc_id").count() == 0
