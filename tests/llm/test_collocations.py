"""Collocations against counting every phrase in memory."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from deskhouse.llm import collocations

DOCS = "doc_id long, text string, lang string, word string, n int"


def _expected(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in phrases.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            inside = [b for q, b in phrases.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(3))]
            if not any(100 * b >= 80 * a for b in inside):
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def _rows():
    # Made-up texts: some words and one passage are very common.
    rng = random.Random(11)
    words = ["the", "of", "a", "É", "zu", "New", "york", "city", "x", "", "\U0001f642"] + [f"w{i}" for i in range(60)]
    weights = [30, 20, 10] + [3] * 8 + [1] * 60
    rows = []
    for i in range(300):
        parts = rng.choices(words, weights, k=rng.randrange(0, 40))
        text = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n"]) for w in parts)
        rows.append((i, text + ("One HOT passage of words" if i % 3 == 0 else ""), rng.choice(["en", "en", "de", None, "und"]), "w", i))
    return rows + [(300, None, "en", None, 1), (301, "", "fr", None, 1), (302, " .. ", "fr", None, 1), (302, "the of", "fr", None, 1)]


@pytest.mark.parametrize("groups, small, common", [(3_000_000, 100_000, 49_000), (40, 20, 10), (2, 3, 1)])
def test_equals_counting_in_memory(spark, groups, small, common, monkeypatch):
    monkeypatch.setattr(collocations, "COMMON_WORDS", common)
    monkeypatch.setattr(collocations, "GROUP_WORDS", groups)
    monkeypatch.setattr(collocations, "SMALL_PART", small)
    monkeypatch.setattr(collocations, "BATCH_WORDS", 500)
    found = collocations.collocations(spark.createDataFrame(_rows(), DOCS), least=5, top=60).collect()
    assert sorted(map(tuple, found)) == _expected(_rows(), 5, 60)


def test_parts_elsewhere_are_counted_however_small():
    columns = np.array([[1, 1, 1, 2], [1, 1, 2, 0], [0, 1, 1, 0], [0, 1, 0, 0]], np.uint32)
    found = {tuple(r): n for rows, counts in collocations.frequent_prefixes(columns, np.array([4, 1, 1, 9]), 5, 3)
             for r, n in zip(rows.tolist(), counts.tolist())}
    assert found == {(1, 1, 0, 0): 5, (1, 2, 0, 0): 1}


def test_no_words(spark):
    assert collocations.collocations(spark.createDataFrame([(1, " ,", "en", "", 1)], DOCS)).count() == 0
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0
