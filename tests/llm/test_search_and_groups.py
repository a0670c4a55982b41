"""Lexical search, spelling variants and embedding groups against plain Python.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from barsmith.llm.embedding_duplicates import near_duplicate_vectors
from barsmith.llm.lexical_search import search
from barsmith.llm.spelling_variants import count_words, spelling_variants

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def ranked(docs: list, items: list, k: int) -> list:
    counts = [(key, Counter(TERM.findall(lower(text)))) for key, text in docs]
    counts = [c for c in counts if c[1]]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        asked = Counter(TERM.findall(lower(text)))
        found = []
        for key, own in counts:
            long = 25 + 75 * sum(own.values()) * n // total
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                * (10**9 * own[t] // (1000 * own[t] + 8 * long))
                for t, times in asked.items()
            )
            if score > 0:
                found.append((-score, key is None, key))
        out += [(item, i + 1, key, -s) for i, (s, _, key) in enumerate(sorted(found)[:k])]
    return sorted(out, key=str)


def test_search_ranks_every_document(spark, monkeypatch):
    from barsmith.llm import lexical_search

    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    pick = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(pick.choices(words, range(60, 0, -1), k=pick.randint(1, 80))) for _ in range(300)]
    docs = [*enumerate(texts), *((400 + i, "Ä é w3, W3-w7") for i in range(30)), (500, None), (501, "?!"), (None, "w59 w3")]
    docs.append((502, "w5 " * 50_000))
    items = [(1, texts[3]), (2, "W3 w3 w59"), (3, "é"), (4, None), (5, ""), (6, "absent"), (2, texts[9])]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, score string, n int")
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = search(table, asked, k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == ranked(docs, items, 7)
    assert search(table.limit(0), asked).count() == 0
    assert search(table, asked.limit(0)).count() == 0


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_all_pairs(spark):
    pick = random.Random(2)
    words = {"".join(pick.choices("abé", k=pick.randint(1, 6))) for _ in range(300)}
    counts = {w: pick.choice([1, 2, 2, 30, 400, 5000]) for w in words}
    table = spark.createDataFrame([*((w, n, "x") for w, n in counts.items()), (None, 3, "x")], "word string, n long, form string")
    form = {}
    for w, n in counts.items():
        best = min((x for x in words if near(w, x)), key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None
    found = {r["word"]: r for r in spelling_variants(table).collect()}
    assert found.keys() == words
    assert any(form[f] for f in form.values() if f)
    for w, row in found.items():
        root = w
        while form[root]:
            root = form[root]
        expected = (form[w], root, counts[w], sum(near(w, x) for x in words), counts.get(form[w]))
        assert (row["form"], row["root"], row["n"], row["n_near"], row["form_n"]) == expected


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Letters, LETTERS letter", "ÉCOLIÈRE écolière É" + " longest" * 30_000, None, "", "12 !"]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = {r["word"]: r["n"] for r in count_words(table).collect()}
    assert counts == {"letters": 2, "longest": 30_000}
    assert count_words(table.limit(0)).count() == 0
    assert spelling_variants(count_words(table.limit(0))).count() == 0


def grouped(rows: list, cosine: float) -> list:
    """``key``, links and group of each row by comparing all pairs."""
    def usable(key, x, label) -> bool:
        good = x and all(v is not None and math.isfinite(v) for v in x) and any(x)
        return bool(key is not None and label is not None and good)

    def linked(a, b) -> bool:
        if a[2] != b[2] or len(a[1]) != len(b[1]):
            return False
        x, y = (np.array(v[1], np.float32).astype(float) for v in (a, b))
        return x @ y / math.sqrt((x @ x) * (y @ y)) >= cosine

    met = [
        [j for j, b in enumerate(rows) if i != j and usable(*a) and usable(*b) and linked(a, b)]
        for i, a in enumerate(rows)
    ]
    out = []
    for i in range(len(rows)):
        reached, waiting = {i}, [i]
        while waiting:
            new = set(met[waiting.pop()]) - reached
            reached |= new
            waiting += new
        group = min(rows[j][0] for j in reached) if met[i] else rows[i][0]
        out.append((rows[i][0], len(met[i]), group))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [8192, 20])
def test_embedding_groups_equal_all_pairs(spark, block):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 5))
    rows = [
        (i, (centres[i % 6] + rng.normal(size=5) * (0.02, 0.15)[i % 2]).tolist(), i % 2) for i in range(200)
    ]
    rows += [(300 + i, [3.0, 0.0, 0.0, 0.0, 1.0], 1) for i in range(45)]
    rows += [
        (900, None, 1), (901, [], 1), (902, [0.0] * 5, 1), (903, [1.0, None, 0.0, 0.0, 0.0], 1),
        (904, [math.nan] * 5, 1), (905, [math.inf, 0.0, 0.0, 0.0, 0.0], 1), (906, [3.0, 0.0], 1),
        (907, [3.0, 0.0, 0.0, 0.0, 1.0], None), (None, [3.0, 0.0, 0.0, 0.0, 1.0], 1), (2, [6.0, 0.0, 0.0, 0.0, 2.0], 1),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "'x' AS node", "1 AS n_links")
    found = near_duplicate_vectors(table, block=block)
    assert sorted(((r["vec_id"], r["n_links"], r["component_id"]) for r in found.collect()), key=str) == grouped(rows, 0.98)
    assert all(r["kept"] == (r["vec_id"] in (None, r["component_id"])) for r in found.collect())
    assert near_duplicate_vectors(table.limit(0)).count() == 0
