"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from quarry.llm.ngram_join import InvertedLists, ngram_join


def shingles(text, width):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return set()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def expected(rows, width, percent):
    sets = [shingles(t, width) for _, t in rows]
    group = list(range(len(rows)))
    links = [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = group[i], group[j]
                group = [a if g == b else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        least[g] = min(least.get(g, i), i)
    return sorted((i, len(s), least[g], n) for (i, _), s, g, n in zip(rows, sets, group, links))


def made_up_corpus():
    """Texts invented for the test: copies with a few words changed, exact copies, odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)] + ["É", "ß", "the"]
    rows = []
    for base in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 40, 200]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(rng.choice([" ", "\n", "\t "]).join(copy))
    rows += [None, "", "  \n", "one", "ONE", "a b c", "A b\x0bc", "x\x00y z", "y " * 3000]
    return list(enumerate(rows))


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_equals_comparison_of_all_pairs(spark, width, percent):
    rows = made_up_corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, id int")
    got = sorted(tuple(r) for r in ngram_join(docs, width, percent).collect())
    assert got == expected(rows, width, percent)


def test_tables_without_rows_or_text(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join(empty).count() == 0
    rows = ngram_join(spark.createDataFrame([(None, "a b"), (3, None)], "doc_id long, text string")).collect()
    assert sorted(map(str, rows)) == sorted(map(str, [
        (None, 1, None, 0), (3, 0, 3, 0)])) or {tuple(r) for r in rows} == {(None, 1, None, 0), (3, 0, 3, 0)}


def test_blocks_of_a_large_neighbourhood_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr("quarry.llm.ngram_join.BLOCK", 4)
    rows = made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in ngram_join(docs, 4, 85).collect())
    assert got == expected(rows, 4, 85)


def test_other_texts_with_the_same_id_are_told_apart(spark):
    texts = [t for _, t in made_up_corpus()]
    rows = [(i * 7 % 40, t) for i, t in enumerate(texts)] + [(3, texts[5]), (3, texts[5])]
    got = sorted(tuple(r) for r in ngram_join(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect())
    assert got == expected(rows, 4, 85)


def test_search_puts_long_lists_aside_and_stays_exact():
    rng = np.random.default_rng(3)
    common = np.arange(20, dtype=np.uint64)
    sets = [np.unique(np.concatenate([common, rng.integers(100, 3000, 8).astype(np.uint64)])) for _ in range(600)]
    sets += [s[:-1] for s in sets[:50]]
    index = InvertedLists(sets)
    for q in range(0, len(sets), 37):
        want = [i for i, s in enumerate(sets)
                if 100 * len(np.intersect1d(s, sets[q])) >= 85 * len(np.union1d(s, sets[q]))]
        assert index.partners(sets[q], 85).tolist() == want
