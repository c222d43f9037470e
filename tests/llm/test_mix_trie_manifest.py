"""Mixing, prefix trie and manifest against plain versions. All texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm.manifest import folded_root, merkle_manifest, proof_digest, row_digest
from quarry.llm.mixing import mix_sources
from quarry.llm.prefix_trie import prefix_trie


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def mix(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int, draw int")
    return sorted((tuple(r) for r in mix_sources(docs).collect()), key=repr)


def test_sources_meet_their_targets(spark):
    rng = random.Random(1)
    sizes = {"a": 900, "b": 40, "é": 300, None: 500}
    rows = [(i, s, " \t".join(["w"] * int(rng.lognormvariate(3, 1))), 1, 1)
            for i, s in enumerate(x for s, n in sizes.items() for x in [s] * n)]
    got = mix(spark, rows)
    assert got == mix(spark, rows[::-1])
    words, source = {r[0]: len(r[2].split()) for r in rows}, {r[0]: r[1] for r in rows}
    total = Counter()
    for i, n in words.items():
        total[source[i]] += n
    # b reaches its limit; the others share the rest 1 : 3 : 1, as NULL comes last.
    rest = (total.total() - 3 * total["b"]) / 5
    target = {"a": rest, "b": 3 * total["b"], "é": 3 * rest, None: rest}
    if target["é"] > 3 * total["é"]:
        target["é"] = 3 * total["é"]
        target["a"] = target[None] = (total.total() - target["b"] - target["é"]) / 2
    taken = Counter()
    for i, size, source_size, aim, used in got:
        assert (size, source_size, aim) == (words[i], total[source[i]], pytest.approx(target[source[i]]))
        assert used in (0, size, 2 * size, 3 * size)
        taken[source[i]] += used
    assert all(taken[s] == pytest.approx(t, rel=0.01) for s, t in target.items())


def test_every_document_of_a_class_can_be_drawn(spark):
    rows = [(i, s, "a b c", 1, 1) for s in "ab" for i in range(3000)]
    taken = {(r[0], r[4]) for r in mix(spark, rows) if r[3] < 9000}
    share = [sum(1 for i, n in taken if n and i // 1000 == k) for k in range(3)]
    assert sum(share) == 2000 and min(share) > 600


def test_mixing_odd_rows(spark):
    assert mix(spark, []) == []
    assert mix(spark, [(1, "a", None, 1, 1), (2, None, "", 1, 1)]) == [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
    same = mix(spark, [(None, "a", "x y", 1, 1)] * 3 + [(5, "b", " ", 1, 1)])
    assert [r[1] for r in same] == [1, 2, 2, 2] and same[0][3] == 3.0
    assert sum(r[4] for r in same if r[0] is None) == 4


def plain_trie(conversations):
    """Nodes by walking every conversation."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    children = Counter(node[:-1] for node in members if node)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        rows.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node],
                     sum(not children[n] for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), sha(ends)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("counters", [64, 1 << 20])
def test_trie_equals_a_plain_walk(spark, monkeypatch, counters):
    # Few counters leave nothing proven, so that all prefixes are grouped.
    monkeypatch.setattr("quarry.llm.prefix_trie.COUNTERS", counters)
    monkeypatch.setattr("quarry.llm.prefix_trie.IDS_PER_RUN", 7)
    rng = random.Random(2)
    said = {c: [(rng.choice(["user", "bot"]), "é" * rng.randint(1, 3)) for _ in range(rng.randint(0, 6))]
            for c in range(120)}
    said |= {c: said[3][:2] for c in range(300, 340)} | {500: [("a", "b")] * 30, -5: said[4]}
    turns = [(c, 10 * i, *t, "x") for c, all_turns in said.items() for i, t in enumerate(all_turns)]
    rng.shuffle(turns)
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    assert sorted((tuple(r) for r in prefix_trie(frame, ids).collect()), key=repr) == plain_trie(said)


def test_trie_of_odd_turns(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, None, None, "x"), (1, 5, "", None), (2, 1, "", "x"), (2, 2, None, ""), (None, 1, "a", "b"),
            (3, 1, "", "x"), (3, 1, "", "x")]
    got = sorted((tuple(r) for r in prefix_trie(spark.createDataFrame(rows, schema)).collect()), key=repr)
    assert got == plain_trie({1: [("", "x"), ("", "")], 2: [("", "x"), ("", "")], 3: [("", "x"), ("", "x")]})
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0


def plain_tree(leaves):
    """Siblings (left, right) of every leaf level by level, and the root."""
    paths, held = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = range(0, len(leaves), 3)
        for a in runs:
            for k, inside in enumerate(held[a:a + 3]):
                for i in inside:
                    paths[i].append(("".join(leaves[a:a + k]), "".join(leaves[a + k + 1:a + 3])))
        leaves, held = [sha(*leaves[a:a + 3]) for a in runs], [sum(held[a:a + 3], []) for a in runs]
    return paths, leaves[0]


@pytest.mark.parametrize("levels", [2, 6])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr("quarry.llm.manifest.LEVELS", levels)
    groups = {None: 1, "": 28, "B": 3, "a": 100, "é": 10}
    rows = [(7 * i if i else None, s, f"text {i}\n", "x") for s, n in groups.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, path string")
    docs = docs.withColumn("leaf", row_digest(docs.doc_id, docs.source, docs.text))
    path = F.col("path")
    got = {(r.source, r.doc_id): r for r in merkle_manifest(docs).withColumns(
        {"proof": proof_digest(path), "good": folded_root(F.col("leaf"), path),
         "bad": folded_root(row_digest(F.col("text")), path)}).collect()}
    spelled = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = [plain_tree([sha(*map(spelled, r[:3])) for r in rows if r[1] == s]) for s in groups]
    upper, root = plain_tree([subroot for _, subroot in trees])
    assert len(got) == len(rows)
    for (s, n), (paths, subroot), above in zip(groups.items(), trees, upper):
        for i, path in enumerate(paths):
            r = got[s, 7 * i if i else None]
            assert (r.subroot, r.root, r.good) == (subroot, root, root) != (subroot, root, r.bad)
            assert [tuple(step) for step in r.path] == path + above
            assert r.proof == sha(*[d for step in path + above for d in step])


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, None, "ab")], "doc_id long, source string, leaf string")
    [row] = merkle_manifest(one).collect()
    assert (row.subroot, row.root, row.path) == ("ab", "ab", [])
    assert merkle_manifest(one.limit(0)).count() == 0
    assert merkle_manifest(one.union(one)).where("root = sha2('abab', 256)").count() == 2
