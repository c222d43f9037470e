"""Stages of the corpus pipeline on rows with missing and repeated ids. All texts are made up."""

from __future__ import annotations

import random

from corpus_pipeline import as_tokens, known_language, one_of_each_group, run, without_benchmark, without_repeated_passages


def test_rows_are_dropped_one_by_one_whatever_their_ids(spark, tmp_path):
    rng = random.Random(7)
    a, b, c, d, leak = (" ".join(str(rng.randrange(10**6)) for _ in range(40)) for _ in range(5))
    docs = spark.createDataFrame([(1, a), (1, a), (2, b), (3, b), (3, c), (None, c), (None, d), (None, d), (4, leak),
                                  (4, "clean"), (None, leak + " more")], "doc_id long, text string")
    kept = one_of_each_group(spark, docs, "")
    assert sorted((r.text, r.doc_id) for r in kept.where("text <> 'clean'").collect() if r.doc_id) == sorted(
        [(a, 1), (b, 2), (c, 3), (leak, 4)])
    assert [r.text for r in kept.where("doc_id is null").collect()] == [d]
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = without_benchmark(spark, docs, str(tmp_path))
    assert clean.count() == 9 and clean.where("text = 'clean'").count() == 1


DOCS = "doc_id long, text string, lang string, source string, n_chars int"
ODD = [(None, None, None, None, None), (900, "", "en", "s", 0), (901, None, None, "s", 5), (900, "", "en", "s", 0)]


def words(rng, letters, n=40):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_texts_without_a_clear_language_go(spark):
    rng = random.Random(1)
    docs = [(i, words(rng, "aeioulmn" if i % 2 else "bdfgkprst"), "xa" if i % 2 else "xb", "s", 1) for i in range(60)]
    kept = known_language(spark, spark.createDataFrame([*docs, *ODD, (902, "12 34 ## 5", "xa", "s", 1)], DOCS), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))
    assert known_language(spark, spark.createDataFrame([], DOCS), "").count() == 0


def test_repeated_passages_leave_the_rest_of_each_row(spark):
    rng = random.Random(2)
    shared, texts = words(rng, "abcdefgh", 60), [words(rng, "ijklmnop") for _ in range(3)]
    docs = spark.createDataFrame([(5, f"{t} {shared}", "en", "s", 1) for t in texts] + ODD, DOCS).coalesce(1)
    got = without_repeated_passages(spark, docs, "").collect()
    assert len(got) == 7 and sum(shared[60:-60] in (r.text or "") for r in got) == 1
    assert all(any((r.text or "").startswith(t[:-40]) for r in got) for t in texts)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got)
    assert "n_chars" not in without_repeated_passages(spark, docs.drop("n_chars"), "").columns


def test_every_row_gets_tokens(spark):
    got = as_tokens(spark, spark.createDataFrame([(1, "Hello there", "en", "s", 11), *ODD], DOCS), "").collect()
    assert sorted(r.n_tokens for r in got) == [0, 0, 0, 0, 2]


def test_all_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert run(spark, str(tmp_path)).count() == 0
