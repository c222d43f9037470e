"""Operators on texts, against plain versions of the same job. All texts are made up."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarry.llm import search as search_module
from quarry.llm.bpe import Encoder, decode_tokens, encode_texts, read_definition
from quarry.llm.contamination import contaminated
from quarry.llm.language_id import fit_text_model, identify_languages
from quarry.llm.language_model import WORD_CELLS, cross_entropy_difference
from quarry.llm.passages import remove_passages, repeated_passages
from quarry.llm.quality import fit_quality, score_quality
from quarry.llm.samples import sample_texts
from quarry.llm.search import B, K1, search
from quarry.llm.toxicity import fit_from_labels, fit_toxicity, score_toxicity
from quarry.llm.hashing import Rolling, text_slices
from quarry.llm.url_rules import judge_urls, site_rule, word_rule

DOCS = "doc_id long, text string, digest string, start int"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghilmnoprstuvé") for _ in range(rng.randint(2, 9))) for _ in range(n))


def frame(spark, texts):
    """Also has columns named like those the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS)


def test_shared_passages_are_cut_after_the_first_document(spark):
    rng = random.Random(1)
    shared = prose(rng, 60)
    texts = [(i, f"{prose(rng, 30 + i)} {shared} {prose(rng, 40)}") for i in range(4)]
    texts += [(7, prose(rng, 200)), (8, None), (9, ""), (10, texts[0][1])]
    docs = frame(spark, texts)
    found = repeated_passages(docs)
    assert {r.doc_id for r in found.collect()} == {1, 2, 3, 10}
    cleaned = {r.doc_id: r.text for r in remove_passages(docs, found).collect()}
    middle = shared[60:-60]
    assert middle in cleaned[0] and not any(middle in cleaned[i] for i in (1, 2, 3))
    assert cleaned[7] == texts[4][1] and cleaned[8] is None and cleaned[9] == "" and len(cleaned[10]) < 60
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passages_do_not_depend_on_the_texts_around(spark):
    rng = random.Random(9)
    shared = [prose(rng, 40) for _ in range(6)]
    texts = [(i, f"{prose(rng, rng.randint(0, 30))} {rng.choice(shared)} {prose(rng, rng.randint(0, 20))}") for i in range(150)]
    found = [sorted(map(tuple, repeated_passages(frame(spark, rows).coalesce(n)).collect()))
             for rows, n in ((texts, 1), (texts[::-1], 1), (texts, 7))]
    assert found[0] and found[0] == found[1] == found[2]
    plain = {i for i, t in texts for s in shared if s in t and any(s in other for j, other in texts[:i])}
    assert {r[0] for r in found[0]} == plain


def test_a_phrase_repeated_over_and_over_is_found(spark):
    rng = random.Random(10)
    found = 0
    for _ in range(5):
        phrase = prose(rng, 6) + " "
        docs = frame(spark, [(i, f"{prose(rng, 30)} {phrase * 10}{prose(rng, 30)}") for i in range(3)])
        found += {r.doc_id for r in repeated_passages(docs).collect()} == {1, 2}
    assert found == 5


def test_benchmark_items_are_found_with_words_replaced(spark):
    rng = random.Random(2)
    items = [prose(rng, n) for n in (15, 30, 50)]
    bent = items[1].split()
    bent[10] = bent[21] = "zzz"
    texts = [(0, f"{prose(rng, 50)} {items[0]} {prose(rng, 5)}"), (1, " ".join(bent)), (2, prose(rng, 300)),
             (3, " ".join(items[2].split()[:8]) + " " + prose(rng, 90)), (4, None), (5, ""), (6, "short")]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "two words")], "item_id long, text string")
    pairs = {(r.doc_id, r.item_id) for r in contaminated(frame(spark, texts), benchmark).collect()}
    assert pairs == {(0, 0), (1, 1)}
    assert contaminated(frame(spark, texts), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize(("n_words", "replaced"), [(10, (3, 6)), (15, (3, 7, 11)), (17, (2, 6, 10, 14)), (20, (2, 5, 8, 11, 14, 17))])
def test_all_equal_words_of_a_benchmark_item_count(spark, n_words, replaced):
    rng = random.Random(n_words)
    item = prose(rng, n_words)
    bent = ["zzz" if i in replaced else w for i, w in enumerate(item.split())]
    docs = frame(spark, [(0, f"{prose(rng, 30)} {' '.join(bent)} {prose(rng, 30)}"), (1, prose(rng, 90))])
    found = contaminated(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(0, 5, n_words - len(replaced), n_words)]


def test_long_benchmark_items_are_found_where_equal_words_lie_close_together(spark):
    rng = random.Random(12)
    common = prose(rng, 40).split()
    items, texts, plain = [], [], {}
    for i in range(300):
        words = [rng.choice(common) if rng.random() < 0.3 else w for w in prose(rng, (22, 40, 59)[i % 3]).split()]
        items.append((i, " ".join(words)))
        kept = rng.uniform(0.3, 1)
        bent = [w if rng.random() < kept else "zzz" for w in words]
        equal = [a == b for a, b in zip(words, bent)]
        if max(sum(equal[j:j + 20]) for j in range(len(words) - 19)) >= 13:
            plain[i] = sum(equal)
        texts.append((i, " ".join([*common[:i % 7], *bent, *common[9:12]])))
        texts.append((1000 + i, " ".join(rng.sample(words, len(words)))))
    found = contaminated(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {r.doc_id: r.matched_words for r in found if r.doc_id == r.item_id}
    assert len(found) == len(got) and got.items() <= plain.items()
    assert len(got) >= 0.98 * len(plain) > 100


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_joined_encodings_equal_the_whole(tokenizer_path):
    rng = random.Random(3)
    whole, ours = Tokenizer.from_file(tokenizer_path), Encoder(read_definition(tokenizer_path))
    texts = ["", "a", "<|endoftext|>", "a" * 50000, " " * 40000 + "x", "'s" * 20000, "é中文" * 9000, "\n \t" * 15000,
             "<|endoftext|>" * 4000, "12,3;" * 9000, "".join(rng.choice("ab 's\n.7é") for _ in range(90000)),
             "".join(rng.choice("etaoin") for _ in range(70000)), prose(rng, 9000)]
    for text in texts:
        ids = ours.encode(text)
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
        assert ours.decode(ids) == text


def test_encoded_rows_keep_their_other_columns(spark, tokenizer_path):
    docs = spark.createDataFrame([(1, "Hello there", 5), (None, None, None)], "doc_id long, text string, n_tokens int")
    rows = decode_tokens(encode_texts(docs, tokenizer_path), tokenizer_path).collect()
    assert [(r.doc_id, r.n_tokens, r.decoded) for r in rows] == [(1, 2, "Hello there"), (None, 0, "")]


def test_languages_of_held_out_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    model = fit_text_model(docs.where("doc_id % 2 = 0"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "", "src1"), (-3, "12 ### 34", "src1")],
                                "doc_id long, text string, source string")
    rows = docs.where("doc_id % 2 = 1").select("doc_id", "text", "source").union(odd)
    got = {r.doc_id: r for r in identify_languages(rows, model, rows.text, ["doc_id"], rows.source).collect()}
    truth = {r.doc_id: r.lang for r in docs.where("doc_id % 2 = 1").collect()}
    assert len(got) == len(truth) + 3 and not any(got[i].accepted for i in (-1, -2, -3))
    assert np.mean([got[i].language == lang for i, lang in truth.items()]) > 0.98


def test_without_known_languages_nothing_is_accepted(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        found = identify_languages(rows, fit_text_model(rows), rows.text, ["doc_id"]).collect()
        assert [(r.language, r.accepted) for r in found] == [(None, False)] * rows.count()


def test_rare_languages_are_known_and_copies_count_once(spark):
    rows = spark.range(30000).selectExpr("concat('the river runs ', if(id < 10000, 0, id)) as text",
                                         "if(id = 29999, 'gd', 'en') as lang")
    assert fit_text_model(rows).languages == ["en", "gd"]
    sample = sample_texts(rows, "text", "lang", 500).toPandas()
    assert 350 < len(sample) < 650 and sample["text"].is_unique


def test_quality_of_held_out_documents(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, fit_quality(docs, labels))
    pairs = scored.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert scored.count() == docs.count() and np.mean([a == b for a, b in pairs]) > 0.95


def test_toxicity_of_held_out_documents(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_toxicity(docs, fit_from_labels(docs, labels))
    pairs = scored.where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    assert scored.count() == docs.count() and np.mean([a == b for a, b in pairs]) > 0.95


@pytest.mark.parametrize(("fit", "score"), [(fit_from_labels, score_toxicity), (fit_quality, score_quality)])
def test_classifiers_score_every_odd_row(spark, fit, score):
    rng = random.Random(8)
    texts = [(i, prose(rng, 30) + (" vile brute" if i % 2 else "")) for i in range(60)]
    docs = frame(spark, texts + [(None, "no id"), (None, None), (70, None), (71, ""), (3, texts[3][1]), (3, "again")])
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(60)] + [(4, None, None), (None, 1, 0), (70, 1, 1)],
                                   "doc_id long, toxic int, quality int")
    scored = score(docs, fit(docs, labels))
    got = scored.collect()
    assert len(got) == 66 and all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in got)
    assert len({r.score for r in got if r.doc_id in (70, 71)}) == 1
    assert score(docs, fit(docs, labels.limit(0))).count() == 66
    assert score(docs.limit(0), fit(docs.limit(0), labels)).count() == 0


def test_insults_are_found_with_letters_and_signs_put_in():
    rng = random.Random(4)
    insults = ["nastybrute", "foulwretch", "vilecreature"]
    texts = [prose(rng, 80) for _ in range(400)]
    toxic = np.arange(400) % 4 < 1 + (np.arange(400) % 2)
    texts = [f"{t} {rng.choice(insults)} {prose(rng, 9)} {rng.choice(insults)}" if bad else t
             for t, bad in zip(texts, toxic)]
    model = fit_toxicity(pa.array(texts), toxic.astype(int))
    tries = [prose(rng, 60) + " nasty-br*ute foulxwretch", prose(rng, 60) + " n a s t y b r u t e foul_wretch",
             prose(rng, 60), "", None]
    _, data, offsets = next(text_slices(pa.array(tries)))
    score = model.score(data, offsets, Rolling())
    assert min(score[:2]) > 0.5 > max(score[2:])


def test_url_rules_equal_a_plain_search(spark):
    sites = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    urls = ["http://a.example.org/es/1", "http://example.org/en/12", "https://EXAMPLE.org/en/2?x", "http://org", None,
            "http://notexample.org/es/", "http://x.com/fr/", "http://x.com/FR/", "http://x.com/de/#a", "nothing", "",
            "http://casino.x.com/", "http://casino.x.com/fr/", "http://x.net/casino", "http://x.com/a\nb/de/"] * 2
    rules = [*[site_rule(*s) for s in sites], word_rule("block", "casino")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(h + p), h + p, v) for v, h, p in sites
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fits)[1:] if fits else (None, "block" if "casino" in host else "allow")
        assert got[i] == (host, path, rule, verdict)


def test_losses_equal_a_plain_count(spark):
    texts = [(0, "a b a b"), (1, "b a c"), (2, "a a b"), (3, None), (4, "zz a b"), (5, "a b c c"), (None, "a b"), (2, "c")]
    wanted = spark.createDataFrame([(0,), (5,), (5,), (77,)], "id long")
    got = cross_entropy_difference(frame(spark, texts), wanted).collect()

    def ring(text):
        words = (text or "").split()
        return list(zip(["|", *words], [*words, "|"])) if words else []

    expected, losses = [], {}
    for name, ids in (("target", {0, 5}), ("background", {i for i, _ in texts})):
        seen = [p for i, t in texts if i in ids for p in ring(t)]
        n_pair, n_word = Counter(seen), Counter(w for _, w in seen)
        total = n_word.total() + WORD_CELLS
        losses[name] = [[-math.log((n_pair[p, w] + 20 * (n_word[w] + 1) / total) / (n_word[p] + 20)) for p, w in ring(t)]
                        for _, t in texts]
    for (i, text), *both in zip(texts, losses["target"], losses["background"]):
        expected.append((i, len((text or "").split()), *[np.mean(x) if x else None for x in both]))
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert len(got) == len(expected)
    for mine, plain in zip(sorted((tuple(r)[:4] for r in got), key=key), sorted(expected, key=key)):
        assert mine[:2] == plain[:2]
        assert mine[2:] == (None, None) if plain[2] is None else mine[2:] == pytest.approx(plain[2:], rel=1e-3)


def test_wanted_kind_of_text_scores_lower(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "labels"))
    scores = cross_entropy_difference(docs, labels.where("quality = 1 and doc_id % 2 = 0").select("doc_id"))
    unseen = scores.join(labels, "doc_id").where("doc_id % 2 = 1 and score is not null").toPandas()
    rank, good = unseen.score.rank(), unseen.quality == 1
    lower = 1 - (rank[good].mean() - (good.sum() + 1) / 2) / (~good).sum()
    assert scores.count() == docs.count() and lower > 0.85


def test_scores_without_rows(spark):
    wanted = spark.createDataFrame([], "id long")
    assert cross_entropy_difference(frame(spark, []), wanted).count() == 0
    assert cross_entropy_difference(frame(spark, [(1, None), (2, "")]), wanted).where("score is null").count() == 2


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(6)
    vocabulary = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)]
    texts = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 60)))) for i in range(900)] + [(900, None), (901, "")]
    queries = texts[::90] + [(5000, None), (5001, "unheard")]
    docs = frame(spark, texts).coalesce(2)
    got = search(docs, spark.createDataFrame(queries, "query_id long, text string"), k=5).collect()
    words = {i: Counter((t or "").split()) for i, t in texts}
    held = Counter(w for c in words.values() for w in c)
    mean = sum(c.total() for c in words.values()) / len(words)
    for q, text in queries:
        scores = {}
        for i, c in words.items():
            for w in set((text or "").split()) & set(c):
                idf = math.log(1 + (len(words) - held[w] + 0.5) / (held[w] + 0.5))
                scores[i] = scores.get(i, 0) + idf * c[w] * (K1 + 1) / (c[w] + K1 * (1 - B + B * c.total() / mean))
        best = sorted(scores.values(), reverse=True)[:5]
        mine = sorted((r.rank, r.doc_id, r.score) for r in got if r.query_id == q)
        assert [s for _, _, s in mine] == pytest.approx(best)
        assert all(scores[i] == pytest.approx(s) for _, i, s in mine)


def test_search_gathers_few_hits_however_many_parts_the_documents_have(spark, monkeypatch):
    rng = random.Random(7)
    texts = [(i, " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(30))) for i in range(6000)]
    ranked, gathered = search_module._ranked, []
    monkeypatch.setattr(search_module, "_ranked", lambda hits, k: gathered.append(hits.count()) or ranked(hits, k))
    queries = spark.createDataFrame(texts[::300], "query_id long, text string")
    found = search(frame(spark, texts).repartition(120), queries, k=5)
    assert found.count() == 20 * 5
    # Five from each of the 120 parts would be 12,000.
    assert max(gathered) < 3000
