"""The operators applied to the corpus tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import decode_tokens, encode_texts
from quarry.llm.contamination import contaminated
from quarry.llm.language_id import fit_text_model, identify_languages
from quarry.llm.language_model import cross_entropy_difference
from quarry.llm.mixing import mix_sources
from quarry.llm.ngram_join import ngram_join
from quarry.llm.passages import repeated_passages
from quarry.llm.quality import fit_quality, score_quality
from quarry.llm.search import search
from quarry.llm.toxicity import fit_from_labels, score_toxicity
from quarry.llm.url_rules import BLOCKED_WORDS, judge_urls, site_rule, word_rule
from quarry.sources.tables import read_table


def passage_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that a document with a smaller id already holds."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs overlap by 85 in 100."""
    return ngram_join(read_table(spark, tables_dir, "documents"), width=4, percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, also with words replaced."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode_tokens(encode_texts(docs, path), path).select(
        "doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document and every web page.

    A page's host, address suffix and declared language count as evidence; a
    document has its source as host. Either ``doc_id`` or ``page_id`` is set.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = fit_text_model(docs)
    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ")
    pages = read_table(spark, tables_dir, "pages").select(
        F.lit(None).cast("long").alias("doc_id"), "page_id", visible.alias("text"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.regexp_extract(host, r"\.([^.:]+)(:\d+)?$", 1), F.lit("")).alias("suffix"),
        F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1), F.lit("")).alias("declared"))
    none = F.lit(None).cast("string")
    rows = pages.unionByName(docs.select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("source").alias("host"),
        none.alias("suffix"), none.alias("declared")))
    return identify_languages(rows, model, F.col("text"), ["doc_id", "page_id"], F.col("host"), F.col("suffix"),
                              F.col("declared"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return score_toxicity(docs, fit_from_labels(docs, read_table(spark, tables_dir, "labels")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the crawl's site rules and by words in host names."""
    rules = [site_rule("allow", "org"), site_rule("block", "example.org", "/es/"),
             site_rule("block", "example.org", "/en/1"), site_rule("allow", "com", "/fr/"),
             site_rule("block", "com", "/de/"), *[word_rule("block", w) for w in BLOCKED_WORDS]]
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document resembles the good, harmless ones more than the corpus."""
    wanted = read_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return cross_entropy_difference(read_table(spark, tables_dir, "documents"), wanted)


def document_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every fiftieth document among all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return search(docs, docs.where("doc_id % 50 = 0").withColumnRenamed("doc_id", "query_id"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
