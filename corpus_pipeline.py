"""Prepare a document table for language-model training, stage by stage.

Each stage takes the documents that its predecessor kept, stored as Parquet,
and decides on all of them. The last stage returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encode_texts
from quarry.llm.contamination import contaminated
from quarry.llm.language_id import fit_text_model, identify_languages
from quarry.llm.ngram_join import ngram_join
from quarry.llm.passages import remove_passages, repeated_passages
from quarry.session import new_run_dir
from quarry.sources.tables import read_table


#: Number of a row, by which stages decide: ids may be missing or repeated.
ROW = "__row"


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, stored so that every read has the
    same. Rows keep the number that an earlier stage gave them."""
    if ROW in docs.columns:
        return docs
    path = f"{new_run_dir(spark, 'corpus')}/numbered"
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language stays unclear, such as texts without letters.
    Where no row names a language, nothing can be told apart and all stay."""
    docs = numbered(spark, docs)
    model = fit_text_model(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs, model, F.col("text"), [ROW], F.col("source"))
    return docs.join(found.where("not accepted").select(ROW), ROW, "left_anti").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates (80 in 100 five-word runs
    shared): the one with the smallest id, or any where none has an id."""
    docs = numbered(spark, docs)
    groups = ngram_join(docs, id_column=ROW).select(ROW, "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    kept = docs.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(first.alias(ROW))
    return docs.join(kept, ROW, "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages that an earlier row holds; ``n_chars`` follows the text."""
    docs = numbered(spark, docs)
    cut = remove_passages(docs, repeated_passages(docs, id_column=ROW), id_column=ROW)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark."""
    docs = numbered(spark, docs)
    leaks = contaminated(docs, read_table(spark, tables_dir, "benchmark"), id_column=ROW).select(ROW).distinct()
    return docs.join(leaks, ROW, "left_anti").select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with its id, language and source."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_texts(docs.select("doc_id", "text", "lang", "source"), path)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
