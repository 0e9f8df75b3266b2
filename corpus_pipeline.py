"""Clean a document corpus and check that it survives tokenisation.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the
columns of the documents table; the last one returns their token ids.  Between
stages the documents are written and read again, so a lost executor never repeats
an earlier stage.  Documents may have further columns of any name; all stages but the
last keep them.  Texts of any length are worked on whole, repeated rows are documents of
their own until near duplicates go, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import flipwise
from flipwise.llm import byte_bpe, decontamination, language_id, secret_ledger, shingle_join
from flipwise.session import output_dir

cloudpickle.register_pickle_by_value(flipwise)  # executors need not have the package

LEAST_SCORE = 0.5
OTHERS = "other_columns"


def narrowed(docs: DataFrame) -> DataFrame:
    """Id and text, and all other columns in one, so that no operator's columns can clash with them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias(OTHERS))


def widened(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of :func:`narrowed` with the columns of ``docs`` again."""
    return rows.select(*[F.col(c) if c == "text" else F.col(OTHERS)[c].alias(c) for c in docs.columns])


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language, null and empty texts among them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = language_id.identify(narrowed(docs), docs.select("lang", "text"), vocabulary)
    return widened(found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE)), docs)


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates; null and empty texts stay."""
    groups = shingle_join.near_duplicates(docs.select("doc_id", "text"))
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts stay."""
    found = decontamination.contaminated(docs.select("doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by the name of its kind; a null text stays null."""
    found = secret_ledger.scan_documents(narrowed(docs), output_dir(spark, "secret_ledger"))
    return widened(found.withColumn("text", secret_ledger.masked(F.col("text"), F.col("spans"))), docs)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts, and decode them again as proof that nothing was lost; a null text has no ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_bpe.encode_documents(docs.select("doc_id", "text"), vocabulary)
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return coded.select("doc_id", "token_ids", same.alias("lossless"))


STAGES = [
    ("language", identified),
    ("near duplicates", distinct),
    ("benchmark leaks", decontaminated),
    ("secrets", without_secrets),
    ("tokens", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = output_dir(spark, "corpus_" + name.replace(" ", "_"))
        kept = stage(spark, docs, folder)
        kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return docs
