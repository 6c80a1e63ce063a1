"""Cleans a corpus in stages; each stage's output is written and read again as the next one's input.

``run(spark, folder)`` applies ``STAGES`` to the folder's documents. A stage is
(name, function of (spark, docs, folder)). All but the last return the columns
of documents; the last returns packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.near_copies import near_copies
from larkspur.llm.packing import pack
from larkspur.llm.quality_model import keep_good
from larkspur.llm.quality_rules import keep_clean
from larkspur.llm.queries import quality_model
from larkspur.llm.repeats import remove_repeats
from larkspur.llm.staging import staged
from larkspur.llm.tokens import tokenizer_file
from larkspur.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the line rules, without the lines that fail them."""
    return keep_clean(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the folder's labels, predicts to be good."""
    return keep_good(docs, quality_model(spark, folder))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id; rows without doc_id stay.

    Rows that share a doc_id are documents of their own unless their texts are near copies.
    """
    named = docs.where("doc_id is not null").withColumn("row", F.xxhash64("doc_id", "text"))
    found = near_copies(named.select(F.col("row").alias("doc_id"), "text"), words=5, percent=80)
    found = found.select(F.col("doc_id").alias("row"), "component_id").distinct()
    members = named.select("row", "doc_id").distinct().join(found, "row")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    left = named.join(first, "row", "left_semi").dropDuplicates(["row"]).select(docs.columns)
    return left.union(docs.where("doc_id is null"))


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 50 bytes or more that earlier documents hold; characters cut in two go whole."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = remove_repeats(docs, length=50, carried=tuple(others), whole_characters=True)
    left = left.select("doc_id", F.col("kept").cast("string").alias("text"), *(f"rest.{c}" for c in others))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 1,024 token ids, one row per piece of a document."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
