"""The corpus pipeline: documents are filtered, deduplicated, cleared of secrets, mixed and packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.mixing import mix_sources
from tidewater.llm.ngram_join import similar_documents
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality_rules import keep_good_documents
from tidewater.llm.secret_scan import redact_documents
from tidewater.llm.workspace import Workspace

BROADCAST_IDS = 2_000_000


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good_documents(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = similar_documents(docs, Workspace(spark, "ngram-join"))
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    few = copies.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(copies) if few else copies, "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in the texts and renew their lengths."""
    return redact_documents(docs, Workspace(spark, "secret-scan")).withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources come near their target weights."""
    mix = mix_sources(docs, Workspace(spark, "mixing")).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    copies = F.explode(F.array_repeat(F.lit(1), F.col("_copies")))
    return docs.join(mix.where("_copies > 0"), "doc_id").select(*docs.columns, copies.alias("_copy")).drop("_copy")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("n-gram Jaccard join", one_of_each_group),
    ("secret scans", without_secrets),
    ("mixing sources", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``sf_dir``; each result is written and read again."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for at, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, sf_dir), f"stage-{at}")
    return docs
