"""The training-data operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.benchmark_overlap import find_test_passages
from tidewater.llm.mixing import mix_sources
from tidewater.llm.ngram_join import similar_documents
from tidewater.llm.packing import pack_documents
from tidewater.llm.phrases import mine_phrases
from tidewater.llm.quality_rules import judge_documents
from tidewater.llm.ranked_search import search_documents
from tidewater.llm.secret_scan import report_secrets
from tidewater.llm.token_counts import count_section_tokens
from tidewater.llm.toxicity import toxic_documents
from tidewater.llm.vector_join import similar_vectors
from tidewater.llm.web_archive import archived_pages
from tidewater.llm.workspace import Workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Token-like strings in the documents, and which of them are secrets."""
    return report_secrets(_table(spark, folder, "documents"), Workspace(spark, "secret-scan"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents packed into training sequences of three permitted lengths."""
    return pack_documents(_table(spark, folder, "documents"))


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of each document."""
    return count_section_tokens(_table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are copies or near copies by their word shingles."""
    return similar_documents(_table(spark, folder, "documents"), Workspace(spark, "ngram-join"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of the documents."""
    return judge_documents(_table(spark, folder, "documents"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal embeddings within each label."""
    return similar_vectors(_table(spark, folder, "embeddings"), Workspace(spark, "vector-join"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a weighted mix of sources takes from each document."""
    return mix_sources(_table(spark, folder, "documents"), Workspace(spark, "mixing"))


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """The pages written to WARC archives and read back."""
    return archived_pages(_table(spark, folder, "pages"), Workspace(spark, "web-archive"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the documents, by models trained on the labelled ones."""
    labels = _table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxic_documents(_table(spark, folder, "documents"), labels)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in windows shared with benchmark items, and a digest of those items."""
    found = find_test_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), Workspace(spark, "benchmark-overlap"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), *items, (n_hit > 0).alias("contaminated"), "longest")


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words keep company most."""
    return mine_phrases(_table(spark, folder, "documents"), Workspace(spark, "phrases"))


def item_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), Workspace(spark, "ranked-search"))
