"""Predefined queries that each run one operator, with production settings, on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from shelfcast.llm.decontamination import find_leaks
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.line_dedup import dedup_lines
from shelfcast.llm.mixing import assign_cyclic_weights, plan_mix
from shelfcast.llm.quality import evaluate_quality, learn_quality_rules
from shelfcast.llm.simhash import near_duplicate_groups
from shelfcast.llm.token_counts import count_tokens, flag_over_limit
from shelfcast.llm.token_store import read_token_store, write_token_store
from shelfcast.llm.warc_reader import read_warc, resolve_revisits
from shelfcast.llm.warc_writer import write_warc
from shelfcast.sources.storage import join_path, new_workspace_path

END_ID = 2
CONTEXT_TOKENS = 512
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store in ascending ``doc_id`` order, then read back their metadata."""
    store_path = out_dir or new_workspace_path(spark)
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    write_token_store(
        read_table(spark, data_dir, "documents").orderBy(*sort_keys), store_path, END_ID
    )
    return read_token_store(spark, store_path, with_ids=False)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    return flag_over_limit(
        count_tokens(read_table(spark, data_dir, "documents")), CONTEXT_TOKENS
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license notices."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and evaluate the fixed rules and those learned from the labels."""
    documents = read_table(spark, data_dir, "documents")
    return evaluate_quality(
        documents, learn_quality_rules(documents, read_table(spark, data_dir, "labels"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a source mix weighted by ``SOURCE_WEIGHTS``."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).report()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back the record metadata for each page."""
    archive_dir = out_dir or new_workspace_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(read_warc(spark, archive_dir, with_payload=False))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
