"""Convert raw documents to training tokens: ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``.

The input folder contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage consumes
the previous stage's output, and all but the last preserve the input columns, regardless of their names.
Every stage processes texts of any length without truncation and returns empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.mixing import assign_cyclic_weights, apply_mix, plan_mix
from shelfcast.llm.quality import drop_low_quality, learn_quality_rules
from shelfcast.llm.queries import END_ID, SOURCE_WEIGHTS, read_table
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.token_store import read_token_store, write_token_store
from shelfcast.session import build_session, dropping_spent_shuffles
from shelfcast.sources.storage import join_path, new_workspace_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the fixed or learned per-row quality rules, including null and empty texts."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) per SimHash group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and short texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled zero to three times with its original id.

    Null is treated as a separate source, texts without words are dropped, and duplicate rows count once.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write each row's token ids, treating null text as empty, and return per-row metadata from the store.

    Rows are written in file order, because sorting by id would undo the source mix.
    """
    store = store or new_workspace_path(spark)
    write_token_store(docs, store, END_ID, in_file_order=True)
    return read_token_store(spark, store, with_ids=False)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result under its stage name in ``out_dir``, a new folder."""
    out_dir = out_dir or new_workspace_path(spark)

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(join_path(out_dir, name))
        return spark.read.parquet(join_path(out_dir, name))

    docs = read_table(spark, sf_dir, "documents")
    *document_stages, (token_stage_name, token_stage) = STAGES
    with dropping_spent_shuffles(spark):
        for name, stage in document_stages:
            docs = write_and_reload(stage(spark, docs, sf_dir), name)
        return write_and_reload(
            token_stage(spark, docs, sf_dir, join_path(out_dir, token_stage_name)),
            "token_report",
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    report = run(build_session(), arguments.input_folder, arguments.output_folder)
    report.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
