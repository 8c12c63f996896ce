from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.making import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.making import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 25)


def inputs(spark, folder, rows, labels=()):
    corpus = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, [None, "a", "b"][(doc_id or 0) % 3], None)
            for doc_id, text in rows
        ],
    )
    with_conflicting_columns(corpus).repartition(3).write.parquet(
        str(folder / "documents.parquet")
    )
    pq.write_table(
        make_arrow_table(StructType.fromDDL("doc_id long, quality int"), labels),
        folder / "labels.parquet",
    )
    benchmark_table = make_arrow_table(
        StructType.fromDDL("item_id long, text string"), [(1, BENCHMARK_ITEM)]
    )
    pq.write_table(benchmark_table, folder / "benchmark.parquet")
    return str(folder)


def read_stage_doc_ids(out_dir, stage):
    files = sorted(Path(out_dir, stage).glob("*.parquet"))
    return [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]


@pytest.fixture(scope="module")
def finished(at_scale, tmp_path_factory):
    clean_rows = [(n, generate_text(n, 60)) for n in range(100, 160)]
    low_quality_rows = [
        (n, generate_text(n, 60).replace(" ", "### ")) for n in range(200, 212)
    ]
    duplicate_and_leaked_rows = [
        (300, clean_rows[0][1]),
        (301, clean_rows[1][1].replace(" ", "\n")),
        (400, f"{generate_text(1, 40)} {BENCHMARK_ITEM} the end"),
    ]
    labels = [(n, 1) for n, _ in clean_rows[:30]] + [
        (n, 0) for n, _ in low_quality_rows[:6]
    ]
    input_dir = inputs(
        at_scale,
        tmp_path_factory.mktemp("in"),
        clean_rows
        + low_quality_rows
        + duplicate_and_leaked_rows
        + make_edge_case_rows(3000),
        labels,
    )
    out_dir = str(tmp_path_factory.mktemp("out"))
    return input_dir, out_dir, corpus_pipeline.run(at_scale, input_dir, out_dir)


def test_each_filter_stage_removes_only_expected_documents(finished):
    _, out_dir, _ = finished
    retained_ids = [*range(100, 160), 6, 50, 51, 51, None]
    for stage, ids_removed_later in [
        ("quality_rules", [50, 300, 301, 400]),
        ("simhash_near_dedup", [400]),
        ("benchmark_decontamination", []),
    ]:
        assert sorted(read_stage_doc_ids(out_dir, stage), key=str) == sorted(
            retained_ids + ids_removed_later, key=str
        )


def test_intermediate_stages_preserve_input_schema(spark, finished):
    input_dir, out_dir, _ = finished
    input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert spark.read.parquet(f"{out_dir}/{name}").schema == input_df.schema


def test_tokens_are_stored_in_mix_order(finished):
    _, out_dir, report = finished
    mixed_ids = read_stage_doc_ids(out_dir, "source_mix")
    assert len(mixed_ids) > len(set(mixed_ids)) and set(mixed_ids) <= set(
        read_stage_doc_ids(out_dir, "benchmark_decontamination")
    )
    assert [row.doc_id for row in report.sort("start").collect()] == mixed_ids


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, inputs(spark, tmp_path, [])).isEmpty()
