import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast.llm import mixing, queries
from shelfcast.llm.mixing import assign_cyclic_weights, apply_mix, plan_mix
from shelfcast.llm.splitting_tree import assign_shards, sample_hypergeometric
from shelfcast.sources.storage import materialize
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    documents,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from tests.making import make_df


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            s: (sum(sizes.values()) - sum(capped.values()))
            * w
            / sum(uncapped_weights.values())
            for s, w in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 3.0 * sizes[source]
                for source in uncapped_weights
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(report, rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = reference_targets(sizes)
    report_rows = report.collect()
    assert Counter(
        (row.doc_id, row.size, row.source) for row in report_rows
    ) == Counter((doc_id, len(words(text)), source) for doc_id, text, source in rows)
    for row in report_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.size * row.copies and row.copies <= 3
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        epochs = targets[source] / max(sizes[source], 1)
        assert {row.copies for row in source_rows if row.size} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }


@pytest.fixture(scope="module")
def skewed_rows():
    """A skewed corpus: one source has most of the rows, two reach the upsampling cap, and one has no words."""
    rng = random.Random(0)
    sources = ["B"] * 700 + ["a"] * 150 + [None] * 120 + ["A"] * 25 + ["é"] * 5
    return [
        (n, "w " * rng.randint(1, 30), source) for n, source in enumerate(sources)
    ] + [(-1, "", "🌿")]


def test_sample_sources_meet_targets_within_one_percent(spark, medium_dir):
    report = materialize(queries.source_mix(spark, medium_dir))
    assert_meets_targets(
        report, read_table_rows(medium_dir, "documents", "doc_id", "text", "source")
    )
    for _, target, sampled_words in (
        report.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_words == pytest.approx(target, rel=0.01)


def test_mix_redistributes_capped_shortfall_regardless_of_partitioning(
    spark, at_scale, skewed_rows
):
    def build_report(session, rows):
        corpus = documents(session, rows, ", source string")
        return plan_mix(
            corpus,
            assign_cyclic_weights(corpus, (5, 2, 1)),
            block_words=40,
            blocks_per_shard=70,
        ).report()

    assert_meets_targets(
        report := materialize(build_report(spark, skewed_rows)), skewed_rows
    )
    assert_rows_equal(build_report(at_scale, skewed_rows[::-1]), report)


def test_shards_are_balanced_mixed_and_shuffled_when_sources_share_urns(
    spark, skewed_rows, monkeypatch
):
    monkeypatch.setattr(mixing, "_URNS", 2)
    corpus = documents(spark, skewed_rows, ", source string")
    weights = make_df(
        spark,
        "source string, weight double",
        [("B", 1), ("a", 1), (None, 2), (None, 1), ("A", None)],
    )
    mix = plan_mix(corpus, weights, share=0.5, block_words=20, blocks_per_shard=100)
    placements = mix.placements.join(mix.documents, "key").sort("shard", "position")
    placements = placements.select(
        "shard", "position", "key.doc_id", "size", "source.name"
    ).toPandas()

    assert set(placements.name) == {"B", "a", None}
    assert [row.doc_id for row in apply_mix(corpus, mix).collect()] == list(
        placements.doc_id
    )
    *full_shards, _ = (shard for _, shard in placements.groupby("shard"))
    assert len(full_shards) == 3
    for shard in full_shards:
        assert list(shard.position) == list(range(len(shard)))
        assert shard["size"].sum() == pytest.approx(2000, rel=0.15)
        assert shard["size"][shard.name.isna()].sum() == pytest.approx(1000, rel=0.3)
        assert abs(shard.position.corr(shard.doc_id)) < 0.3


def test_mix_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (doc_id, text, None if doc_id in (None, 51) else "web")
        for doc_id, text in make_edge_case_rows(3000)
    ]
    corpus = with_conflicting_columns(documents(spark, rows, ", source string"))
    mix = plan_mix(corpus, assign_cyclic_weights(corpus, (5, 2, 1)))
    assert_meets_targets(mix.report(), set(rows))
    mixed_df = apply_mix(corpus, mix)
    assert mixed_df.columns == corpus.columns
    assert (
        sum(len(words(row.text)) for row in mixed_df.collect())
        == mix.report().agg(F.sum("taken")).first()[0]
    )


@pytest.mark.parametrize("per_shard", [3, 100, 5000])
def test_splitting_tree_assigns_each_item_once_and_fills_shards_exactly(
    spark, per_shard
):
    sizes = {1: 700, 2: 299, 3: 1, 4: 0}
    assignments = assign_shards(
        make_df(spark, "urn long, size long", sizes.items()), per_shard
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (urn, i) for urn, size in sizes.items() for i in range(size)
    ]
    assert sorted(row.shard for row in assignments) == [
        i // per_shard for i in range(1000)
    ]


@pytest.mark.parametrize(
    ("balls", "marked", "draws"),
    [(20, 7, 12), (10, 9, 8), (5, 0, 3), (5, 5, 5), (900, 300, 450)],
)
def test_samples_follow_hypergeometric_distribution(spark, balls, marked, draws):
    sample_col = sample_hypergeometric(
        *(lit(n).cast("long") for n in (balls, marked, draws)), col("id")
    )
    observed_counts = Counter(
        successes for (successes,) in spark.range(8000).select(sample_col).collect()
    )
    for successes in range(draws + 1):
        probability = (
            math.comb(marked, successes)
            * math.comb(balls - marked, draws - successes)
            / math.comb(balls, draws)
        )
        assert abs(observed_counts[successes] - 8000 * probability) <= (
            4.5 * math.sqrt(8000 * probability) + 1 if 0 < probability < 1 else 0
        )
