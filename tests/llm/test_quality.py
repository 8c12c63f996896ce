import random
import unicodedata
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, transform

from shelfcast.llm import queries, text_stats
from shelfcast.llm.decision_list import Condition, DecisionList, learn_decision_list
from shelfcast.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from tests.making import make_df


def reference_statistics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(tokens) < 10 or 100 * n_repeated_words > 20 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def test_statistics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "\n", "c\r\n", "#"], k=n)) for n in range(120)
    ]
    boundary_texts = [f"a b c d e {generate_text(1, n)} a b c d e" for n in (39, 40)]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*random_texts, *boundary_texts, "ha " * 50_000], start=100),
    ]
    quality_df = evaluate_quality(
        with_conflicting_columns(documents(spark, rows)), DecisionList()
    )
    assert_rows_equal(
        quality_df,
        [
            (*stats, not stats[-1], None)
            for stats in (reference_statistics(*row) for row in rows)
        ],
    )


def test_repetition_counts_are_exact_when_all_hashes_collide(spark, monkeypatch):
    original_run_hashes = text_stats._run_hashes
    monkeypatch.setattr(
        text_stats,
        "_run_hashes",
        lambda tokens: transform(original_run_hashes(tokens), lambda _: lit(-1)),
    )
    repetitive_text = (
        f"{generate_text(2, 7)} {generate_text(3, 40)} {generate_text(2, 7)}"
    )
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 200),
                repetitive_text,
                "a b c d a b c d",
            ]
        )
    )
    quality_df = evaluate_quality(documents(spark, rows), DecisionList()).drop(
        "kept", "rejected_by"
    )
    assert_rows_equal(quality_df, [reference_statistics(*row) for row in rows])


def test_uppercase_non_letter_and_distinct_word_ratios_match_reference(spark):
    def compute_ratios(doc_id, text):
        tokens = words(text)
        categories = [unicodedata.category(character) for character in "".join(tokens)]
        n_uppercase = categories.count("Lu")
        n_non_letters = sum(category[0] != "L" for category in categories)
        return (
            doc_id,
            n_uppercase / max(len(categories), 1),
            n_non_letters / max(len(categories), 1),
            len(set(tokens)) / max(len(tokens), 1),
        )

    rows = list(enumerate(EDGE_CASE_TEXTS[1:]))
    stats_df = text_stats.with_text_stats(documents(spark, rows), col("text"))
    ratios_df = stats_df.select(
        "doc_id", "capital_share", "non_letter_share", "distinct_word_share"
    )
    assert_rows_equal(ratios_df, [compute_ratios(*row) for row in rows])


def test_query_reports_statistics_for_every_sample_document(spark, small_dir):
    quality_df = queries.quality_rules(spark, small_dir).drop("kept", "rejected_by")
    assert_rows_equal(
        quality_df,
        [
            reference_statistics(*row)
            for row in read_table_rows(small_dir, "documents", "doc_id", "text")
        ],
    )


def test_learned_rules_generalize_to_holdout_set(spark, medium_dir):
    corpus, labels_df = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    is_train = F.hash("doc_id") > 0
    rules = learn_quality_rules(corpus, labels_df.filter(is_train))
    holdout_df = (
        evaluate_quality(corpus, rules)
        .join(labels_df.filter(~is_train), "doc_id")
        .filter("NOT base_failed")
    )
    pass_rate_by_label = dict(
        holdout_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.97 and pass_rate_by_label[0] < 0.15


def test_recovers_ground_truth_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    should_reject = (features["a"] > 0.8) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    model = learn_decision_list(features, should_reject ^ (rng.random(6000) < 0.02))
    rules = [
        {
            (condition.feature, condition.above, round(condition.threshold, 1))
            for condition in rule
        }
        for rule in model.rules
    ]
    assert rules == [{("a", True, 0.8)}, {("b", False, 0.3), ("c", True, 0.6)}]


def test_rejected_by_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("a", True, 1), Condition("b", False, 0)),
            (Condition("a", True, 0),),
        )
    )
    result_df = make_df(
        spark, "a double, b double", [(2, 0), (2, 1), (0, 0)]
    ).withColumn("why", rules.rejected_by())
    assert_rows_equal(
        result_df, [(2, 0, "a > 1 and b <= 0"), (2, 1, "a > 0"), (0, 0, None)]
    )


def test_training_ignores_invalid_labels_and_respects_max_examples(spark):
    corpus = documents(
        spark,
        [
            (n, generate_text(n, 30).upper() if n < 10 else generate_text(n, 30))
            for n in range(30)
        ]
        * 2,
    )
    valid_labels = [(n, int(n >= 10)) for n in range(30)]
    invalid_labels = [(None, 0), (11, None), (99, 0)]
    ((condition,),) = learn_quality_rules(
        with_conflicting_columns(corpus),
        make_labels_df(spark, valid_labels * 2 + invalid_labels),
    ).rules
    assert (condition.feature, condition.above) == ("capital_share", True)
    assert (
        learn_quality_rules(
            corpus, make_labels_df(spark, valid_labels + [(n, 1) for n in range(10)])
        )
        == DecisionList()
    )
    assert (
        learn_quality_rules(corpus, make_labels_df(spark, valid_labels), max_examples=2)
        == DecisionList()
    )
    assert learn_quality_rules(corpus, make_labels_df(spark, [])) == DecisionList()


def test_filter_preserves_columns_and_computes_each_statistic_once(spark):
    corpus = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    filtered_df = drop_low_quality(
        corpus, DecisionList(((Condition("n_words", True, 100),),))
    )
    assert filtered_df.columns == corpus.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "kept"),
        [(doc_id, "extra") for doc_id in (50, 50, 51, 51, None)],
    )
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    sort_exprs = ["sort_array(transform(_hashes", "sort_array(transform(filter"]
    expected_exprs = ["regexp_replace(", "hash(lambda", *sort_exprs, "aggregate("]
    assert {expr: plan.count(expr) for expr in expected_exprs} == dict.fromkeys(
        expected_exprs, 1
    )
