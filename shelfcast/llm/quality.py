"""Quality filtering: two fixed rules, then a decision list learned from labelled documents."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from shelfcast.llm.decision_list import DecisionList, learn_decision_list
from shelfcast.llm.documents import select_id_and_text, text_or_empty
from shelfcast.llm.text_stats import COUNTS, FEATURES, with_text_stats
from shelfcast.sources.storage import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_EXAMPLES = 20_000


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rejection rules from ``labels``, which has ``doc_id`` and a ``quality`` of 0 (bad) or 1 (good).

    At most ``max_examples`` labels are sampled by id hash and broadcast, and the features of their
    documents are collected to the driver. Documents that fail the fixed rules add no signal and are
    excluded, as are null ids, null labels and ids with conflicting labels. Duplicate rows count once.
    Unless both classes are present, the decision list is empty and rejects nothing.
    """
    texts = select_id_and_text(documents)
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    valid_labels = doc_labels.filter("quality = highest").join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    id_hash = xxhash64("doc_id")
    sample = materialize(
        valid_labels.orderBy(id_hash).limit(max_examples).select("doc_id", "quality")
    )

    eligible = _apply_quality_rules(
        texts.join(broadcast(sample), "doc_id"), DecisionList()
    ).filter("NOT base_failed")
    examples = eligible.select("row.doc_id", "row.quality", *FEATURES).distinct()
    rows = (
        examples.orderBy(id_hash, *FEATURES)
        .limit(max_examples)
        .select("quality", *FEATURES)
        .collect()
    )
    quality, *features = np.array(rows, float).reshape(-1, 1 + len(FEATURES)).T
    return learn_decision_list(dict(zip(FEATURES, features, strict=True)), quality == 0)


def evaluate_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, the text's ``COUNTS``, ``base_failed``, ``kept`` and ``rejected_by`` for each input row.

    ``base_failed`` is true if a text has under 10 words, or over 20% of its words in repeated n-grams. A
    document is ``kept`` if it passes both checks and matches no learned rule; ``rejected_by`` describes
    the first matching rule.

    Null text is treated as empty and therefore fails. Texts are never truncated. Null ids and duplicate
    rows are preserved, and extra columns are ignored. No shuffle is required.
    """
    return _apply_quality_rules(select_id_and_text(documents), rules).select(
        "row.doc_id", *COUNTS, "base_failed", "kept", "rejected_by"
    )


def drop_low_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, preserving all columns regardless of name."""
    return _apply_quality_rules(documents, rules).filter("kept").select("row.*")


def _apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return (
        with_text_stats(
            documents.select(struct("*").alias("row")), text_or_empty("row.text")
        )
        .withColumns({"base_failed": base_failed, "rejected_by": rules.rejected_by()})
        .withColumn("kept", ~col("base_failed") & col("rejected_by").isNull())
    )
