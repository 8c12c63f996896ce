"""Remove exact and near-duplicate lines across a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from shelfcast.llm.components import with_component
from shelfcast.llm.documents import evaluate_once, document_key, has_word, text_or_empty
from shelfcast.llm.line_buckets import find_shared_buckets
from shelfcast.llm.line_links import TILE_CHARS, find_verified_components
from shelfcast.llm.minhash import LineSimilarity
from shelfcast.operators.relational import sift
from shelfcast.session import dropping_spent_shuffles
from shelfcast.sources.storage import materialize

DEFAULT_SIMILARITY = LineSimilarity()


def dedup_lines(
    documents: DataFrame,
    similarity: LineSimilarity = DEFAULT_SIMILARITY,
    tile_chars: int = TILE_CHARS,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, the original ``n_lines`` and ``removed_lines`` for each input row.

    Texts are split on line feeds, and line numbers are zero-based. Two lines are linked if they share a
    MinHash band and their exact Jaccard similarity meets the threshold. Only the first line of each connected
    component is kept, ordered by ``doc_id`` (nulls last) and then by line number.

    Lines with no words are always kept, and null text is treated as empty. Lines are compared in full,
    including case and whitespace. Rows with the same id and text are treated as one document and each get the
    same result; other ties on id are broken by a hash of the text. Extra columns are ignored.
    """
    with dropping_spent_shuffles(documents.sparkSession):
        first_occurrences = _find_first_occurrences(
            _lines(documents), similarity, tile_chars
        )

    lines = col("lines")
    line_numbers = sequence(lit(0), size(lines) - 1)
    removed_numbers = array_except(
        F.filter(line_numbers, lambda n: has_word(lines[n])),
        coalesce("firsts", array()),
    )
    retained_lines = transform(
        array_except(line_numbers, "removed_lines"), lambda n: lines[n]
    )
    return (
        _select_key_and_text(documents)
        .join(first_occurrences, "key", "left")
        .select("key.doc_id", "firsts", evaluate_once(lines=split("text", "\n")))
        .select("doc_id", "lines", evaluate_once(removed_lines=removed_numbers))
        .select(
            "doc_id",
            concat_ws("\n", retained_lines).alias("text"),
            size(lines).alias("n_lines"),
            "removed_lines",
        )
    )


def _select_key_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(document_key().alias("key"), text_or_empty().alias("text"))


def _lines(documents: DataFrame) -> DataFrame:
    """Explode documents into lines that contain at least one word.

    ``line_id`` identifies a line's content; the shorter ``line_hash`` is only used for candidate generation.
    """
    lines = _select_key_and_text(documents).select(
        "key", posexplode(split("text", "\n")).alias("number", "line")
    )
    line_id = unhex(substring(sha2("line", 256), 1, 32))
    return lines.filter(has_word(col("line"))).withColumns(
        {"line_id": line_id, "line_hash": xxhash64("line")}
    )


def _find_first_occurrences(
    lines: DataFrame, similarity: LineSimilarity, tile_chars: int
) -> DataFrame:
    """Return each document ``key`` with ``firsts``, the numbers of its lines that come first in their component.

    Rescanning the corpus is cheaper than materializing its lines, so text is only shuffled for candidates.
    """
    occurrences = materialize(lines.select("key", "number", "line_id"))
    shared_buckets = find_shared_buckets(
        lines.select("line_hash", "line"), occurrences.count(), similarity
    )
    line_buckets = materialize(
        shared_buckets.groupBy("line_hash").agg(collect_set("bucket").alias("buckets"))
    )
    grouped_lines = sift(lines, line_buckets, ["line_hash"]).groupBy(
        "line_hash", "line_id", "line"
    )
    candidates = materialize(
        grouped_lines.agg(count("*").alias("copies")).join(line_buckets, "line_hash")
    )

    labeled = with_component(
        occurrences,
        find_verified_components(candidates, similarity, tile_chars),
        "line_id",
    )
    first_occurrences = (
        labeled.groupBy("component")
        .agg(F.min(struct("key", "number")).alias("first"))
        .select("first.*")
    )
    return materialize(
        first_occurrences.groupBy("key").agg(collect_list("number").alias("firsts"))
    )
