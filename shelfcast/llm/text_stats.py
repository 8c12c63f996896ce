"""Text statistics for quality filtering, implemented as Spark expressions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from shelfcast.llm.documents import (
    evaluate_once,
    has_word,
    let,
    split_words,
    extract_words,
)

REPEAT_WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features available to rules besides ``n_words``, as (numerator, denominator). A zero denominator gives 0.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}
FEATURES = (*_RATIOS, "n_words")


def with_text_stats(rows: DataFrame, text: Column) -> DataFrame:
    """Add the ``COUNTS`` and ``FEATURES`` columns for a non-null text, in time roughly linear in its length.

    - ``word_chars``: code points in words.
    - ``n_symbols``: characters in the set ``#*$%&|<>``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence.
    """
    words, lines, hashes, ngram_keys, non_lowercase = map(
        col, ("_words", "_lines", "_hashes", "_runs", "_unusual")
    )
    chars = concat_ws("", words)
    # A lambda disables codegen for its entire generator, so lambda-free expressions get a separate generator.
    codegen_columns = evaluate_once(
        _unusual=_keep_matching_chars(chars, r"\P{Ll}"),
        _word_chars=length(chars),
        _n_distinct=size(array_distinct(words)),
    )
    tokenized = (
        rows.select("*", evaluate_once(_words=split_words(text)))
        .select("*", codegen_columns)
        .select(
            "*",
            evaluate_once(
                _hashes=_run_hashes(words), _lines=F.filter(split(text, "\n"), has_word)
            ),
        )
        .withColumn("_runs", _sorted_ngram_keys(hashes))
    )
    counts = {
        "n_words": size(words),
        "n_distinct_words": col("_n_distinct"),
        "word_chars": col("_word_chars"),
        "n_symbols": length(_keep_matching_chars(non_lowercase, "[#*$%&|<>]")),
        "n_capitals": length(_keep_matching_chars(non_lowercase, r"\p{Lu}")),
        "n_non_letters": length(_keep_matching_chars(non_lowercase, r"\P{L}")),
        "n_lines": size(lines),
        "n_dup_lines": _count_duplicates(lines),
        "n_repeat_words": _count_repeated_words(words, ngram_keys),
    }
    with_counts = tokenized.select(
        *rows.columns,
        evaluate_once(**{name: n.cast("long") for name, n in counts.items()}),
    )
    return with_counts.withColumns(
        {
            name: coalesce(try_divide(num, denom), lit(0.0))
            for name, (num, denom) in _RATIOS.items()
        }
    )


def _keep_matching_chars(text: Column, kind: str) -> Column:
    return concat_ws("", extract_words(text, f"{kind}+"))


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _run_hashes(words: Column) -> Column:
    """Compute a 32-bit hash for each n-gram of ``REPEAT_WINDOW`` words by combining per-word hashes."""

    def hash_ngrams(hashes: Column) -> Column:
        def hash_ngram(first_hash: Column, start: Column) -> Column:
            shifted_hashes = (
                shiftleft(get(hashes, start + offset), offset)
                for offset in range(1, REPEAT_WINDOW)
            )
            return reduce(lambda acc, x: acc.bitwiseXOR(x), shifted_hashes, first_hash)

        return transform(
            F.slice(hashes, 1, greatest(size(hashes) - REPEAT_WINDOW + 1, lit(0))),
            hash_ngram,
        )

    return let(transform(words, lambda word: F.hash(word)), hash_ngrams)


def _sorted_ngram_keys(hashes: Column) -> Column:
    """Return sorted ``hash << 32 | start`` keys, or skip the sort and return an empty array if no hash repeats."""
    packed_keys = transform(
        hashes, lambda value, start: shiftleft(value.cast("long"), 32).bitwiseOR(start)
    )
    return when(_count_duplicates(hashes) > 0, sort_array(packed_keys)).otherwise(
        array()
    )


def _filter_duplicate_keys(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the items of a sorted array that have the same ``key`` as an adjacent item."""

    def has_duplicate_key(item: Column, index: Column) -> Column:
        return (key(item) == key(get(sorted_items, index - 1))) | (
            key(item) == key(get(sorted_items, index + 1))
        )

    return F.filter(sorted_items, has_duplicate_key)


def _count_repeated_words(words: Column, ngram_keys: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Only n-grams with matching hashes are compared by text, which keeps the count exact at low cost.
    """

    def decode_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(text.alias("text"), start.alias("start"))

    def add_coverage(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW
        return struct(
            (acc["words"] + end - greatest(start, acc["end"])).alias("words"),
            end.alias("end"),
        )

    candidates = sort_array(
        transform(
            _filter_duplicate_keys(ngram_keys, lambda key: shiftright(key, 32)),
            decode_ngram,
        )
    )
    starts = sort_array(
        let(
            candidates,
            lambda ngrams: _filter_duplicate_keys(ngrams, lambda ngram: ngram["text"]),
        )["start"]
    )
    return aggregate(
        starts, struct(lit(0).alias("words"), lit(0).alias("end")), add_coverage
    )["words"]
