"""Shared helpers for document operators: tokenization, document keys and row packing."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    inline,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    row_number,
    split,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# All fields are nullable to match keys read back from Parquet. If the key types differ, a join casts one side
# and reshuffles it even though it is already partitioned by the key.
_KEY_TYPE = "struct<no_id: boolean, doc_id: long, content: long>"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return the words in ``text``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_words(text: Column) -> Column:
    """Tokenize like ``extract_words`` with its default pattern, but faster: a single-character split needs no regex."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def has_word(text: Column) -> Column:
    """Check whether ``text`` contains a word. Unlike a regex match, this avoids decoding the text."""
    return ltrim(text, lit(string.whitespace)) != ""


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by the empty string, and ``extra_cols``."""
    return documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def document_key(*extra_cols: str) -> Column:
    """Build a join key from a document's id and text that is safe for null and duplicate ids.

    Keys sort by ``doc_id`` (nulls last), then by a hash of the text and ``extra_cols``.
    """
    doc_id = col("doc_id").cast("long")
    return struct(doc_id.isNull(), doc_id, xxhash64(text_or_empty(), *extra_cols)).cast(
        _KEY_TYPE
    )


def pack_rows(documents: DataFrame, key: Column) -> DataFrame:
    """Return ``key`` and a ``row`` struct of all input columns, which avoids column name collisions."""
    return documents.select(key.alias("key"), struct("*").alias("row"))


def pack_unique_rows(documents: DataFrame, key: Column) -> DataFrame:
    """Apply ``pack_rows`` and deduplicate by key, keeping the row that sorts first as a string, ignoring ``text``."""
    window = Window.partitionBy("key").orderBy(
        col("row").dropFields("text").cast("string")
    )
    return (
        pack_rows(documents, key)
        .withColumn("copy", row_number().over(window))
        .filter("copy = 1")
        .drop("copy")
    )


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive column expressions so that each is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter that references it. A generator
    acts as an optimization barrier, even if it produces only one row.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often it is referenced."""
    return transform(array(value), func)[0]
