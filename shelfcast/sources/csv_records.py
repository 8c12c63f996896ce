"""Parallel CSV reader that behaves the same at any file size and never drops a record.

Spark's built-in reader cannot both split a file and support multiline quoted fields, and an unbalanced
quote makes it consume the following records. This reader splits files at any line feed. Almost every
line is a complete record and is parsed directly into typed Parquet in the checkpoint directory. The
remaining unparsed (*loose*) lines are then reassembled into multiline records. Any lines that still
cannot be parsed are reported individually as malformed. Files must have a header row.
"""

import csv
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
)

from shelfcast import schemas
from shelfcast.errors import InvalidInputError
from shelfcast.functions.text import (
    closes_csv_record,
    is_csv_record,
    opens_csv_record,
    split_csv_record,
)
from shelfcast.sources.storage import (
    COMPACT_PARQUET_OPTIONS,
    materialize,
    create_empty_df,
)

# A quote left open for more lines than this is treated as unbalanced, which limits how many lines a task concatenates.
MAX_RECORD_LINES = 10_000

_TILE_LINES = 100 * MAX_RECORD_LINES
_POSITION_COLUMNS = ["file", "line_number"]

# Converts a record's array of fields into named, typed columns.
Converter = Callable[[Column], list[Column]]


class ParsedExport(NamedTuple):
    """A table's valid records and malformed lines. ``broken`` is ``None`` if all lines are known to be valid."""

    rows: DataFrame
    broken: DataFrame | None

    def broken_lines(self) -> DataFrame:
        """Return each malformed ``line`` with its ``file`` and ``line_number``."""
        return (
            create_empty_df(self.rows.sparkSession, schemas.MALFORMED_LINES)
            if self.broken is None
            else self.broken
        )


class CsvTable:
    """A CSV file or a directory of files with the same header. Accepts LF or CRLF endings and skips blank lines."""

    def __init__(self, spark: SparkSession, path: str):
        self._lines = spark.read.text(path, lineSep="\n")
        header_row = (
            self._lines.select(_strip_carriage_return(col("value")).alias("line"))
            .filter("line != ''")
            .first()
        )
        self.columns: list[str] = (
            next(csv.reader([header_row.line.partition("\r")[0]])) if header_row else []
        )

    def read(self, converter: Converter) -> ParsedExport:
        """Parse the table. Fails if a file does not start with the header, rather than fill the wrong columns."""
        return self._read(converter, all_loose=False) or self._read(
            converter, all_loose=True
        )

    def _read(self, converter: Converter, all_loose: bool) -> ParsedExport | None:
        """Parse the table, or return ``None`` if a line parsed as a record is actually inside a quoted field.

        That line's raw text is needed for reassembly, so the caller retries with ``all_loose=True``.
        """
        staged_df = materialize(
            self._parse_lines(converter, all_loose), **COMPACT_PARQUET_OPTIONS
        )
        parsed_df = staged_df.filter(isnotnull("row")).select("row.*")
        split_stats_df = staged_df.groupBy("file", "split").agg(
            F.min("serial").alias("first_serial"),
            count("*").alias("lines"),
            count_if(~col("blank") & ~col("header") & isnotnull("line")).alias(
                "loose_lines"
            ),
            F.min(when(~col("blank"), col("serial"))).alias("first_filled"),
            F.min(when(col("header"), col("serial"))).alias("first_header"),
        )
        has_invalid_header = (col("split") == 0) & ~col("first_filled").eqNullSafe(
            col("first_header")
        )
        unparsed_count, invalid_file = split_stats_df.agg(
            F.sum("loose_lines"), F.min(when(has_invalid_header, col("file")))
        ).first()
        if invalid_file:
            raise InvalidInputError(
                f"{invalid_file} does not start with the header {','.join(self.columns)}"
            )
        if not unparsed_count:
            return ParsedExport(parsed_df, None)

        unparsed_df = materialize(
            _with_line_numbers(staged_df.filter(isnotnull("line")), split_stats_df)
        )
        spans_df = materialize(self._quoted_spans(unparsed_df))
        if not spans_df.filter("lacks_lines").isEmpty():
            return None
        reassembled_df = materialize(self._mend(unparsed_df, spans_df, converter))
        return ParsedExport(
            parsed_df.union(reassembled_df.filter(isnotnull("row")).select("row.*")),
            reassembled_df.filter(isnull("row")).select(*schemas.MALFORMED_LINES.names),
        )

    def _parse_lines(self, converter: Converter, all_loose: bool) -> DataFrame:
        record, fields = col("record"), col("fields")
        is_blank = record == ""
        is_header = fields == lit(self.columns)
        has_valid_quotes = ~record.contains('"') | is_csv_record(record)
        is_complete = (
            lit(not all_loose)
            & (size(fields) == len(self.columns))
            & has_valid_quotes
            & ~is_header
            & ~is_blank
        )
        return (
            self._lines.select(
                col("_metadata.file_path").alias("file"),
                col("_metadata.file_block_start").alias("split"),
                monotonically_increasing_id().alias("serial"),
                "value",
                _strip_carriage_return(col("value")).alias("record"),
            )
            .withColumn("fields", split_csv_record(record))
            .withColumns({"blank": is_blank, "header": is_header, "whole": is_complete})
            .withColumn("row", when(col("whole"), struct(*converter(fields))))
            .withColumn("line", when(~col("whole"), col("value")))
            .select("file", "split", "serial", "blank", "header", "row", "line")
        )

    def _quoted_spans(self, unparsed_df: DataFrame) -> DataFrame:
        """Find candidate multiline records and concatenate each into a single ``line`` value.

        A span runs from a line that opens a quote to the next line with an odd quote count, if that line
        closes it. If the span contains complete records and both boundary lines also have the expected
        field count, the quotes are treated as unrelated and the span is dropped. Any other span that
        contains already parsed lines is flagged with ``lacks_lines``.
        """
        line_number = col("line_number")
        record = _strip_carriage_return(col("line"))
        has_all_fields = size(split(record, ",")) == len(self.columns)
        span_end = struct(
            line_number.alias("last"),
            closes_csv_record(record).alias("closes"),
            has_all_fields.alias("full"),
        )
        line_bucket = floor(line_number / _TILE_LINES)
        overlapping_buckets = sequence(
            floor((line_number - MAX_RECORD_LINES) / _TILE_LINES), line_bucket
        )
        span_bounds_df = (
            unparsed_df.filter(regexp_count("line", lit('"')) % 2 == 1)
            .withColumn("tile", explode(overlapping_buckets))
            .withColumn(
                "end",
                lead(span_end).over(
                    Window.partitionBy("file", "tile").orderBy(line_number)
                ),
            )
            .filter(
                (col("tile") == line_bucket)
                & opens_csv_record(record)
                & col("end.closes")
            )
            .select(
                "file",
                line_number.alias("first"),
                "end.last",
                (has_all_fields & col("end.full")).alias("full_ends"),
            )
            .filter(col("last") - col("first") < MAX_RECORD_LINES)
        )
        span_text = array_join(
            sort_array(collect_list(struct(line_number, "line")))["line"], "\n"
        )
        return (
            span_bounds_df.withColumn("line_number", explode(sequence("first", "last")))
            .join(unparsed_df.hint("merge"), _POSITION_COLUMNS)
            .groupBy("file", "first", "last", "full_ends")
            .agg(
                span_text.alias("line"),
                (count("*") <= col("last") - col("first")).alias("lacks_lines"),
                bool_or(is_csv_record(record, len(self.columns))).alias(
                    "holds_records"
                ),
            )
            .filter("NOT (full_ends AND (lacks_lines OR holds_records))")
        )

    def _mend(
        self, unparsed_df: DataFrame, spans_df: DataFrame, converter: Converter
    ) -> DataFrame:
        """Parse each valid span and each remaining line into a typed ``row``, which is null if malformed.

        A standalone line may contain quotes inside an unquoted field, as in ``12" pizza``.
        """
        record = _strip_carriage_return(col("line"))
        valid_spans_df = _drop_overlapping_spans(
            spans_df.filter(is_csv_record(record, len(self.columns)))
        )
        span_lines_df = valid_spans_df.select(
            "file", explode(sequence("first", "last")).alias("line_number")
        )
        standalone_df = unparsed_df.filter("NOT (blank OR header)").join(
            span_lines_df, _POSITION_COLUMNS, "left_anti"
        )
        is_parseable = is_csv_record(record, len(self.columns), inner_quotes=True)
        return (
            standalone_df.select(*_POSITION_COLUMNS, "line")
            .union(valid_spans_df.select("file", "first", "line"))
            .withColumn("fields", split_csv_record(record, inner_quotes=True))
            .select(
                *_POSITION_COLUMNS,
                "line",
                when(is_parseable, struct(*converter(col("fields")))).alias("row"),
            )
        )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _drop_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Drop every second span in each chain of overlapping spans.

    In rare cases, the text between two quoted fields also parses as a quoted field, producing a spurious span.
    """
    overlapping_df = spans_df.join(
        spans_df.select("file", col("last").alias("first")),
        ["file", "first"],
        "left_semi",
    )
    file_window = Window.partitionBy("file").orderBy("first")
    chain_id = count_if(~lag("last").over(file_window).eqNullSafe(col("first"))).over(
        file_window
    )
    chain_position = row_number().over(
        Window.partitionBy("file", "chain").orderBy("first")
    )
    spurious_df = (
        overlapping_df.withColumn("chain", chain_id)
        .withColumn("link", chain_position)
        .filter(col("link") % 2 == 1)
    )
    return spans_df.join(spurious_df, ["file", "first"], "left_anti")


def _with_line_numbers(lines: DataFrame, split_stats_df: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file, offsetting each split by the line count of the preceding splits."""
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("lines")
    offsets_df = split_stats_df.select(
        "file", "split", (preceding_lines + 1 - col("first_serial")).alias("shift")
    )
    line_number = (col("serial") + col("shift")).alias("line_number")
    return lines.join(offsets_df, ["file", "split"]).select(
        "file", line_number, "line", "blank", "header"
    )
