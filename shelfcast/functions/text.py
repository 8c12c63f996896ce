"""Parse CSV text into typed values. Unparseable text becomes null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    to_timestamp_ntz,
    transform,
    try_to_timestamp,
    when,
)

# Missing-value markers in CSV exports; matches the default NA values in pandas.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_CSV_FIELD_WITH_INNER_QUOTES = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INFINITY = r"(?i:inf|infinity)"
_POS_TIMESTAMP = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def quoted_col(column: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks that CSV headers may contain."""
    return col("`" + column.replace("`", "``") + "`")


def missing_to_null(text: Column) -> Column:
    """Replace text that exactly matches a missing-value token with null."""
    return when(~text.isin(*MISSING_VALUE_TOKENS), text)


def parse_number(text: Column, allow_infinity: bool = False) -> Column:
    """Parse a double from ASCII digits with an optional sign, decimal point and exponent.

    Surrounding spaces are ignored. A plain cast would also accept Java literals such as ``5d``.
    """
    unsigned_pattern = f"{_DECIMAL}|{_INFINITY}" if allow_infinity else _DECIMAL
    return when(
        text.rlike(rf"\A *+[+-]?(?:{unsigned_pattern}) *+\z"), text.try_cast("double")
    )


def parse_pos_timestamp(text: Column) -> Column:
    """Parse a local timestamp from ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``."""
    return when(text.rlike(_POS_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_local_time(text: Column, pattern: str) -> Column:
    """Parse a local timestamp using a Spark datetime pattern, independent of the session time zone."""
    return when(
        try_to_timestamp(text, lit(pattern)).isNotNull(),
        to_timestamp_ntz(text, lit(pattern)),
    )


def is_csv_record(
    line: Column, num_fields: int | None = None, inner_quotes: bool = False
) -> Column:
    """Check whether the line is one complete CSV record, with exactly ``num_fields`` fields if specified.

    Double quotes must enclose a whole field or be escaped by doubling inside a quoted field. With
    ``inner_quotes``, they are also allowed as literal characters in unquoted fields.
    """
    field_pattern = _CSV_FIELD_WITH_INNER_QUOTES if inner_quotes else _CSV_FIELD
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}"
    return line.isNotNull() & line.rlike(
        rf"\A{field_pattern}(?:,{field_pattern}){quantifier}\z"
    )


def opens_csv_record(line: Column) -> Column:
    """Check whether the line ends inside a quoted field and so could start a multiline CSV record."""
    return line.rlike(rf'\A(?:{_CSV_FIELD},)*+"{_QUOTED_TEXT}\z')


def closes_csv_record(line: Column) -> Column:
    """Check whether the line could end a multiline CSV record, assuming it starts inside a quoted field."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_CSV_FIELD})*+\z')


def split_csv_record(line: Column, inner_quotes: bool = False) -> Column:
    """Split a complete CSV record into fields, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        content = field.substr(lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(content, lit('""'), lit('"'))
        ).otherwise(field)

    field_pattern = _CSV_FIELD_WITH_INNER_QUOTES if inner_quotes else _CSV_FIELD
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({field_pattern}),"), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )
