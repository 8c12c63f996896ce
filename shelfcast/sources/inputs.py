"""Readers for input tables: ``<name>.parquet`` or ``<name>.csv`` with a header, as a file or a directory.

Columns are matched by name and cast to their declared types. Undeclared columns pass through.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from shelfcast import schemas
from shelfcast.errors import InvalidInputError, MissingInputError
from shelfcast.functions.text import missing_to_null, parse_local_time, parse_number
from shelfcast.session import run_concurrently
from shelfcast.sources.csv_records import CsvTable, ParsedExport
from shelfcast.sources.storage import count_glob_matches, exists, join_path


@dataclass(frozen=True)
class InputTable:
    """An input table's schema and the names of its optional columns."""

    schema: StructType
    optional: tuple[str, ...] = ()


INPUT_TABLES = {
    "sales_transactions": InputTable(
        schemas.SALES_TRANSACTIONS, ("loaded_on", "remark")
    ),
    "sku_master": InputTable(schemas.SKU_MASTER),
    "inventory_snapshot": InputTable(schemas.INVENTORY_SNAPSHOT),
    "store_master": InputTable(schemas.STORE_MASTER, ("store_name", "city")),
    "customer_master": InputTable(
        schemas.CUSTOMER_MASTER, ("segment", "city", "updated_on")
    ),
    "promotions": InputTable(
        schemas.PROMOTIONS,
        ("promo_name", "category", "start_date", "end_date", "discount_pct"),
    ),
    "sku_inventory_flags": InputTable(
        schemas.SKU_INVENTORY_FLAGS, ("flagged_on", "note")
    ),
    "sales_feed": InputTable(schemas.SALES_FEED),
    "inventory_recounts": InputTable(schemas.INVENTORY_RECOUNTS),
    "score_requests": InputTable(schemas.SCORE_REQUESTS),
}
DIMENSIONS = (
    "sku_master",
    "inventory_snapshot",
    "store_master",
    "customer_master",
    "promotions",
    "sku_inventory_flags",
)
PLANNING_INPUTS = ("sales_transactions", *DIMENSIONS)


def require_inputs(
    spark: SparkSession, root: str, names: Iterable[str]
) -> dict[str, str]:
    """Return the path of each named table, or raise a single error listing all missing tables."""
    paths = {}
    for name in names:
        candidates = (
            join_path(root, f"{name}.{extension}") for extension in ("parquet", "csv")
        )
        paths[name] = next((path for path in candidates if exists(spark, path)), None)
    missing = [name for name, path in paths.items() if path is None]
    if missing:
        raise MissingInputError(f"Missing input tables in {root}: {', '.join(missing)}")
    return paths


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an input table with its declared types. Raise on malformed CSV, reporting the file and line number."""
    table = INPUT_TABLES[name]
    path = require_inputs(spark, root, [name])[name]
    return _require_well_formed_rows(_read(spark, path, table, other_columns=True))


def read_dimensions(
    spark: SparkSession, root: str, names: Sequence[str] = DIMENSIONS
) -> dict[str, DataFrame]:
    """Read the named tables concurrently. Defaults to the six planning inputs other than sales."""
    require_inputs(spark, root, names)
    tables = run_concurrently(
        spark, (partial(read_input, spark, root, name) for name in names)
    )
    return dict(zip(names, tables, strict=True))


def read_projected(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read only the columns in ``schema`` from a CSV or Parquet table, regardless of their stored order."""
    return _require_well_formed_rows(read_export(spark, path, schema))


def read_export(
    spark: SparkSession, path: str, schema: StructType, date_format: str | None = None
) -> ParsedExport:
    """Read like ``read_projected``, but return malformed lines instead of raising.

    ``date_format`` is an optional Spark datetime pattern for parsing date strings.
    """
    return _read(
        spark, path, InputTable(schema), other_columns=False, date_format=date_format
    )


def cast_to_schema(
    df: DataFrame, schema: StructType, date_format: str | None = None
) -> DataFrame:
    """Cast the columns declared in ``schema``. Values that cannot be cast become null."""
    casts = {
        field.name: _cast_column(
            col(field.name), field.dataType, schema[field.name].dataType, date_format
        )
        for field in df.schema
        if field.name in schema.names and field.dataType != schema[field.name].dataType
    }
    return df.withColumns(casts) if casts else df


def require_columns(
    path: str, actual_columns: Sequence[str], required_columns: Iterable[str]
) -> None:
    """Raise a single error listing any required columns missing from the table at ``path``."""
    if missing := [name for name in required_columns if name not in actual_columns]:
        raise MissingInputError(f"Missing columns in {path}: {', '.join(missing)}")


def _cast_column(
    value: Column, source_type: DataType, target_type: DataType, date_format: str | None
) -> Column:
    if source_type == schemas.TEXT:
        if target_type == schemas.NUMBER:
            return parse_number(value, allow_infinity=True)
        if date_format and target_type in (schemas.DATE, schemas.LOCAL_TIME):
            value = parse_local_time(value, date_format)
    return value.try_cast(target_type)


def _read(
    spark: SparkSession,
    path: str,
    table: InputTable,
    other_columns: bool,
    date_format: str | None = None,
) -> ParsedExport:
    schema = table.schema
    required_columns = [name for name in schema.names if name not in table.optional]
    if not (
        path.endswith(".csv") or count_glob_matches(spark, join_path(path, "*.csv"))
    ):
        df = cast_to_schema(spark.read.parquet(path), schema, date_format)
        require_columns(path, df.columns, required_columns)
        return ParsedExport(df if other_columns else df.select(*required_columns), None)

    csv_table = CsvTable(spark, path)
    require_columns(path, csv_table.columns, required_columns)

    def parse_field(fields: Column, name: str) -> Column:
        value = fields[csv_table.columns.index(name)]
        if name not in schema.names or schema[name].dataType == schemas.TEXT:
            return missing_to_null(value).alias(name)
        return _cast_column(
            value, schemas.TEXT, schema[name].dataType, date_format
        ).alias(name)

    names = dict.fromkeys(csv_table.columns) if other_columns else required_columns
    return csv_table.read(lambda fields: [parse_field(fields, name) for name in names])


def _require_well_formed_rows(export: ParsedExport) -> DataFrame:
    if export.broken is not None and (
        malformed := export.broken.orderBy("file", "line_number").first()
    ):
        raise InvalidInputError(
            f"Line {malformed.line_number} of {malformed.file} is no whole record: {malformed.line[:200]!r}"
        )
    return export.rows
