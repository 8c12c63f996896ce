"""Read and write result tables as Parquet or CSV with a header, preserving types and string values."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import asc, desc
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.errors import MissingInputError
from shelfcast.session import cached, run_concurrently
from shelfcast.sources.inputs import require_columns, cast_to_schema
from shelfcast.sources.storage import (
    exists,
    join_path,
    materialize,
    read_marker,
    replace_table,
    write_marker,
)

FORMATS = ("csv", "parquet")

# CSV results may contain line breaks, so each file is read by a single task. This limit keeps those tasks small.
MAX_CSV_FILE_ROWS = 1_000_000


@dataclass(frozen=True)
class ResultTable:
    """A result table's schema and sort order. Prefix a column with ``-`` to sort in descending order.

    ``mirrors_input`` marks a table that inherits its columns from its input.
    """

    schema: StructType
    order_by: tuple[str, ...] = ()
    mirrors_input: bool = False


RESULT_TABLES = {
    "weekly_sku_demand_clean": ResultTable(
        schemas.WEEKLY_DEMAND, ("sku_id", "week_start")
    ),
    "inventory_by_sku": ResultTable(schemas.INVENTORY_BY_SKU, ("sku_id",)),
    "anomaly_flags": ResultTable(schemas.SKU_INVENTORY_FLAGS, mirrors_input=True),
    "data_quality_report": ResultTable(schemas.QUALITY_REPORT),
    "eda_weekly_trend": ResultTable(schemas.WEEKLY_TREND, ("week_start",)),
    "eda_top_20_skus": ResultTable(schemas.SKU_TOTALS, ("-revenue", "sku_id")),
    "eda_slow_movers": ResultTable(schemas.SLOW_MOVERS, mirrors_input=True),
    "eda_week_of_year": ResultTable(schemas.SEASONALITY, ("week_of_year",)),
    "forecast_backtest_metrics": ResultTable(
        schemas.BACKTEST_METRICS, ("fold_cutoff",)
    ),
    "forecast_backtest_predictions": ResultTable(schemas.BACKTEST_PREDICTIONS),
    "forecast_next_8_weeks": ResultTable(schemas.FORECAST),
    "sku_risk_scoring": ResultTable(schemas.RISK, ("-priority_value", "sku_id")),
    "risk_action_summary": ResultTable(
        schemas.ACTION_SUMMARY, ("-sku_count", "action")
    ),
    "risk_impact_summary": ResultTable(schemas.IMPACT_SUMMARY),
    "reorder_list": ResultTable(schemas.ACTION_LIST, ("list_rank",)),
    "markdown_list": ResultTable(schemas.ACTION_LIST, ("list_rank",)),
    "sku_master": ResultTable(schemas.SKU_MASTER),
    "weekly_demand_recent": ResultTable(schemas.WEEKLY_DEMAND),
    "store_weekly_demand": ResultTable(schemas.STORE_WEEKLY_DEMAND),
    "forecast_tracking": ResultTable(schemas.FORECAST_TRACKING),
    "customer_sketches": ResultTable(schemas.CUSTOMER_SKETCHES),
    "sales_record_counts": ResultTable(schemas.RECORD_COUNTS),
    "sales_account": ResultTable(
        schemas.SALES_RECONCILIATION, ("week_start", "outcome")
    ),
    "top_priorities": ResultTable(schemas.TOP_PRIORITIES, ("priority_rank",)),
    "backtest_summary": ResultTable(schemas.BACKTEST_SUMMARY),
}

# CSV with a header row. Quotes are escaped by doubling, and there is no other escape character.
_CSV_COMMON_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
CSV_WRITE_OPTIONS = {
    **_CSV_COMMON_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as "". Spark only distinguishes them with a non-empty nullValue.
_CSV_READ_OPTIONS = {
    **_CSV_COMMON_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nullValue": "\0null\0",
}


def write_result_table(
    rows: DataFrame, path: str, order_by: Sequence[str] = (), fmt: str = "csv"
) -> None:
    """Overwrite the table at ``path``. With ``order_by``, rows are sorted across files in filename order."""
    if fmt not in FORMATS:
        raise ValueError(f"Unknown format {fmt!r}; choose from {', '.join(FORMATS)}")
    if not order_by:
        options = (
            {**CSV_WRITE_OPTIONS, "maxRecordsPerFile": MAX_CSV_FILE_ROWS}
            if fmt == "csv"
            else {}
        )
        replace_table(rows, path, fmt, **options)
        return
    sort_columns = [
        desc(name[1:]) if name.startswith("-") else asc(name) for name in order_by
    ]
    # Cache the input because a global sort reads it twice, first to sample the range partition boundaries.
    with cached(rows):
        write_result_table(rows.orderBy(*sort_columns), path, fmt=fmt)


def read_result_table(
    spark: SparkSession, path: str, name: str, fmt: str = "csv"
) -> DataFrame:
    """Read the result table ``name`` from ``path``, matching columns by name and restoring their types."""
    table = RESULT_TABLES[name]
    df = _create_reader(spark, fmt).load(path)
    if table.mirrors_input:
        return cast_to_schema(df, table.schema)
    require_columns(path, df.columns, table.schema.names)
    if fmt == "csv":
        declared_fields = {field.name: field for field in table.schema}
        read_schema = StructType(
            [declared_fields.get(field.name, field) for field in df.schema]
        )
        df = _create_reader(spark, fmt).schema(read_schema).load(path)
    return cast_to_schema(df, table.schema).select(*table.schema.names)


def _create_reader(spark: SparkSession, fmt: str) -> DataFrameReader:
    return spark.read.format(fmt).options(**(_CSV_READ_OPTIONS if fmt == "csv" else {}))


@dataclass(frozen=True)
class ResultFolder:
    """An output directory with one subdirectory per result table, used to pass data between jobs."""

    spark: SparkSession
    root: str
    fmt: str = "csv"

    def path(self, *names: str) -> str:
        """Return the path of a table or other item in this directory."""
        return join_path(self.root, *names)

    def subfolder(self, name: str) -> "ResultFolder":
        """Return a nested ``ResultFolder`` with the same format."""
        return replace(self, root=self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the table's last write completed successfully."""
        return exists(self.spark, self.path(name, "_SUCCESS"))

    def version(self, name: str) -> str | None:
        """Return the table's version ID, which changes whenever the table is overwritten."""
        return read_marker(self.spark, self.path(name, "_version"))

    def require(self, name: str) -> None:
        """Raise unless an upstream job has finished writing the table."""
        if not self.has(name):
            raise MissingInputError(
                f"No finished table {name} in {self.root}; run the job that writes it first"
            )

    def read(self, name: str) -> DataFrame:
        """Read a fully written table."""
        self.require(name)
        return read_result_table(self.spark, self.path(name), name, self.fmt)

    def write(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table using its declared schema and sort order."""
        table = RESULT_TABLES[name]
        rows = rows if table.mirrors_input else rows.select(*table.schema.names)
        write_result_table(
            cast_to_schema(rows, table.schema),
            self.path(name),
            table.order_by,
            self.fmt,
        )
        write_marker(self.spark, self.path(name, "_version"), uuid.uuid4().hex)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark,
            (partial(self.write, name, rows) for name, rows in tables.items()),
        )

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.write(name, rows)
        return self.read(name)

    def store_as_is(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table that has no declared schema and read it back."""
        write_result_table(rows, self.path(name), fmt=self.fmt)
        return (
            _create_reader(self.spark, self.fmt)
            .schema(rows.schema)
            .load(self.path(name))
        )

    def scratch(self, name: str, rows: DataFrame, **options) -> DataFrame:
        """Materialize ``rows`` as an intermediate table that persists until ``name`` is reused."""
        return materialize(rows, self.path("work", name), **options)

    def quarantine(self, name: str, rows: DataFrame) -> None:
        """Write rejected rows to ``quarantine/<name>``, using Parquet to preserve their exact values."""
        write_result_table(rows, self.path("quarantine", name), fmt="parquet")
