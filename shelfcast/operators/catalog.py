"""Build the product catalog, with one row per SKU so that joins on it never fan out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from shelfcast import schemas
from shelfcast.functions.text import quoted_col
from shelfcast.operators.cleaning import coerce_numeric, dedupe_exact
from shelfcast.operators.relational import look_up, with_distributed_rank

NO_CATEGORY = -1


def drop_conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate to one row per key, dropping null keys and keys with conflicting attributes."""
    attributes = struct(*(quoted_col(name) for name in df.columns if name != key))
    return (
        coerce_numeric(df)
        .filter(isnotnull(key))
        .groupBy(key)
        .agg(F.min(attributes).alias("lowest"), F.max(attributes).alias("highest"))
        .filter(col("lowest") == col("highest"))
        .select(key, "lowest.*")
    )


def sku_catalog(sku_master: DataFrame) -> DataFrame:
    """Return one row per valid SKU. IDs with conflicting rows are excluded entirely."""
    return drop_conflicting_keys(sku_master, "sku_id").select(*schemas.SKU_MASTER.names)


def find_rejected_skus(sku_master: DataFrame) -> DataFrame:
    """Return the distinct SKU master rows excluded from the catalog, each with a rejection ``reason``."""
    reason = when(isnull("sku_id"), "no_sku_id").otherwise("conflicting_rows")
    rejected = look_up(
        dedupe_exact(sku_master), sku_catalog(sku_master), "sku_id", "left_anti"
    )
    return rejected.withColumn("reason", reason)


def build_category_codes(catalog: DataFrame) -> DataFrame:
    """Assign zero-based codes to the distinct non-null categories, in code point order."""
    categories = catalog.select("category").filter(isnotnull("category")).distinct()
    ranked = with_distributed_rank(categories, [col("category")])
    return ranked.select(
        "category", (col("rank") - 1).cast("int").alias("category_code")
    )


def with_category_codes(
    catalog: DataFrame, codes: DataFrame | None = None
) -> DataFrame:
    """Add ``category_code``, using -1 for null or unmapped categories.

    Pass the ``codes`` that a model was trained with to keep the encoding consistent at inference time.
    """
    codes = build_category_codes(catalog) if codes is None else codes
    code = coalesce("category_code", lit(NO_CATEGORY))
    return catalog.join(codes, "category", "left").select(
        *catalog.columns, code.alias("category_code")
    )
