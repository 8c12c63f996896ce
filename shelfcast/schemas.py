"""Schemas for Shelfcast's input and output tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DoubleType()
COUNT = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# Input schemas

SALE = schema(
    date=LOCAL_TIME,
    receipt_id=TEXT,
    store_id=TEXT,
    sku_id=TEXT,
    customer_id=TEXT,
    quantity=NUMBER,
    unit_price=NUMBER,
    total_value=NUMBER,
    discount_pct=NUMBER,
    promo_id=TEXT,
)
STOCK_LEVEL_SCHEMA = schema(
    stock_on_hand=NUMBER, reorder_point=NUMBER, safety_stock=NUMBER
)

SALES_TRANSACTIONS = schema(SALE, loaded_on=DATE, remark=TEXT)
SKU_MASTER = schema(
    sku_id=TEXT, sku_name=TEXT, category=TEXT, unit_price=NUMBER, cost_price=NUMBER
)
INVENTORY_SNAPSHOT = schema(schema(store_id=TEXT, sku_id=TEXT), STOCK_LEVEL_SCHEMA)
SKU_INVENTORY_FLAGS = schema(sku_id=TEXT, flag=TEXT, flagged_on=DATE, note=TEXT)
STORE_MASTER = schema(store_id=TEXT, store_name=TEXT, city=TEXT)
CUSTOMER_MASTER = schema(customer_id=TEXT, segment=TEXT, city=TEXT, updated_on=DATE)
PROMOTIONS = schema(
    promo_id=TEXT,
    promo_name=TEXT,
    category=TEXT,
    start_date=DATE,
    end_date=DATE,
    discount_pct=NUMBER,
)
SALES_FEED = schema(
    line_id=COUNT, file_name=TEXT, delivered_at=LOCAL_TIME, raw_line=TEXT
)
INVENTORY_RECOUNTS = schema(
    schema(recount_id=COUNT), INVENTORY_SNAPSHOT, counted_at=LOCAL_TIME
)
SCORE_REQUESTS = schema(request_id=COUNT, requested_at=LOCAL_TIME, sku_id=TEXT)

# Deduplication key: sales rows that match on all of these columns are duplicates.
SALE_FIELDS = tuple(SALE.names)
SALE_NUMERIC_FIELDS = tuple(field.name for field in SALE if field.dataType == NUMBER)
STOCK_LEVEL_FIELDS = tuple(STOCK_LEVEL_SCHEMA.names)

SKU_WEEK_KEYS = ("week_start", "sku_id")
STORE_SKU_KEYS = ("store_id", "sku_id")

# Output schemas

CLEAN_SALES = schema(SALE, week_start=DATE, promo_flag=INT)
WEEKLY_UNITS = schema(week_start=DATE, sku_id=TEXT, units_sold=NUMBER, revenue=NUMBER)
WEEKLY_DEMAND = schema(
    WEEKLY_UNITS,
    avg_unit_price=NUMBER,
    avg_discount_pct=NUMBER,
    promo_txn_share=NUMBER,
    transactions=COUNT,
    customers=COUNT,
    stores=COUNT,
)
STORE_WEEKLY_DEMAND = schema(
    week_start=DATE,
    store_id=TEXT,
    sku_id=TEXT,
    units_sold=NUMBER,
    revenue=NUMBER,
    transactions=COUNT,
    customers=COUNT,
    store_share=NUMBER,
)
INVENTORY_BY_SKU = schema(
    schema(sku_id=TEXT, stores_with_inventory=COUNT), STOCK_LEVEL_SCHEMA
)
STORE_STOCK = schema(
    INVENTORY_SNAPSHOT, counted_at=LOCAL_TIME, recount_id=COUNT, status=TEXT
)
STOCK_POSITIONS = schema(
    schema(sku_id=TEXT, stores_with_inventory=COUNT, recounted_stores=COUNT),
    STOCK_LEVEL_SCHEMA,
    last_counted_at=LOCAL_TIME,
)
MALFORMED_LINES = schema(file=TEXT, line_number=COUNT, line=TEXT)
RECORD_COUNTS = schema(outcome=TEXT, row_count=COUNT)
SALES_RECONCILIATION = schema(
    schema(week_start=DATE),
    RECORD_COUNTS,
    promo_rows=COUNT,
    quantity=NUMBER,
    total_value=NUMBER,
)
QUALITY_REPORT = schema(
    dataset=TEXT, rows=COUNT, columns=COUNT, duplicate_rows=COUNT, missing_cells=COUNT
)

WEEKLY_TREND = schema(
    week_start=DATE, units_sold=NUMBER, revenue=NUMBER, active_skus=COUNT
)
SKU_TOTALS = schema(sku_id=TEXT, units_sold=NUMBER, revenue=NUMBER)
SLOW_MOVERS = schema(SKU_INVENTORY_FLAGS, recent_units=NUMBER, recent_revenue=NUMBER)
SEASONALITY = schema(week_of_year=INT, total_units=NUMBER, avg_sku_week_units=NUMBER)
CUSTOMER_SKETCHES = schema(category=TEXT, week_start=DATE, customers=BinaryType())

DEMAND_FEATURES = schema(
    WEEKLY_UNITS,
    week_of_year=INT,
    month=INT,
    sin52=NUMBER,
    cos52=NUMBER,
    category_code=INT,
    lag1=NUMBER,
    lag2=NUMBER,
    lag4=NUMBER,
    lag13=NUMBER,
    lag26=NUMBER,
    lag52=NUMBER,
    roll4=NUMBER,
    roll13=NUMBER,
    roll52=NUMBER,
)
FORECAST = schema(week_start=DATE, sku_id=TEXT, prediction=NUMBER)
BACKTEST_PREDICTIONS = schema(
    week_start=DATE,
    sku_id=TEXT,
    units_sold=NUMBER,
    prediction=NUMBER,
    naive52=NUMBER,
    fold_cutoff=DATE,
)
BACKTEST_METRICS = schema(
    fold_cutoff=DATE,
    horizon_weeks=INT,
    model_wape=NUMBER,
    seasonal_naive_wape=NUMBER,
    model_mae=NUMBER,
    naive_mae=NUMBER,
)
BACKTEST_SUMMARY = schema(
    fold_count=COUNT,
    mean_model_wape=NUMBER,
    mean_naive_wape=NUMBER,
    wape_reduction=NUMBER,
)
FORECAST_TRACKING = schema(
    week_start=DATE,
    forecast_units=NUMBER,
    actual_units=NUMBER,
    absolute_error=NUMBER,
    wape=NUMBER,
)

RISK = schema(
    schema(sku_id=TEXT, forecast_8w_units=NUMBER, avg_weekly_forecast=NUMBER),
    STOCK_LEVEL_SCHEMA,
    stores=COUNT,
    sku_name=TEXT,
    category=TEXT,
    unit_price=NUMBER,
    cost_price=NUMBER,
    stockout_gap_units=NUMBER,
    overstock_excess_units=NUMBER,
    stockout_high=BOOLEAN,
    overstock_high=BOOLEAN,
    stockout_risk_pct=NUMBER,
    overstock_ratio=NUMBER,
    action=TEXT,
    sales_at_risk=NUMBER,
    capital_locked=NUMBER,
    risk_flag_source=INT,
    slow_mover_flag=INT,
    priority_value=NUMBER,
)
ACTION_SUMMARY = schema(action=TEXT, sku_count=COUNT)
IMPACT_SUMMARY = schema(
    total_sales_at_risk=NUMBER,
    total_capital_locked=NUMBER,
    reorder_now_skus=COUNT,
    markdown_clear_skus=COUNT,
    watch_skus=COUNT,
    healthy_skus=COUNT,
)
TOP_PRIORITIES = schema(
    priority_rank=COUNT,
    sku_id=TEXT,
    sku_name=TEXT,
    forecast_8w_units=NUMBER,
    stock_on_hand=NUMBER,
    stockout_gap_units=NUMBER,
    sales_at_risk=NUMBER,
    capital_locked=NUMBER,
    action=TEXT,
)
ACTION_LIST = schema(
    action=TEXT,
    list_rank=COUNT,
    sku_id=TEXT,
    sku_name=TEXT,
    units=NUMBER,
    priority_value=NUMBER,
    cumulative_value=NUMBER,
)
PAGE_ENTRIES = schema(page=TEXT, panel=TEXT, entry=TEXT, list_rank=COUNT, amount=NUMBER)
DAILY_UNITS = schema(sku_id=TEXT, day=DATE, units_sold=NUMBER)
REORDER_ALERTS = schema(
    sku_id=TEXT,
    alert_date=DATE,
    stock_on_hand=NUMBER,
    reorder_point=NUMBER,
    remaining_stock=NUMBER,
)

SCORE = schema(
    forecast_8w_units=NUMBER,
    stock_on_hand=NUMBER,
    action=TEXT,
    sales_at_risk=NUMBER,
    capital_locked=NUMBER,
    forecast=ArrayType(schema(week_start=DATE, prediction=NUMBER)),
)
SCORECARDS = schema(schema(sku_id=TEXT), SCORE)
SCORE_RESPONSES = schema(SCORE_REQUESTS, schema(found=BOOLEAN), SCORE)
