"""Human-readable number formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import col, format_number, format_string, lit


def format_count(count_col: str) -> Column:
    """Format a count with thousands separators, such as ``12,345``."""
    return format_number(count_col, 0)


def format_millions(amount_col: str, currency: str) -> Column:
    """Format a monetary amount in millions to one decimal place, such as ``INR 1204.6M``."""
    return format_string("%s %.1fM", lit(currency), col(amount_col) / 1e6)
