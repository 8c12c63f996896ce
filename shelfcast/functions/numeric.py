"""Null-safe numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, nanvl, when


def nan_to_null(value: Column) -> Column:
    """Cast to double, normalizing NaN to null and -0 to 0 so that equal values have equal hashes."""
    return nanvl(value.cast("double"), lit(None).cast("double")) + 0.0


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clip_at_zero(value: Column | str) -> Column:
    """Clip the value to a minimum of 0."""
    return greatest(value, lit(0.0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    if where is not None:
        value = when(where, col(value) if isinstance(value, str) else value)
    return null_to_zero(F.sum(value))
