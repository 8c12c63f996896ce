"""DataFrame transformations.

Ids, categories and flags are always compared as exact strings, and NaN is treated as null.

Most operators are lazy and only build a query plan. A few trigger a Spark job when called, either to
compute a date range or size needed for planning, or to materialize a result that the plan reads twice.
"""
