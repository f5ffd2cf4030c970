"""Row filters written to support Parquet predicate pushdown."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def all_not_null(*col_names: str) -> Column:
    """True where none of the columns is null. Unlike ``dropna``, this is pushed down to the file scan."""
    return reduce(operator.and_, (col(col_name).isNotNull() for col_name in col_names))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_non_empty(col_name: str) -> Column:
    """True where a string column is neither null nor empty."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def null_safe_equals(col_name: str, value: str) -> Column:
    """True where a string column equals ``value``, and false otherwise. Never returns null."""
    return col(col_name).eqNullSafe(value)
