"""Sums, proportions and random numbers that are deterministic across task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)


def total(name: str, data_type: str = "bigint") -> Column:
    """Return a sum aggregate aliased to the column's name, defaulting to 0 for all-null input."""
    return expr(f"CAST(coalesce(sum({name}), 0) AS {data_type}) AS {name}")


def share_of_group_total(name: str, group_cols: Sequence[str]) -> Column:
    """Divide a value by its group's sum, giving null if the sum is 0. Intended for small groups."""
    return try_divide(col(name), F.sum(name).over(Window.partitionBy(*group_cols)))


def uniform(salt: str, seed: int, keys: Sequence[str]) -> Column:
    """Hash a row's keys to a uniform value in [0, 1). Different salts give independent values."""
    hashed = xxhash64(lit(f"{salt}:{seed}"), *keys)
    return shiftrightunsigned(hashed, 11) / float(2**53)
