"""Parquet writer options for tables where file size matters more than write time."""

from pyspark.sql import DataFrame, DataFrameWriter


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer tuned to minimise Parquet file size.

    Parquet falls back to plain encoding wherever dictionary encoding does not save space.
    """
    # Computed doubles rarely repeat, so building dictionaries for them is wasted work.
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    options = {f"parquet.enable.dictionary#{column}": False for column in double_cols}
    return df.write.options(compression="zstd", **options)
