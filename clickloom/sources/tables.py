"""Stored log tables: one Parquet file or directory per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.schemas import TABLE_SCHEMAS, parse_column_types


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids schema inference from the Parquet footers."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def validate_table_schema(spark: SparkSession, data_dir: str, table_name: str) -> None:
    """Raise ValueError if a declared column is missing from the stored table or has a different type."""
    actual_types = dict(spark.read.parquet(table_path(data_dir, table_name)).dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in parse_column_types(
            TABLE_SCHEMAS[table_name]
        ).items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise ValueError(f"{table_name}: {'; '.join(mismatches)}")
