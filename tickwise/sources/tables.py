"""Read the landed Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tickwise.schemas import TABLE_SCHEMAS
from tickwise.session import ensure_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one landed table. A declared schema means no inference pass and
    lets the scan prune columns and push filters into the Parquet reader."""
    ensure_utc(spark)
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a result table; a path that does not exist yet gives an empty
    table with the declared schema instead of an error."""
    ensure_utc(spark)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], schema)
        raise
