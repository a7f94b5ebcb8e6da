"""Schemas and readers for the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_THRESHOLDS_SCHEMA = (
    "yellow_threshold DOUBLE, green_threshold DOUBLE, high_green_threshold DOUBLE"
)
_COMPANY_SCHEMA = "company_id BIGINT, company_name STRING, city STRING, sector_id BIGINT, size_cat STRING"
COUNTS_SCHEMA = "company_id BIGINT, snapshot_month DATE, total_headcount BIGINT, saudi_headcount BIGINT"

SCHEMAS = {
    "sectors": f"sector_id BIGINT, sector_name STRING, sector_code STRING, {_THRESHOLDS_SCHEMA}",
    "companies": _COMPANY_SCHEMA,
    "headcounts": f"filing_id BIGINT, {COUNTS_SCHEMA}, filed_at TIMESTAMP_NTZ, remark STRING",
    "headcount_uploads": "line_id BIGINT, file_name STRING, line_text STRING",
    "company_updates": (
        f"update_id BIGINT, {_COMPANY_SCHEMA}, change_type STRING, changed_at TIMESTAMP_NTZ"
    ),
    "threshold_revisions": (
        f"revision_id BIGINT, sector_id BIGINT, size_cat STRING, effective_month DATE, {_THRESHOLDS_SCHEMA}"
    ),
    "company_owners": "company_id BIGINT, owner_id BIGINT",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its explicit schema. Extra columns in the files are not read."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_register(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``companies`` and ``sectors`` tables."""
    return read_input(spark, data_dir, "companies"), read_input(
        spark, data_dir, "sectors"
    )


def read_core(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read ``headcounts``, ``companies`` and ``sectors``, in the order operators expect."""
    return read_input(spark, data_dir, "headcounts"), *read_register(spark, data_dir)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast a DataFrame from any Spark source to ``schema``, dropping extra columns.

    A missing column raises an error. Values that cannot be cast become null and are reported by
    validation, so a single malformed value does not fail the load.
    """
    fields = StructType.fromDDL(schema)
    return df.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields]
    )
