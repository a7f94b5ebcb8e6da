"""Input table schemas and document key helpers for the text jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotawatch.llm.runtime import scale_shuffle_partitions
from quotawatch.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>",
    "pages": "page_id BIGINT, url STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

DOC_KEY = ["doc", "variant"]

_MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its fixed schema and scale shuffle partitions to its size."""
    path = input_path(data_dir, table_name)
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    scale_shuffle_partitions(spark, path)
    return df


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def identity() -> list[Column]:
    """Return the ``doc`` and ``variant`` columns, a composite key for identifying and sorting docs.

    The key tolerates null and duplicate ids. Null ids sort last, rows with the same id are ordered
    by a hash of their text, and rows with the same id and text count as one document.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64(text_or_empty(), doc_id.isNull()).alias("variant"),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_doc_column(
    docs_df: DataFrame, lookup_df: DataFrame, col_name: str
) -> DataFrame:
    """Left join ``col_name`` from ``lookup_df`` on the document key; unmatched rows get null."""
    key_col = unique_column_name(docs_df, "identity")
    keyed_df = lookup_df.select(F.struct(*DOC_KEY).alias(key_col), col_name)
    return (
        docs_df.withColumn(key_col, F.struct(*identity()))
        .drop(col_name)
        .join(keyed_df, key_col, "left")
        .drop(key_col)
    )
