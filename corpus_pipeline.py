"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input schema, including
extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotawatch.llm import exact_dedup, jobs, language_id
from quotawatch.llm.inputs import read_table
from quotawatch.llm.jaccard_join import JaccardJoin
from quotawatch.llm.suffix_dedup import remove_repeated_bytes
from quotawatch.sources.scratch import IterationCheckpointer, scratch_scope

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    The model is trained on the documents' own ``lang`` column. Unlabelled rows can pass the filter,
    but a corpus with no labels at all has no known languages.
    """
    model = language_id.fit_language_model(docs.filter(~jobs.is_held_out()))
    return language_id.drop_unidentified(docs, model, MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates. Rows with a null id are kept."""
    return JaccardJoin().drop_near_copies(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that duplicate 100 or more earlier bytes, updating ``n_chars`` on changed rows.

    Multi-byte characters are never split. A document is dropped if the removal leaves only
    whitespace.
    """
    passthrough_columns = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned_df = remove_repeated_bytes(
        docs.select("doc_id", "text", passthrough_columns)
    )
    is_modified = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", length)
    filtered_df = cleaned_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per document chunk."""
    return jobs.packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
