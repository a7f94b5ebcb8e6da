"""Jobs that run the text operators on full tables in a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotawatch.llm import (
    chat_template,
    exact_dedup,
    language_id,
    mtree,
    packing,
    piece_codec,
)
from quotawatch.llm.inputs import read_table, text_or_empty
from quotawatch.llm.jaccard_join import JaccardJoin
from quotawatch.llm.reply_trees import select_best_branches, link_turns
from quotawatch.llm.runtime import configure_arrow_batch_size
from quotawatch.llm.substring_dedup import remove_repeated_words
from quotawatch.llm.suffix_dedup import remove_repeated_bytes
from quotawatch.llm.tokens import resolve_tokenizer_path
from quotawatch.llm.url_filter import fit_url_model, classify_urls

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def url_verdicts(
    spark: SparkSession, data_dir: str, labels_path: str, threshold: float = 0.5
) -> DataFrame:
    """Classify every page with a model trained on a Parquet table of ``url`` and ``blocked``."""
    model = fit_url_model(spark.read.parquet(labels_path))
    return classify_urls(
        read_table(spark, data_dir, "pages"), model, threshold=threshold
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as training text with loss mask spans.

    Very long conversations are split across multiple rows, ordered by ``segment``.
    """
    branches_df = select_best_branches(
        link_turns(read_table(spark, data_dir, "conversations"))
    )
    return chat_template.format_chats(branches_df.drop("score"))


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute digests of every conversation after parsing it back from its training text."""
    return chat_template.audit_branches(training_chats(spark, data_dir))


def exact_copies(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), index_dir
    )


def near_copies(
    spark: SparkSession, data_dir: str, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate group."""
    docs_df = read_table(spark, data_dir, "documents")
    components_df = JaccardJoin(threshold, shingle_words).components(docs_df)
    return components_df.select("doc_id", "n_shingles", "component_id")


def repeated_words(
    spark: SparkSession, data_dir: str, min_words: int = 20
) -> DataFrame:
    """Count the words in each document that duplicate earlier text, and hash the remainder."""
    deduped_df = remove_repeated_words(
        read_table(spark, data_dir, "documents"), min_words
    )
    whitespace_pattern = r"[\x09-\x0D][\x09-\x0D ]*| [\x09-\x0D ]+"
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), whitespace_pattern, " "))
    num_spaces = F.octet_length("kept") - F.octet_length(F.replace("kept", F.lit(" ")))
    num_kept_words = F.when(F.col("kept") == "", 0).otherwise(num_spaces + 1)
    return deduped_df.withColumn("kept", normalized_text).select(
        "doc_id",
        (F.col("n_removed") + num_kept_words).alias("n_words"),
        "n_removed",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Count the bytes in each document that duplicate earlier text, and hash the remainder."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packing_manifest(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each document piece, with a checksum in place of token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces_df = packing.tokenize_and_split(
        docs_df, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksummed_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed_df, SEQUENCE_TOKENS)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packing manifest for all documents."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to its text."""
    configure_arrow_batch_size(spark)
    round_trip_result = piece_codec.round_trip(
        F.col("text"), resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "coded", round_trip_result
    )
    return docs_df.select("doc_id", "text", "coded.*").select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == text_or_empty()).alias("round_trip"),
    )


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 100,
    scale: int = 1024,
) -> DataFrame:
    """Find the top ``k`` inner-product matches for vectors with ``vec_id % query_every == 0``."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", mtree.quantize("embedding", scale).alias("vector")
    )
    queries_df = vectors_df.filter(F.col("vec_id") % query_every == 0)
    return mtree.search(mtree.build_index(vectors_df), queries_df, k)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training the language ID model."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs_df.filter(~is_held_out()))
    predictions_df = language_id.predict_languages(docs_df, model)
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
