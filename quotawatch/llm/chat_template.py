"""Format conversations as training text with a loss mask, and parse that text back into turns.

Each turn is serialized as ``<turn>ROLE<text>TEXT</turn>`` followed by a newline. Roles and texts
are escaped by doubling backslashes and inserting a backslash after the ``<`` of any delimiter, so
content can never open or close a turn and the encoding is lossless.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotawatch.llm import arrays
from quotawatch.llm.runtime import configure_arrow_batch_size

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def escape(text: Column) -> Column:
    backslashes_escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(backslashes_escaped, "<(?=turn>|text>|/turn>)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\t/])", "$1")


def format_chats(
    chats_df: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Replace ``turns`` (``role``/``text`` structs) with ``formatted`` and ``loss_spans``.

    Each span gives the zero-based ``start`` and ``length``, in code points, of the escaped text of
    a turn whose role is in ``trained_roles``. Null arrays, roles and texts are treated as empty.
    Existing ``formatted`` and ``loss_spans`` columns are overwritten; all others pass through.
    """

    def format_turn(turn: Column) -> Column:
        role, text = (
            escape(F.coalesce(turn[name], F.lit(""))) for name in ("role", "text")
        )
        return F.struct(
            F.concat(F.lit(OPEN), role, F.lit(BODY)).alias("head"),
            text.alias("text"),
            turn["role"].isin(*trained_roles).alias("is_trained"),
        )

    lines = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["text"], F.lit(CLOSE))
    )
    return (
        chats_df.withColumn(
            "turns", F.transform(F.coalesce("turns", F.array()), format_turn)
        )
        .withColumn("formatted", F.array_join(lines, ""))
        .withColumn("loss_spans", _compute_loss_spans(F.col("turns")))
        .drop("turns")
    )


def _compute_loss_spans(turns: Column) -> Column:
    """Compute the spans of trained turns from cumulative lengths, keeping the text in the JVM."""

    @F.arrow_udf("ARRAY<STRUCT<start: INT, length: INT>>")
    def compute_spans(header_lengths: pa.Array, text_lengths: pa.Array) -> pa.Array:
        lengths, offsets = arrays.unpack_lists(text_lengths)
        bounds = arrays.lengths_to_offsets(
            arrays.unpack_lists(header_lengths)[0] + lengths + len(CLOSE)
        )
        starts = (
            bounds[1:]
            - len(CLOSE)
            - lengths
            - bounds[offsets[arrays.offsets_to_parent_indices(offsets)]]
        )
        spans = pa.StructArray.from_arrays(
            [starts.astype("int32"), lengths], ["start", "length"]
        )
        return arrays.pack_lists(spans, offsets)

    spans = compute_spans(
        *(F.transform(turns[field], F.length) for field in ("head", "text"))
    )
    return F.filter(spans, lambda _, i: turns[i]["is_trained"])


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation back into an array of ``role``/``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role, text = (unescape(F.substring_index(turn, BODY, side)) for side in (1, -1))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(f"(?s){OPEN}(.*?){CLOSE}")), parse_turn
    )


def extract_trained_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def concat_spans(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substring(
                utf32_bytes, 4 * span["start"] + 1, 4 * span["length"]
            )
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), span_bytes), "UTF-32")

        return F.array_join(F.transform(loss_spans, extract_span), "")

    # Use fixed-width UTF-32, since UTF-8 would need a scan from the start for every span.
    # The single-element array ensures that the text is encoded only once.
    return unescape(
        F.transform(F.array(F.encode(formatted, "UTF-32")), concat_spans)[0]
    )


def audit_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse one formatted conversation per row and return digests to compare with the source."""
    return _parse_for_audit(formatted_df).select(
        "conv_id",
        "n_turns",
        F.sha2("spoken", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def audit_branches(formatted_df: DataFrame) -> DataFrame:
    """Audit formatted ``select_best_branches`` rows like ``audit_chats``, one result per branch.

    Segments are parsed in parallel. Partial digests cannot be combined, so the segments of each
    branch are then hashed incrementally in order, one batch at a time.
    """
    configure_arrow_batch_size(formatted_df.sparkSession)
    is_single_segment = F.col("segments") == 1
    branch_key = ["conv_id", "branch"]
    segments_df = _parse_for_audit(
        formatted_df.where(~is_single_segment), "branch", "segment", "segments"
    )
    sorted_df = segments_df.repartition(*branch_key).sortWithinPartitions(
        *branch_key, "segment"
    )
    digests_df = sorted_df.mapInArrow(
        _compute_running_digests, from_arrow_schema(_DIGEST_SCHEMA)
    )
    return audit_chats(formatted_df.where(is_single_segment)).unionByName(digests_df)


def _parse_for_audit(formatted_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the bytes of all turns and of the loss spans, with turn and character counts."""
    parsed_df = formatted_df.select(
        "conv_id",
        *key_cols,
        parse_turns("formatted").alias("turns"),
        extract_trained_text("formatted", "loss_spans").alias("trained"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    return parsed_df.withColumns(
        {
            "n_turns": F.size("turns").cast("bigint"),
            "spoken": F.array_join(lines, "").cast("binary"),
            "loss_chars": F.length("trained").cast("bigint"),
            "trained": F.col("trained").cast("binary"),
        }
    ).drop("turns")


def _compute_running_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        if row["segment"] == 0:
            turns_hasher = sha256()
            loss_hasher = sha256()
            counts = Counter()
        turns_hasher.update(row["spoken"])
        loss_hasher.update(row["trained"])
        counts.update(
            {name: row[name] for name in ("n_turns", "loss_chars", "formatted_chars")}
        )
        if row["segment"] == row["segments"] - 1:
            digests = {
                "turns_sha256": turns_hasher.hexdigest(),
                "loss_sha256": loss_hasher.hexdigest(),
            }
            result = {"conv_id": row["conv_id"], **counts, **digests}
            yield pa.RecordBatch.from_pylist([result], _DIGEST_SCHEMA)
