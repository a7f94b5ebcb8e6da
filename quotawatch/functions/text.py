"""Text normalisation for matching names and cities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark SQL has no Unicode normalisation function, but it bundles ICU for collation support.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def tidy(text: Column) -> Column:
    """Normalise to NFC, lowercase and collapse whitespace. Empty results become null."""
    composed = _normalized(text, "compose", compatibility=False)
    return _trim_to_null(F.regexp_replace(F.lower(composed), r"[ \t\r\n]+", " "))


def bare_words(text: Column) -> Column:
    """Lowercase, strip accents and replace punctuation with spaces. Empty results become null."""
    decomposed = _normalized(text, "decompose", compatibility=True)
    unaccented = F.regexp_replace(F.lower(decomposed), r"\p{Mn}+", "")
    return _trim_to_null(F.regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))


def _normalized(text: Column, method: str, compatibility: bool) -> Column:
    normalized = F.java_method(
        F.lit(_NORMALIZER), F.lit(method), text, F.lit(compatibility)
    )
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.when(has_non_ascii, normalized).otherwise(text)


def _trim_to_null(text: Column) -> Column:
    return F.nullif(F.trim(text), F.lit(""))
