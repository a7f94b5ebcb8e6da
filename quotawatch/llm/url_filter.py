"""URL filtering with explicit allow/block rules and a fallback classifier for unmatched URLs.

The classifier is a logistic regression on hashed character n-grams of the host and the path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotawatch.llm.inputs import unique_column_name

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow/block rule matching a lowercase host, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlFeatures:
    """Feature hashing settings for URLs: the n-gram sizes and the number of features."""

    gram_sizes: tuple[int, ...] = (3, 4, 5)
    num_features: int = 2**18

    def add(self, urls: DataFrame, output_col: str) -> DataFrame:
        ngrams_col = unique_column_name(urls, "grams")
        ngrams = [
            _ngrams(col_name, size)
            for col_name in ("host", "path")
            for size in self.gram_sizes
        ]
        hashing_tf = HashingTF(
            inputCol=ngrams_col,
            outputCol=output_col,
            numFeatures=self.num_features,
            binary=True,
        )
        return hashing_tf.transform(
            urls.withColumn(ngrams_col, F.concat(*ngrams))
        ).drop(ngrams_col)


def _ngrams(col_name: str, size: int) -> Column:
    """Return a column's character n-grams, with boundary markers and the column name as prefix."""
    padded = F.concat(F.lit("^"), col_name, F.lit("$"))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."))
    return F.transform(ngrams, lambda ngram: F.concat(F.lit(f"{col_name} "), ngram))


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier. Predicts ``base_rate`` unless it was trained on both classes."""

    features: UrlFeatures
    regression: LogisticRegressionModel | None
    base_rate: float

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_probability`` to rows that have a ``host`` and a ``path``."""
        if self.regression is None:
            return urls.withColumn("block_probability", F.lit(self.base_rate))
        wrapped = urls.select("host", "path", F.struct("*").alias("row"))
        scored = self.regression.transform(self.features.add(wrapped, "features"))
        block_probability = vector_to_array("probability")[1]
        row = (
            F.col("row").withField("block_probability", block_probability).alias("row")
        )
        return scored.select(row).select("row.*")


def split_urls(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``. Both are empty if the URL has no ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, n) for n in (1, 2)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    return pages.withColumns({"host": host, "path": path})


def fit_url_model(
    labelled_urls: DataFrame,
    features: UrlFeatures = UrlFeatures(),
    reg_param: float = 0.01,
) -> UrlModel:
    """Fit a classifier on ``url`` and the boolean label ``blocked``, skipping nulls in either."""
    examples = labelled_urls.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0, 1):
        return UrlModel(features, None, base_rate)
    regression = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=30, tol=1e-4
    )
    model = regression.fit(features.add(split_urls(examples), "features"))
    return UrlModel(features, model, base_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host, path, block_probability, rule, verdict``, replacing any columns of those names.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches,
    ``rule`` is null and the URL is blocked when its probability exceeds ``threshold``. A null or
    malformed URL is classified with an empty host and path. Each row is classified independently
    on its full URL, without a shuffle, so duplicate rows and other columns are preserved.
    """
    scored = model.score(split_urls(pages))
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    conditions = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
    ]
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    rule_names = [F.when(is_match, rule.name) for is_match, rule in conditions]
    rule_verdicts = [F.when(is_match, rule.verdict) for is_match, rule in conditions]
    return scored.withColumns(
        {
            "rule": F.coalesce(*rule_names, F.lit(None).cast("string")),
            "verdict": F.coalesce(*rule_verdicts, model_verdict),
        }
    )
