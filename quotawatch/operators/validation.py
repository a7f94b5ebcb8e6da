"""Data quality checks that count constraint violations, since Parquet enforces no constraints.

Each check returns rows of ``rule, violations``. Except for ``not_null``, a rule skips rows with a
null in any column it tests.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.aggregates import sum_or_zero
from quotawatch.functions.quota import SIZES
from quotawatch.operators.snapshots import HEADCOUNTS, SNAPSHOT_KEY, is_first_of_month


def not_null(columns: Sequence[str]) -> dict[str, Column]:
    """Build a row-level not-null rule for each of ``columns``."""
    return {f"not_null:{name}": F.col(name).isNull() for name in columns}


def domain_rule(column: str, values: Sequence[str]) -> dict[str, Column]:
    """Build a row-level rule requiring ``column`` to exactly match one of ``values``."""
    return {f"domain:{column}": ~F.col(column).isin(*values)}


def count_row_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count violations in a single scan. ``rules`` maps rule names to violation conditions."""
    counts = df.agg(
        *[F.count_if(is_violated).alias(rule) for rule, is_violated in rules.items()]
    )
    return counts.unpivot([], list(rules), "rule", "violations")


def count_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows with a duplicate key, excluding the first occurrence of each key."""
    duplicate_count = F.col("count") - 1
    return _sum_violations(
        _count_rows_per_key(df, columns), f"unique:{','.join(columns)}", duplicate_count
    )


def foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Count child rows whose key is missing from the parent, pre-aggregating to avoid join skew."""
    orphans = _count_rows_per_key(child, [key]).join(parent, key, "left_anti")
    return _sum_violations(orphans, f"foreign_key:{key}", F.col("count"))


def aggregate_filing_checks(headcounts: DataFrame) -> DataFrame:
    """Compute each company's filing ``count`` and violations per rule in a single scan."""
    total, saudi = map(F.col, HEADCOUNTS)
    rules = {
        **not_null(SNAPSHOT_KEY + HEADCOUNTS),
        "first_of_month": ~is_first_of_month(),
        "total_positive": total <= 0,
        "saudi_range": total.isNotNull() & ~saudi.between(0, total),
    }
    violation_counts = [
        F.count_if(is_violated).alias(rule) for rule, is_violated in rules.items()
    ]
    per_month = headcounts.groupBy(SNAPSHOT_KEY).agg(
        F.count("*").alias("count"), *violation_counts
    )
    has_key = F.col("company_id").isNotNull() & F.col("snapshot_month").isNotNull()
    return per_month.groupBy("company_id").agg(
        *[F.sum(name).alias(name) for name in ("count", *rules)],
        F.sum(F.when(has_key, F.col("count") - 1)).alias("unique_grain"),
    )


def _summarize_filing_checks(
    filing_checks: DataFrame, companies: DataFrame
) -> DataFrame:
    registered = (
        companies.select("company_id").distinct().withColumn("known", F.lit(True))
    )
    orphan_count = F.when(
        F.col("known").isNull() & F.col("company_id").isNotNull(), F.col("count")
    )
    joined = filing_checks.join(registered, "company_id", "left")
    company_violations = joined.withColumn("foreign_key:company_id", orphan_count)
    rule_names = company_violations.drop("company_id", "count", "known").columns
    counts = company_violations.agg(
        *[sum_or_zero(F.col(name)).alias(name) for name in rule_names]
    )
    return counts.unpivot([], rule_names, "rule", "violations")


def validate_tables(
    headcounts: DataFrame,
    companies: DataFrame,
    sectors: DataFrame,
    filing_checks: DataFrame | None = None,
) -> DataFrame:
    """Validate the three raw tables and return ``table_name, rule, violations``, including zeros.

    Pass the result of ``aggregate_filing_checks`` as ``filing_checks`` to avoid recomputing it.
    """
    checks = {
        "sectors": [
            count_row_violations(sectors, not_null(sectors.columns)),
            count_duplicate_keys(sectors, ["sector_id"]),
        ],
        "companies": [
            count_row_violations(
                companies, not_null(companies.columns) | domain_rule("size_cat", SIZES)
            ),
            count_duplicate_keys(companies, ["company_id"]),
            foreign_key(companies, sectors, "sector_id"),
        ],
        "headcounts": [
            _summarize_filing_checks(
                (
                    aggregate_filing_checks(headcounts)
                    if filing_checks is None
                    else filing_checks
                ),
                companies,
            ),
            count_duplicate_keys(headcounts, ["filing_id"]),
        ],
    }
    labelled_results = [
        result.select(F.lit(table_name).alias("table_name"), "rule", "violations")
        for table_name, results in checks.items()
        for result in results
    ]
    return reduce(DataFrame.unionByName, labelled_results)


def _count_rows_per_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(columns)).groupBy(*columns).count()


def _sum_violations(df: DataFrame, rule: str, violations: Column) -> DataFrame:
    return df.agg(
        F.lit(rule).alias("rule"), sum_or_zero(violations).alias("violations")
    )
