"""Entity resolution for register entries that refer to the same employer.

Entries are never compared pairwise. Each is linked to the lowest id that shares its match key, so
the cost stays linear however many entries share a key.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotawatch.functions.text import bare_words, tidy
from quotawatch.operators.graph import connected_components
from quotawatch.operators.register import valid_updates, is_upsert
from quotawatch.operators.skew import salted_join
from quotawatch.operators.snapshots import FILING_ORDER, HEADCOUNTS, filter_months
from quotawatch.sources.scratch import materialize


def namesake_companies(companies: DataFrame) -> DataFrame:
    """Find companies with the same name and city, ignoring case, spacing and Unicode form."""
    entries = materialize(
        _normalize_entries(companies, tidy).select(
            "company_id", _match_key().alias("label")
        )
    )
    duplicate_groups = (
        entries.groupBy("label")
        .agg(
            F.min("company_id").alias("first_company_id"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") >= 2)
    )
    return salted_join(entries, duplicate_groups, "label", "inner").drop("label")


def match_duplicate_employers(
    companies: DataFrame, updates: DataFrame, min_score: float = 0.0
) -> DataFrame:
    """Map every register entry to one ``employer_id``, the lowest id among its duplicates.

    Every name and city an entry has had, in the register or in an amendment, counts as an alias,
    so matches survive a rename. Case, accents and punctuation are ignored. Two entries are linked
    if they have aliases in the same city with

    * the same name, or
    * names that differ by one deleted letter or one transposition of adjacent letters, or
    * names that differ by one substituted letter, and the same sector. A substitution often
      produces a different real name, so it needs this extra evidence.

    Digits are never treated as typos: "Branch 2" and "Branch 3" do not match. Links are transitive.

    A link's score is the fraction of the longer name unaffected by the typo, or 1 for an exact
    match. A one-letter difference matters more in a short name than in a long one, so
    ``min_score`` can be used to exclude weak links.

    Returns ``company_id, employer_id, is_duplicate, matched_by, match_score``. The last two are the
    match type (``same name`` or ``typo``) and score of the entry's strongest link.
    """
    columns = ["company_id", "company_name", "city", "sector_id"]
    entries = companies.select(columns).union(
        valid_updates(updates).filter(is_upsert()).select(columns)
    )
    aliases = materialize(_normalize_entries(entries, bare_words)).withColumn(
        "label", _match_key("sector_id")
    )
    names = aliases.groupBy("city", "name", "sector_id").agg(
        F.min("company_id").alias("one")
    )
    keyed_names = names.select("one", _match_key("sector_id").alias("label"))
    exact_matches = salted_join(aliases, keyed_names, "label", "inner")
    links = materialize(
        _find_typo_links(names)
        .union(exact_matches.select("one", "company_id", F.lit(1.0)))
        .filter((F.col("one") != F.col("other")) & (F.col("score") >= min_score))
    )

    best_matches = (
        links.select(F.explode(F.array("one", "other")).alias("company_id"), "score")
        .groupBy("company_id")
        .agg(F.max("score").alias("match_score"))
        .withColumn(
            "matched_by",
            F.when(F.col("match_score") == 1, "same name").otherwise("typo"),
        )
    )
    duplicates = connected_components(links).toDF("company_id", "employer_id")
    return (
        entries.select("company_id")
        .distinct()
        .join(duplicates, "company_id", "left")
        .join(best_matches, "company_id", "left")
        .select(
            "company_id",
            F.coalesce("employer_id", "company_id").alias("employer_id"),
            F.col("employer_id").isNotNull().alias("is_duplicate"),
            "matched_by",
            "match_score",
        )
    )


def consolidate_employers(
    snapshots: DataFrame, employers: DataFrame, month: date, tolerance: float = 0.05
) -> DataFrame:
    """Deduplicate the snapshots of ``month`` against each employer's largest entry.

    ``employers`` is the output of ``match_duplicate_employers``. An entry duplicates the largest if
    it is in the same band and both its headcounts differ by at most ``tolerance`` of the larger
    total. It is then counted in the largest entry's ``num_entries`` and ``double_counted_staff``.
    Any other entry may describe a different workforce, so it keeps its row and all rows of its
    employer are flagged with ``has_conflict``.
    """
    entry_struct = F.struct(
        "total_headcount", *FILING_ORDER, "company_id", "saudi_headcount", "band"
    )
    matched = filter_months(snapshots, month).join(employers, "company_id")
    entries = materialize(matched.select("employer_id", entry_struct.alias("own")))
    current = F.col("own")
    largest = F.col("largest")
    retained = F.col("kept")
    max_difference = F.greatest(
        *[F.abs(largest[name] - current[name]) for name in HEADCOUNTS]
    )
    within_tolerance = max_difference / largest["total_headcount"] <= tolerance
    matches_largest = within_tolerance & (current["band"] == largest["band"])
    largest_entries = entries.groupBy("employer_id").agg(
        F.max(current).alias("largest"), F.count("*")
    )
    return (
        salted_join(
            entries,
            largest_entries.toDF("employer_id", "largest", "all_entries"),
            "employer_id",
        )
        .groupBy(
            "employer_id",
            "all_entries",
            F.when(matches_largest, largest).otherwise(current).alias("kept"),
        )
        .agg(
            F.count("*").alias("num_entries"),
            F.sum(current["total_headcount"]).alias("staff_filed"),
        )
        .select(
            "employer_id",
            "num_entries",
            *[
                retained[name].alias(name)
                for name in ("company_id", *HEADCOUNTS, "band")
            ],
            (F.col("staff_filed") - retained["total_headcount"]).alias(
                "double_counted_staff"
            ),
            (F.col("num_entries") < F.col("all_entries")).alias("has_conflict"),
        )
    )


def _normalize_entries(
    entries: DataFrame, normalize: Callable[[Column], Column]
) -> DataFrame:
    """Normalize ``name`` and ``city``. Entries with either blank are dropped and never match."""
    return entries.select(
        "company_id",
        "sector_id",
        normalize(F.col("company_name")).alias("name"),
        normalize(F.col("city")).alias("city"),
    ).dropna(subset=["name", "city"])


def _match_key(*extra_columns: str) -> Column:
    """Build a join key from name, city and ``extra_columns``.

    A newline is a safe delimiter because neither normalizer's output contains one.
    """
    return F.concat_ws("\n", "name", "city", *extra_columns)


def _find_typo_links(names: DataFrame) -> DataFrame:
    """Link names in the same city that are equal or one typo apart, as ``one, other, score``.

    Each name is expanded into itself (position 0) and all its single-character deletions. Names
    one typo apart then share a variant, and the deletion positions identify the type of typo.
    Only a limited number of names can produce a given variant, so the alphabet size bounds the
    window partitions.
    """
    position = F.col("position")
    company_id = F.col("one")
    score = F.when(position > 0, 1 - 1 / F.length("name")).otherwise(1.0)
    deleted_letter = F.when(
        position > 0, F.substr("name", position, F.lit(1))
    ).otherwise("")
    variant = F.concat(F.left("name", position - 1), F.substr("name", position + 1))
    # Replace the variant with a 128-bit hash so that long names cost no more to shuffle.
    hash_columns = [
        F.xxhash64(F.lit(half), "city", "remainder").alias(half)
        for half in ("high", "low")
    ]
    candidates = (
        names.withColumn("position", F.explode(F.sequence(F.lit(0), F.length("name"))))
        .withColumns({"letter": deleted_letter, "remainder": variant})
        .select(
            "one",
            "sector_id",
            "position",
            "letter",
            score.alias("score"),
            *hash_columns,
        )
        .withColumn("sharers", F.count("*").over(Window.partitionBy("high")))
        .filter((F.col("sharers") > 1) & ~F.col("letter").rlike(r"\p{N}"))
    )

    def variant_window(*columns: str) -> WindowSpec:
        return Window.partitionBy("high", "low", *columns)

    exact_or_deletion_id = F.min(F.when(position == 0, company_id)).over(
        variant_window()
    )
    transposition_id = F.min(company_id).over(
        variant_window("letter").orderBy(position).rangeBetween(-1, -1)
    )
    substitution_id = F.min(company_id).over(variant_window("position", "sector_id"))
    matched_ids = F.array(
        exact_or_deletion_id,
        transposition_id,
        F.when(F.col("sector_id").isNotNull(), substitution_id),
    )
    return candidates.withColumn("others", matched_ids).select(
        "one", F.explode("others").alias("other"), "score"
    )
