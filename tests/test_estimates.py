"""Test that sketch and sample estimates stay within their documented error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotawatch.operators import audits as audit_operators
from quotawatch.operators.filings import frequent_filers
from quotawatch.operators.sketches import PERCENTILES, roll_up_sketches
from quotawatch.plans import audits, benchmarks
from quotawatch.plans.common import read_snapshots
from quotawatch.sources.store import Store
from quotawatch.sources.tables import NONCOMPLIANCE_SKETCHES
from tests.support import DEC, query_relations, sorted_rows


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_noncompliant_companies(spark, data_dir, store_dir):
    estimates = benchmarks.approx_noncompliant_companies(spark, data_dir, store_dir)
    exact = query_relations(
        data_dir,
        """
        SELECT sector_id, date_trunc('quarter', snapshot_month)::DATE AS quarter_start,
               count(*) AS appearances, count(DISTINCT company_id) AS companies
        FROM snapshots WHERE band_rank > 3 GROUP BY CUBE (1, 2)
        """,
    )
    joined = estimates.toPandas().merge(exact)
    assert len(joined) == len(exact) == estimates.count()
    assert (
        abs(joined.approx_companies - joined.companies) <= 0.03 * joined.companies + 1
    ).all()
    sketches_df = Store(spark, store_dir).read(NONCOMPLIANCE_SKETCHES)
    assert roll_up_sketches(sketches_df).count() == len(exact)


def test_share_quantiles(spark, data_dir):
    estimates = benchmarks.approx_share_quantiles(spark, data_dir).collect()
    values = query_relations(
        data_dir, "SELECT sector_id, snapshot_month, exact_pct FROM snapshots"
    )
    groups = dict(list(values.groupby(["sector_id", "snapshot_month"]).exact_pct))
    assert len(estimates) == len(groups)
    for sector_id, month, size, *quantiles in estimates:
        group = np.sort(groups[sector_id, month])
        assert size == len(group)
        assert quantiles == sorted(quantiles)
        for percentile, estimate in zip(PERCENTILES, quantiles, strict=True):
            ranks = np.flatnonzero(np.isclose(group, estimate, rtol=1e-12, atol=0)) + 1
            assert abs(ranks - percentile / 100 * size).min() <= 0.003 * size + 1


def test_frequent_filers(spark, data_dir):
    estimates = dict(audits.approx_frequent_filers(spark, data_dir).collect())
    rows = query_relations(
        data_dir, "SELECT company_id FROM headcounts WHERE company_id IS NOT NULL"
    )
    exact = rows.company_id.value_counts()
    assert set(exact.index[exact >= 0.018 * len(rows)]) <= set(estimates)
    assert set(estimates) <= set(exact.index[exact >= 0.012 * len(rows)])
    assert all(
        abs(estimates[filer] - exact[filer]) <= 0.003 * len(rows) for filer in estimates
    )


def test_frequent_filers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    company_id = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id < 9_000, -2)
        .when(row_id % 150 == 1, -3)
        .when(row_id % 10 > 0, row_id)
    )
    filings_df = spark.range(300_000, numPartitions=5).select(
        company_id.alias("company_id")
    )
    estimates = dict(frequent_filers(filings_df, min_share=0.015).collect())
    assert estimates == pytest.approx({-1: 100_000, -2: 6_000}, abs=900)


def test_sample_covers_every_stratum_and_is_representative(spark, data_dir):
    sample = audits.audit_sample(spark, data_dir).toPandas()
    columns = "company_id, sector_id, band, total_headcount"
    population = query_relations(data_dir, f"SELECT {columns} FROM report_month")
    joined = sample.merge(population)
    assert len(joined) == len(sample) == sample.company_id.nunique()
    stratum_samples = dict(list(joined.groupby(["sector_id", "band"])))
    for stratum, size in population.groupby(["sector_id", "band"]).size().items():
        assert sorted(stratum_samples[stratum].draw_no) == list(
            range(1, math.ceil(size / 20) + 1)
        )
        assert set(stratum_samples[stratum].stratum_size) == {size}
        assert stratum_samples[stratum].weight.sum() == pytest.approx(size)
    if len(joined) >= 500:
        small_company_share = np.average(
            joined.total_headcount < 50, weights=joined.weight
        )
        assert small_company_share == pytest.approx(
            (population.total_headcount < 50).mean(), abs=0.06
        )


def test_sample_depends_on_seed_but_not_on_partitioning(spark, sample_dir):
    def draw_sample(snapshots, seed):
        return sorted_rows(
            audit_operators.audit_sample(snapshots, DEC, one_in=20, seed=seed)
        )

    snapshots = read_snapshots(spark, sample_dir)
    baseline = draw_sample(snapshots, seed=1)
    assert draw_sample(snapshots.repartition(5), seed=1) == baseline
    overlap = {row[3] for row in baseline} & {
        row[3] for row in draw_sample(snapshots, seed=2)
    }
    assert len(overlap) < len(baseline) / 2
