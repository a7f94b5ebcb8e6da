"""Test models against brute-force results, holdout months and known effects in synthetic data."""

import os
import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotawatch.functions.months import shift_month
from quotawatch.models import downgrades, expected_share, forecast, peers
from quotawatch.plans import audits, modelling, rules
from quotawatch.plans.common import read_snapshots
from quotawatch.sources.store import Store, Table
from tests.support import (
    CONSTRUCTION,
    DEC,
    HEALTHCARE,
    JAN,
    JUN,
    MANUFACTURING,
    NOV,
    SEP,
    query_relations,
    company,
    make_filing,
    collect_rows,
    write_inputs,
)

YEAR = [shift_month(JAN, offset) for offset in range(12)]
TRAJECTORIES_SQL = """
    SELECT company_id, sector_id, list(exact_pct ORDER BY month_no) AS course
    FROM snapshots WHERE year(snapshot_month) = 2023 GROUP BY ALL HAVING count(*) = 12
"""


def read_summary(spark, out_dir, name):
    [path] = Store(spark, out_dir).paths(Table(f"{name}_summary", ""))
    return pd.read_parquet(path)


def rmse(errors):
    return np.sqrt((errors**2).mean())


@pytest.mark.parametrize("inputs", ["awkward_dir", "sample_dir"])
def test_downgrade_risk_predicts_holdout_month(spark, request, store_dir, inputs):
    data_dir = request.getfixturevalue(inputs)
    risks = modelling.predict_downgrade(spark, data_dir, store_dir).toPandas()
    expected = query_relations(
        data_dir,
        """
        SELECT company_id, prev.band, cur.band_rank > prev.band_rank AS downgraded
        FROM previous_month prev LEFT JOIN report_month cur USING (company_id)
        WHERE prev.band <> 'Red'
        """,
    )
    assert len(risks.merge(expected)) == len(risks) == len(expected)
    assert risks.risk.between(0, 1).all()

    labelled = risks.dropna()
    labels = labelled.downgraded.astype(bool)
    margins = np.subtract.outer(
        labelled.risk[labels].to_numpy(), labelled.risk[~labels].to_numpy()
    )
    roc_auc = (np.sign(margins).mean() + 1) / 2
    [metrics] = read_summary(spark, store_dir, "downgrade_risks").itertuples()
    assert metrics.roc_area == pytest.approx(roc_auc, abs=0.005)
    assert (metrics.num_outcomes, metrics.downgrade_rate) == (
        len(labelled),
        labels.mean(),
    )
    if inputs == "sample_dir":
        assert roc_auc > 0.78
        assert labelled.risk.mean() == pytest.approx(labels.mean(), abs=0.025)


@pytest.mark.parametrize("inputs", ["awkward_dir", "sample_dir"])
def test_forecast_beats_naive_baseline(spark, request, store_dir, inputs):
    data_dir = request.getfixturevalue(inputs)
    sort_cols = ["company_id", "forecast_month"]
    result = modelling.forecast_company_share(spark, data_dir, store_dir)
    forecasts = result.orderBy(sort_cols).toPandas()
    expected = query_relations(
        data_dir,
        """
        SELECT origin.company_id, forecast_month, last_pct, exact_pct AS actual_pct
        FROM (SELECT company_id, exact_pct AS last_pct,
                     make_date(2023, unnest([10, 11, 12]), 1) AS forecast_month
              FROM snapshots WHERE snapshot_month = DATE '2023-09-01') origin
        LEFT JOIN snapshots
               ON snapshots.company_id = origin.company_id AND snapshot_month = forecast_month
        """,
    ).sort_values(sort_cols, ignore_index=True)
    pd.testing.assert_frame_equal(forecasts.drop(columns="forecast_pct"), expected)
    assert forecasts.forecast_pct.between(0, 100).all()

    errors = forecasts.forecast_pct - forecasts.actual_pct
    summary = read_summary(spark, store_dir, "forecasts").sort_values("forecast_month")
    rmse_by_month = errors.groupby(forecasts.forecast_month).apply(rmse)
    assert list(summary.forecast_rmse) == pytest.approx(list(rmse_by_month))
    assert rmse(errors) < 0.95 * rmse(forecasts.last_pct - forecasts.actual_pct) or (
        inputs == "awkward_dir"
    )


@pytest.mark.parametrize(
    "predict, month, column",
    [
        (lambda df: downgrades.predict_downgrade(df, NOV), NOV, "risk"),
        (lambda df: forecast.forecast_share(df, SEP, 3), SEP, "forecast_pct"),
    ],
    ids=["downgrade", "forecast"],
)
def test_later_months_do_not_leak_into_predictions(
    spark, small_dir, predict, month, column
):
    def collect_predictions(snapshots):
        result = predict(snapshots)
        return [row[column] for row in result.orderBy(result.columns[:2]).collect()]

    snapshots = read_snapshots(spark, small_dir)
    past_only_predictions = collect_predictions(
        snapshots.where(F.col("snapshot_month") <= month)
    )
    assert past_only_predictions == pytest.approx(
        collect_predictions(snapshots), abs=1e-9
    )


def test_predictions_without_history(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, companies=[company(1)], headcounts=[make_filing(1, SEP, 8, 1)]
    )
    assert (
        collect_rows(modelling.forecast_company_share(spark, data_dir), "forecast_pct")
        == [(12.5,)] * 3
    )
    assert collect_rows(modelling.predict_downgrade(spark, data_dir, month=SEP)) == [
        (1, "Green", 0.5, None)
    ]


@pytest.mark.parametrize("inputs", ["awkward_dir", "sample_dir"])
def test_clusters_are_compact_and_converged(spark, request, store_dir, inputs):
    data_dir = request.getfixturevalue(inputs)
    result = modelling.cluster_share_trajectories(spark, data_dir, store_dir).toPandas()
    companies = query_relations(data_dir, TRAJECTORIES_SQL)
    members = result.merge(companies)
    assert len(members) == len(result) == len(companies)
    trajectories = np.stack(members.course)
    centred = trajectories - trajectories.mean(axis=1, keepdims=True)
    centroids = np.stack(
        [centred[members.cluster_id == k].mean(axis=0) for k in range(5)]
    )
    distances = np.linalg.norm(centred[:, None] - centroids, axis=2)

    assert np.allclose(members.mean_pct, trajectories.mean(axis=1))
    assert np.allclose(
        members.distance, distances[np.arange(len(members)), members.cluster_id]
    )
    assert (distances.argmin(axis=1) == members.cluster_id).mean() > 0.98
    assert (members.distance**2).sum() < 0.85 * (
        (centred - centred.mean(axis=0)) ** 2
    ).sum()
    summary = read_summary(spark, store_dir, "trajectories").sort_values("cluster_id")
    assert np.allclose(np.stack(summary.centre), centroids)
    assert list(summary.num_companies) == list(members.groupby("cluster_id").size())


def test_fewer_distinct_trajectories_than_clusters(spark, tmp_path):
    filings = [make_filing(i, month, 10, i) for i in (1, 2) for month in YEAR]
    data_dir = write_inputs(
        tmp_path, companies=[company(1), company(2)], headcounts=filings
    )
    clustered = modelling.cluster_share_trajectories(spark, data_dir).orderBy(
        "company_id"
    )
    assert collect_rows(clustered) == [(1, 10.0, 0, 0.0), (2, 20.0, 0, 0.0)]


def assert_closest_peers(result, companies, tolerance):
    result = dict(list(result.sort_values("peer_rank").groupby("company_id")))
    for _, sector in companies.groupby("sector_id"):
        trajectories = np.stack(sector.course)
        for company_id, trajectory in zip(sector.company_id, trajectories):
            distances = pd.Series(
                np.linalg.norm(trajectories - trajectory, axis=1), sector.company_id
            )
            distances = distances.drop(company_id)
            if distances.empty:
                continue
            expected = np.sort(distances)[:5]
            actual = result.pop(company_id)
            assert list(actual.peer_rank) == list(range(1, len(expected) + 1))
            assert actual.peer_id.is_unique and actual.distance.is_monotonic_increasing
            assert np.allclose(actual.distance, distances[actual.peer_id])
            assert (actual.distance <= expected * (1 + tolerance) + 1e-9).all()
    assert not result


@pytest.mark.parametrize("inputs", ["awkward_dir", "sample_dir"])
def test_closest_peers(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    result = modelling.approx_closest_peers(spark, data_dir).toPandas()
    assert_closest_peers(
        result, query_relations(data_dir, TRAJECTORIES_SQL), tolerance=0.1
    )


@pytest.mark.parametrize("tolerance", [0.0, 0.1])
def test_closest_peers_with_many_boxes_and_duplicate_trajectories(
    spark, configure, tolerance
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = np.random.default_rng(6)
    random_walks = rng.uniform(0, 40, (700, 1)) + rng.normal(size=(700, 12)).cumsum(
        axis=1
    )
    sparse_vectors = 5.0 * (rng.random((200, 12)) < 0.1)
    trajectories = np.concatenate([random_walks, sparse_vectors, np.zeros((400, 12))])
    sectors = [2, 3, 3, 3] + [4] * 40 + [1] * (len(trajectories) - 44)
    companies = pd.DataFrame(
        {
            "company_id": rng.permutation(len(trajectories)),
            "sector_id": sectors,
            "course": list(trajectories),
        }
    )
    rows = zip(companies.company_id.tolist(), sectors, trajectories.tolist())
    input_df = spark.createDataFrame(
        rows, "company_id BIGINT, sector_id BIGINT, course ARRAY<DOUBLE>"
    )
    result = peers.find_nearest_peers(
        input_df, count=5, tolerance=tolerance, box_size=24
    )
    assert_closest_peers(result.toPandas(), companies, tolerance)


@pytest.fixture
def many_labels_dir(tmp_path):
    rng = random.Random(3)
    cities = [None, "", *"abcdefgh"]
    sizes = [None, *map(str, range(350))]
    companies = [
        company(i, rng.randint(1, 7), None, rng.choice(cities), rng.choice(sizes))
        for i in range(1500)
    ]
    filings = [make_filing(i, DEC, 97, rng.randint(0, 97)) for i in range(1500)]
    return write_inputs(tmp_path, companies=companies, headcounts=filings)


def test_unconverged_fit_raises(spark, small_dir):
    with pytest.raises(ArithmeticError, match="unfinished"):
        expected_share.expected_share(
            read_snapshots(spark, small_dir), DEC, max_passes=2
        )


@pytest.mark.parametrize(
    "inputs", ["awkward_dir", "small_dir", "sample_dir", "many_labels_dir"]
)
def test_expected_share_matches_least_squares_fit(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    num_checkpoints = len(os.listdir(checkpoint_dir))
    result = modelling.expected_share_by_profile(spark, data_dir).toPandas()
    assert len(os.listdir(checkpoint_dir)) == num_checkpoints + 1
    companies = query_relations(
        data_dir,
        "SELECT company_id, sector_id, city, size_cat, exact_pct FROM report_month",
    )
    joined = result.merge(companies)
    assert len(joined) == len(result) == len(companies)
    factors = joined[["sector_id", "city", "size_cat"]].map(repr)
    design_matrix = pd.get_dummies(factors).to_numpy(float)
    fitted = (
        design_matrix @ np.linalg.lstsq(design_matrix, joined.exact_pct, rcond=1e-10)[0]
    )
    assert np.allclose(joined.saudi_pct, joined.exact_pct)
    assert abs(joined.expected_pct - fitted).max() <= 0.00005 + 1e-8


def test_quota_gaming_companies_rank_above_honest_companies(spark, tmp_path):
    rng, filings = random.Random(7), []
    near_threshold_id = 100
    late_correction_id = 101
    small_company_id = 102
    for month in YEAR:
        for honest_id in range(40):
            filings.append(make_filing(honest_id, month, 500, rng.randint(30, 75)))
        total = rng.randint(400, 600)
        filings.append(make_filing(near_threshold_id, month, total, -(-total // 10)))
        filings.append(make_filing(late_correction_id, month, 500, 40))
        filings.append(
            make_filing(late_correction_id, month, 500, 58, datetime(2024, 3, 1))
        )
        filings.append(make_filing(small_company_id, month, 10, 1))
    invalid_filings = [
        make_filing(None, DEC, 10, 1),
        make_filing(near_threshold_id, DEC, None, 1),
        make_filing(999, DEC, 10, 1),
    ]
    companies = map(
        company, [*range(41), near_threshold_id, late_correction_id, small_company_id]
    )
    data_dir = write_inputs(
        tmp_path, companies=companies, headcounts=filings * 2 + invalid_filings
    )

    ranked = (
        audits.score_quota_gaming(spark, data_dir).orderBy("inspection_rank").toPandas()
    )
    assert list(ranked.inspection_rank) == list(range(1, 44))
    assert ranked.gaming_score.is_monotonic_decreasing
    assert set(ranked.company_id[:2]) == {near_threshold_id, late_correction_id}
    assert ranked.gaming_score[1] > 4 * ranked.gaming_score[2]
    ranked = ranked.set_index("company_id")
    assert (
        ranked.months_hugging[near_threshold_id],
        ranked.rescues[late_correction_id],
    ) == (12, 12)
    assert (
        ranked.months_hugging[small_company_id],
        ranked.gaming_score[small_company_id],
    ) == (12, 0)


def test_recovers_simulated_revision_effect(spark, tmp_path):
    rng, companies, filings = random.Random(8), [], []
    for company_id in range(360):
        sector = (CONSTRUCTION, MANUFACTURING, HEALTHCARE)[company_id % 3]
        size = ("Large", None)[company_id % 2]
        companies.append(company(company_id, sector, size=size))
        baseline = rng.randint(100, 300)
        for month_index, month in enumerate(YEAR):
            # All companies trend upwards, large ones faster. This is not a revision effect.
            trend = month_index * (9 if size else 3)
            effect = {CONSTRUCTION: 20 if size else 0, MANUFACTURING: 50}.get(sector, 0)
            saudi = baseline + trend + effect * (month >= JUN) + rng.randint(-5, 5)
            filings.append(make_filing(company_id, month, 1000, saudi))
    revisions = [
        (1, CONSTRUCTION, "Large", JUN, 0.06, 0.11, 0.18),
        (2, CONSTRUCTION, "Large", JUN, 0.06, 0.125, 0.18),
        (3, MANUFACTURING, None, JUN, 0.05, 0.15, 0.18),
        (4, MANUFACTURING, None, date(2023, 8, 1), 0.05, 0.14, 0.18),
        (5, HEALTHCARE, None, date(2030, 1, 1), 0.1, 0.2, 0.3),
    ]
    data_dir = write_inputs(
        tmp_path, companies=companies, headcounts=filings, threshold_revisions=revisions
    )
    superseded, isolated, overlapping, no_effect, future = (
        rules.estimate_revision_effects(spark, data_dir)
        .orderBy("revision_id")
        .collect()
    )
    assert (isolated.num_governed, isolated.num_controls, isolated.overlaps) == (
        60,
        60,
        False,
    )
    assert isolated.floor_change_pp == pytest.approx(2.5)
    assert 0.03 < isolated.std_error_pp < 0.07
    assert isolated.effect_pp == pytest.approx(2.0, abs=3 * isolated.std_error_pp)
    assert isolated.effect_saudi_staff == pytest.approx(60 * 20, rel=0.1)
    assert (overlapping.num_governed, overlapping.num_controls) == (120, 180)
    assert overlapping.overlaps and overlapping.effect_pp == pytest.approx(
        5.0, abs=0.15
    )
    assert no_effect.overlaps and no_effect.floor_change_pp == pytest.approx(-1.0)
    for unassessed in (superseded, future):
        assert (unassessed.num_governed, unassessed.effect_pp) == (0, None)


def test_revision_effects_and_gaming_scores_handle_edge_cases(spark, awkward_dir):
    effects = rules.estimate_revision_effects(spark, awkward_dir).toPandas()
    assert sorted(effects.revision_id) == list(range(60))
    assert (effects.effect_pp.notna() == (effects.num_governed > 0)).all()
    scores = audits.score_quota_gaming(spark, awkward_dir).toPandas()
    filers = query_relations(awkward_dir, "SELECT DISTINCT company_id FROM snapshots")
    assert sorted(scores.company_id) == sorted(filers.company_id)
    assert (scores.gaming_score >= 0).all()
