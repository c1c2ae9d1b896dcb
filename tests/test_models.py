"""Tests for regression, approximate statistics and ML models against exact or held-out results."""

from __future__ import annotations

from collections import defaultdict
from itertools import product
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazemart.functions.times import HOUR
from hazemart.models import clusters, forecast
from hazemart.models.regression import fit_least_squares
from hazemart.queries import statistics
from hazemart.queries.specs import expand_includes
from hazemart.sources.store import TableStore
from hazemart.tables import HOURLY_FACT, WEATHER_MEASURES
from tests.awkward_tables import build_edge_case_tables
from tests.support import at, create_df, rows_of, run_duckdb_query, write_tables

EXAMPLES_SQL = expand_includes("""
    SELECT f.station_code, f.date_heure_utc, f.parameter_code, f.seuil_oms_depasse,
        earlier.seuil_oms_depasse
    FROM {{series_facts}} f JOIN fait_pollution_heure earlier USING (id_station, id_polluant)
    WHERE earlier.date_heure_utc = f.date_heure_utc - INTERVAL 1 HOUR
        AND parameter_code IN ('pm25', 'pm10', 'no2', 'o3')""")
TRAIN_TEST_CUTOFF = at("2024-01-01")


@pytest.fixture(params=["larger_sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def group_rows_by_key(rows, key_length: int) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[:key_length]].append(row[key_length:])
    return groups


@pytest.mark.parametrize(
    "query",
    [
        statistics.weather_regression,
        statistics.approx_value_percentiles,
        statistics.approx_network_coverage,
        statistics.exceedance_forecast,
        statistics.next_hour_outlook,
        statistics.station_profile_clusters,
    ],
)
def test_empty_tables_return_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_regression_matches_numpy(spark, folder):
    sql = f"""SELECT parameter_code, 1, {", ".join(WEATHER_MEASURES)}, valeur
        FROM fait_pollution_heure JOIN dim_polluant USING (id_polluant)"""
    facts = group_rows_by_key(run_duckdb_query(folder, sql)[1], 1)
    fits = statistics.weather_regression(spark, folder).collect()
    assert len(fits) == len(facts)
    for code, count, *fit in fits:
        data = np.array(facts[code,], dtype=float)
        coefficients, residual, *_ = np.linalg.lstsq(data[:, :-1], data[:, -1])
        assert count == len(data)
        r2 = 1 - residual[0] / (data[:, -1].var() * count)
        assert fit == pytest.approx([*coefficients, r2], rel=1e-8)


def test_regression_returns_null_only_for_rank_deficient_inputs(spark):
    cases = {
        "collinear": [(0.1, 0.3, 1), (0.2, 0.6, 5), (0.7, 2.1, 2), (1.1, 3.3, 2)],
        "constant predictor": [(1, 0.1, 1), (2, 0.1, 5), (3, 0.1, 2)],
        "constant target": [(1, 0, 7), (0, 1, 7), (1, 1, 7)],
        "nearly collinear": [(0, 0, 1), (9000, 9000, 1), (9000, 9000.01, 2)],
        "too few": [(1, 2, 3), (2, 1, 4)],
    }
    rows = [
        {"unite": name, "temperature_c": x1, "precipitation_mm": x2, "valeur": y}
        for name, points in cases.items()
        for x1, x2, y in points
    ]
    predictors = ["temperature_c", "precipitation_mm"]
    fits_df = fit_least_squares(
        create_df(spark, HOURLY_FACT, rows), ["unite"], predictors, "valeur"
    )
    assert dict(rows_of(fits_df, "unite", "fit")) == dict.fromkeys(cases) | {
        "constant target": [7, 0, 0, None],
        "nearly collinear": [1, -100, 100, 1],
    }


def test_approx_percentiles_are_within_rank_error_tolerance(spark, folder):
    sql = expand_includes(
        "SELECT pays_code, annee, parameter_code, valeur FROM {{star}} ORDER BY valeur"
    )
    groups = group_rows_by_key(run_duckdb_query(folder, sql)[1], 3)
    estimates = statistics.approx_value_percentiles(spark, folder).collect()
    assert {row[:3]: row.fact_rows for row in estimates} == {
        k: len(v) for k, v in groups.items()
    }
    for row in estimates:
        assert row.p50 <= row.p90 <= row.p98
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.98, row.p98)):
            ranks = [
                rank
                for rank, (value,) in enumerate(groups[row[:3]], 1)
                if value == estimate
            ]
            rank_error = min(abs(rank - quantile * row.fact_rows) for rank in ranks)
            assert rank_error <= 0.01 * row.fact_rows + 1


def test_distinct_counts_are_within_five_percent(spark, folder):
    sql = """
        SELECT period, count(*), count(DISTINCT station_code), count(DISTINCT sensor_id),
            count(DISTINCT (station_code, date_trunc('hour', date_heure_utc)))
        FROM (
            SELECT *, unnest([date_heure_utc::DATE::TEXT, strftime(date_heure_utc, '%Y-%m'), 'all'])
                AS period
            FROM stg_pollution_mesure WHERE date_heure_utc IS NOT NULL AND valeur IS NOT NULL)
        GROUP BY period ORDER BY period"""
    estimates = rows_of(statistics.approx_network_coverage(spark, folder))
    for estimate, exact in zip(
        estimates, run_duckdb_query(folder, sql)[1], strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_saved_forecast_model_beats_persistence_baseline_on_test_set(
    spark, larger_sample, tmp_path
):
    examples = sorted(run_duckdb_query(larger_sample, EXAMPLES_SQL)[1])
    train_rows = [row[3:] for row in examples if row[1] < TRAIN_TEST_CUTOFF]
    test_rows = [row for row in examples if row[1] >= TRAIN_TEST_CUTOFF]
    rates = {
        flag: fmean(label for label, prev in train_rows if prev == flag)
        for flag in (False, True)
    }
    baseline_brier_score = fmean(
        (rates[prev] - label) ** 2 for *_, label, prev in test_rows
    )

    scored = rows_of(
        statistics.exceedance_forecast(
            spark, larger_sample, TRAIN_TEST_CUTOFF, str(tmp_path)
        )
    )
    assert [row[:4] for row in scored] == [row[:4] for row in test_rows]
    assert all(0 <= row[4] <= 1 for row in scored)
    assert (
        fmean((probability - label) ** 2 for *_, label, probability in scored)
        < 0.9 * baseline_brier_score
    )

    model = TableStore(spark, str(tmp_path)).read(forecast.MODEL_TABLE)
    examples_df = forecast.examples(
        forecast.build_hourly_features(TableStore(spark, larger_sample))
    )
    assert (
        rows_of(
            forecast.score(examples_df.filter("year(date_heure_utc) >= 2024"), model)
        )
        == scored
    )


def test_forecast_does_not_leak_current_or_future_hours(spark, awkward, tmp_path):
    cutoff = at("2024-12-20 12:00")
    tables = build_edge_case_tables()
    overrides = {
        "valeur": 777,
        "seuil_oms_depasse": True,
        "vitesse_vent_10m_ms": 0,
        "rain_flag": True,
    }
    tables[HOURLY_FACT] = [
        fact | overrides if fact["date_heure_utc"] >= cutoff else fact
        for fact in tables[HOURLY_FACT]
    ]
    original, modified = (
        rows_of(statistics.exceedance_forecast(spark, folder).drop("exceeded"))
        for folder in (awkward, write_tables(tmp_path, tables))
    )
    changed_hours = [
        old[1] for old, new in zip(original, modified, strict=True) if old != new
    ]
    assert min(changed_hours) == cutoff + HOUR


def test_forecast_learns_lagged_wind_effect(spark, tmp_path):
    is_calm = np.random.default_rng(0).random(4000) < 0.5
    facts = [
        {
            "date_heure_utc": TRAIN_TEST_CUTOFF + (step - 3800) * HOUR,
            "vitesse_vent_10m_ms": 0 if is_calm[step] else 8,
            "seuil_oms_depasse": bool(is_calm[step - 1]),
        }
        for step in range(len(is_calm))
    ]
    folder = write_tables(tmp_path, build_edge_case_tables() | {HOURLY_FACT: facts})
    scored = rows_of(
        statistics.exceedance_forecast(spark, folder), "exceeded", "probability"
    )
    assert all(abs(probability - exceeded) < 0.2 for exceeded, probability in scored)


def test_outlook_predicts_next_hour_for_each_series(spark, larger_sample):
    sql = expand_includes("""
        SELECT station_code, parameter_code, max(date_heure_utc) + INTERVAL 1 HOUR,
            arg_max(seuil_oms_depasse, date_heure_utc)
        FROM {{series_facts}} WHERE parameter_code IN ('pm25', 'pm10', 'no2', 'o3')
        GROUP BY ALL ORDER BY ALL""")
    series_ends = run_duckdb_query(larger_sample, sql)[1]
    outlook = rows_of(statistics.next_hour_outlook(spark, larger_sample))
    assert [row[:3] for row in outlook] == [row[:3] for row in series_ends]
    probabilities = group_rows_by_key(
        [(end[3], row[3]) for end, row in zip(series_ends, outlook, strict=True)], 1
    )
    assert np.mean(probabilities[False,]) < 0.2 < 0.6 < np.mean(probabilities[True,])


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    groups = (points[labels == label] for label in set(labels))
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def compute_cluster_labels(
    spark, points: np.ndarray, partitions: int = 1
) -> np.ndarray:
    df = spark.createDataFrame(
        pa.table({"id": range(len(points)), "v": points.tolist()})
    )
    assignments_df, _ = clusters.k_means(
        df.repartition(partitions), "v", width=points.shape[1], k=4
    )
    return np.array([label for _, label in rows_of(assignments_df, "id", "cluster_no")])


@pytest.mark.parametrize("seed", range(3))
def test_k_means_matches_brute_force_optimum_on_small_input(spark, seed):
    points = np.random.default_rng(seed).normal(size=(8, 3))
    min_wcss = min(
        within_cluster_sum_of_squares(points, np.array([0, *s]))
        for s in product(range(4), repeat=7)
    )
    assert within_cluster_sum_of_squares(
        points, compute_cluster_labels(spark, points)
    ) == pytest.approx(min_wcss)


def test_k_means_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(0)
    true_labels = rng.integers(4, size=1500)
    points = rng.normal(size=(4, 24))[true_labels] + rng.normal(
        scale=2, size=(1500, 24)
    )
    labels = compute_cluster_labels(spark, points)
    assert within_cluster_sum_of_squares(
        points, labels
    ) <= within_cluster_sum_of_squares(points, true_labels)
    assert (compute_cluster_labels(spark, points, partitions=3) == labels).all()


def test_k_means_finds_small_outlying_clusters_in_imbalanced_data(spark):
    true_labels = np.repeat(range(4), [4096, 1024, 3, 2])
    centroids = np.array([[0, 0], [1, 0], [0, 30], [-30, 0]])
    points = centroids[true_labels] + np.random.default_rng(0).normal(
        scale=0.1, size=(len(true_labels), 2)
    )
    wcss = within_cluster_sum_of_squares(points, compute_cluster_labels(spark, points))
    assert wcss == pytest.approx(
        within_cluster_sum_of_squares(points, true_labels), rel=0.01
    )


def test_k_means_assigns_one_cluster_per_distinct_vector_when_fewer_than_k(spark):
    labels = compute_cluster_labels(spark, np.array([[0.1, 1]] * 50 + [[0.3, 1]]))
    assert sorted(np.bincount(labels)) == [1, 50]


def test_station_clusters_are_deterministic_and_match_hourly_profiles(
    spark, folder, tmp_path
):
    sql = expand_includes("""
        SELECT station_code, list(mean ORDER BY hour) FROM (
            SELECT station_code, hour(local_time) AS hour, avg(valeur) AS mean
            FROM {{local_facts}} WHERE parameter_code = 'pm25' GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 24 AND avg(mean) > 0 ORDER BY station_code""")
    codes, means = map(np.array, zip(*run_duckdb_query(folder, sql)[1], strict=True))
    profiles = means / means.mean(axis=1, keepdims=True)

    result = rows_of(
        statistics.station_profile_clusters(spark, folder, model_folder=str(tmp_path))
    )
    stations, peak_hours, labels, distances = map(np.array, zip(*result, strict=True))
    assert list(stations) == list(codes) and list(peak_hours) == list(
        means.argmax(axis=1)
    )
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids[labels], axis=1), abs=1e-9
    )
    saved_profiles = pq.read_table(tmp_path / "cluster_profiles.parquet").sort_by(
        "cluster_no"
    )
    assert np.array(saved_profiles["profile"].to_pylist()) == pytest.approx(
        centroids, abs=1e-9
    )
    rerun_df = statistics.station_profile_clusters(spark, folder)
    assert rows_of(rerun_df.drop("distance")) == [row[:3] for row in result]
