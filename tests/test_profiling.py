import math

import numpy as np

import pytest
from pyspark.sql import functions as F

from metroflux.plans import profiling
from tests.oracle import assert_matches_duckdb, duckdb_frame

CASES = [
    (profiling.describe_columns, profiling.DESCRIBE_COLUMNS_SQL),
    (profiling.missing_summary, profiling.MISSING_SUMMARY_SQL),
    (profiling.missing_times_by_stop, profiling.MISSING_TIMES_BY_STOP_SQL),
    (profiling.duplicate_summary, profiling.DUPLICATE_SUMMARY_SQL),
    (profiling.outlier_summary, profiling.OUTLIER_SUMMARY_SQL),
    (profiling.outlier_rows, profiling.OUTLIER_ROWS_SQL),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (profiling.fare_box_by_service, profiling.FARE_BOX_BY_SERVICE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_profile_matches_sql(spark, sf001, query, sql):
    assert_matches_duckdb(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_profile_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_duckdb(query(spark, odd_dir), odd_dir, sql)


def test_column_ranges(spark, sf001):
    rows = {r["column_name"]: r for r in profiling.column_ranges(spark, sf001).collect()}
    ref = duckdb_frame(sf001, "SELECT min(month)::VARCHAR AS lo, max(month)::VARCHAR AS hi, "
                              "count(DISTINCT route_id) AS routes, min(average_speed) AS s FROM bus_metrics").iloc[0]
    assert rows["month"]["kind"] == "date" and rows["month"]["min"] == ref["lo"] and rows["month"]["max"] == ref["hi"]
    assert rows["route_id"]["kind"] == "text" and rows["route_id"]["distinct"] == ref["routes"]
    assert rows["route_id"]["min"] is None
    assert float(rows["average_speed"]["min"]) == ref["s"]


def test_missing_correlation_brute_force(spark, sf001):
    got = {(r["column_a"], r["column_b"]): r["corr"] for r in profiling.missing_correlation(spark, sf001).collect()}
    pdf = spark.read.parquet(f"{sf001}/bus_metrics.parquet").toPandas().isna().astype(float)
    varying = [c for c in pdf.columns if 0 < pdf[c].sum() < len(pdf)]
    expected = {(a, b): pdf[a].corr(pdf[b]) for a in varying for b in varying if a != b}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-12)


def test_fare_distribution_brute_force(spark, sf001):
    import numpy as np
    out = profiling.fare_distribution(spark, sf001).orderBy("bin").toPandas()
    v = spark.read.parquet(f"{sf001}/hail_trips.parquet").select("base_passenger_fare").toPandas()["base_passenger_fare"].dropna().to_numpy()
    counts, edges = np.histogram(v, bins=50, range=(v.min(), v.max()))
    assert out["rows"].tolist() == counts.tolist()
    assert np.allclose(out["lower"], edges[:-1]) and np.allclose(out["upper"], edges[1:])
    h = 1.06 * v.std(ddof=1) * len(v) ** -0.2
    centres = (edges[:-1] + edges[1:]) / 2
    dens = np.array([np.mean(np.exp(-0.5 * ((c - v) / h) ** 2) / (np.sqrt(2 * np.pi) * h)) for c in centres])
    assert np.allclose(out["density"], dens, rtol=1e-9)


def test_outlier_log_transform_keeps_rows(spark, sf001):
    out = profiling.outlier_log_transform(spark, sf001)
    from metroflux.plans import taxi
    feats = taxi.taxi_feature_table(spark.read.parquet(f"{sf001}/yellow_trips.parquet"), *taxi.YELLOW_TIMES)
    assert out.count() == feats.count()
    pdf = feats.select(*profiling.LOG_CANDIDATE_COLUMNS).toPandas()
    got = out.toPandas()
    for c in profiling.LOG_CANDIDATE_COLUMNS:
        s = pdf[c].dropna()
        q1, q3 = s.quantile(0.25), s.quantile(0.75)
        flagged = s.nunique() > 1 and ((s < q1 - 1.5 * (q3 - q1)) | (s > q3 + 1.5 * (q3 - q1))).any()
        expected = np.log1p(pdf[c]) if flagged else pdf[c]
        assert np.allclose(sorted(got[c].dropna()), sorted(expected.dropna()), rtol=1e-12), c

