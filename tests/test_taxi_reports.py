from metroflux.plans import taxi
from tests.oracle import assert_matches_duckdb


def test_congestion_share_matches_sql(spark, sf001):
    assert_matches_duckdb(taxi.congestion_share_by_borough_hour(spark, sf001), sf001, taxi.CONGESTION_SHARE_SQL)
