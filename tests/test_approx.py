"""Approximate reports stay within their stated error of a brute-force answer."""

import math

from pyspark.sql import functions as F

from tripmart.plans import quality
from tripmart.plans.unified import unified_trips


def test_quantile_ranks_within_one_percent(spark, data_dir):
    for tables in ("sf0.01", "odd"):
        trips = unified_trips(spark, f"{data_dir}/{tables}")
        approx = {(r[0], r[1]): r for r in quality.approx_amount_quantiles(trips).collect()}
        exact = trips.where(F.col("total_amount").isNotNull()).groupBy("trip_category", "source_month").agg(
            F.sort_array(F.collect_list("total_amount")).alias("v")
        )
        for r in exact.collect():
            values = r.v
            n = len(values)
            got = approx[(r.trip_category, r.source_month)]
            assert got.priced_trips == n
            for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, v in enumerate(values) if v == value]
                assert ranks, f"{value} is not a value of the group"
                assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_distinct_zone_pairs_within_five_percent(spark, data_dir):
    zoned = unified_trips(spark, f"{data_dir}/sf0.01", keep=("PULocationID", "DOLocationID"))
    approx = {(r[0], r[1]): (r[2], r[3]) for r in quality.approx_distinct_zone_pairs(zoned).collect()}
    exact = zoned.groupBy("trip_category", "source_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct(F.struct("PULocationID", "DOLocationID")).alias("pairs"),
    )
    for r in exact.collect():
        trips, pairs = approx[(r[0], r[1])]
        assert trips == r.trips
        assert abs(pairs - r.pairs) <= 0.05 * r.pairs
