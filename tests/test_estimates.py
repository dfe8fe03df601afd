"""Check that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from tests.support import collect_tuples, run_sql
from wayfold.operators.sketches import approx_busiest_cells
from wayfold.plans import estimates
from wayfold.plans.common_sql import VALID_POSITION_PREDICATE, POINTS_CTE, SEGMENTS_CTES

CELL_SQL = "floor(latitude * 1000)::BIGINT, floor(longitude * 1000)::BIGINT"


def test_approx_speed_quantiles_are_within_rank_error(spark, data_dir):
    query = (
        "SELECT user_id, list(speed_kmh ORDER BY speed_kmh) FROM segments GROUP BY ALL"
    )
    speeds_by_user = dict(
        collect_tuples(run_sql(data_dir, f"WITH {SEGMENTS_CTES} {query}"))
    )
    actual = collect_tuples(estimates.approx_speed_quantiles(spark, data_dir))
    assert len(actual) == len(speeds_by_user)
    for user_id, n_segments, *quantiles in actual:
        speeds = speeds_by_user[user_id]
        assert n_segments == len(speeds) and quantiles == sorted(quantiles)
        for probability, speed in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(speeds, speed * (1 - 1e-8)) + 1
            max_rank = bisect_right(speeds, speed * (1 + 1e-8))
            margin = 0.002 * n_segments + 1
            assert (
                min_rank <= max_rank
                and min_rank - margin <= probability * n_segments <= max_rank + margin
            )


def test_approx_coverage_is_within_five_percent(spark, data_dir):
    query = f"""
        SELECT time_span, [count(*), count(DISTINCT user_id),
                           count(DISTINCT (user_id, local_date)), count(DISTINCT ({CELL_SQL}))]
        FROM (SELECT *, unnest([strftime(local_ts, '%Y-%m'), strftime(local_ts, '%Y'), 'all'])
              AS time_span FROM points)
        WHERE user_id IS NOT NULL AND ts IS NOT NULL AND {VALID_POSITION_PREDICATE} GROUP BY ALL"""
    exact_counts = dict(collect_tuples(run_sql(data_dir, f"WITH {POINTS_CTE} {query}")))
    actual = collect_tuples(estimates.approx_coverage(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(exact_counts)
    for time_span, n_points, *approx_counts in actual:
        assert n_points == exact_counts[time_span][0]
        for estimate, count in zip(approx_counts, exact_counts[time_span][1:]):
            assert estimate >= 1 and abs(estimate - count) <= max(0.05 * count, 2)


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    approx_counts = {(row, col): estimate for row, col, estimate, _ in actual}
    assert len(approx_counts) == len(actual) and {row[-1] for row in actual} == {total}
    assert {
        cell for cell, count in exact_counts.items() if count >= 0.001 * total
    } <= set(approx_counts)
    for cell, estimate in approx_counts.items():
        assert (
            exact_counts[cell] >= 0.0005 * total
            and abs(exact_counts[cell] - estimate) <= 0.0002 * total
        )


def test_approx_busiest_cells_are_within_error_bounds(spark, data_dir):
    query = f"SELECT {CELL_SQL}, count(*) FROM gps_points WHERE {VALID_POSITION_PREDICATE} GROUP BY ALL"
    sql_result = run_sql(data_dir, query)
    exact_counts = {(row, col): count for row, col, count in collect_tuples(sql_result)}
    assert_heavy_hitters(
        collect_tuples(estimates.approx_busiest_cells(spark, data_dir)), exact_counts
    )


def test_cell_at_threshold_is_retained_when_sketches_exceed_capacity(spark):
    cell_col = F.when(F.col("id") % 1000 == 0, 0).otherwise(F.col("id"))
    points_df = spark.range(150_000, numPartitions=2).select(
        F.lit(-90.0).alias("latitude"), (cell_col / 1000 + 0.0005).alias("longitude")
    )
    actual = collect_tuples(approx_busiest_cells(points_df))
    exact_counts = {(-90_000, col): 1 for col in range(150_000) if col % 1000} | {
        (-90_000, 0): 150
    }
    assert_heavy_hitters(actual, exact_counts)
    assert actual[0][2] < 150
