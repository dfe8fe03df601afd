"""Known-answer tests for encounters and day-track similarity, at thresholds and on dense data."""

from datetime import date
from itertools import combinations

from tests.support import (
    METRES_PER_DEGREE,
    MIDNIGHT,
    NOON,
    after,
    assert_rows,
    point,
    make_points_df,
)
from wayfold.operators.encounters import (
    find_contacts,
    assign_encounter_groups,
    user_encounters,
)
from wayfold.operators.similarity import similar_day_tracks

DAY = date(2022, 6, 1)


def test_finds_contacts_across_midnight_antimeridian_and_pole(spark):
    before_midnight = after(MIDNIGHT, -1)
    metres = 1 / METRES_PER_DEGREE
    rows = [
        point(1, before_midnight, 0, 180 - 20 * metres),
        point(2, after(before_midnight, 60), 0, 29.9 * metres - 180),
    ]
    rows += [
        point(3, NOON, 90 - 10 * metres, 5),
        point(4, NOON, 90 - 10 * metres, -175),
    ]
    rows += [point(5, NOON), point(6, after(NOON, 61)), point(7, NOON, 50.1 * metres)]
    assert_rows(
        user_encounters(find_contacts(make_points_df(spark, rows * 2))),
        [
            (1, 2, DAY, 1, before_midnight, before_midnight, 49.9),
            (3, 4, DAY, 1, NOON, NOON, 20.0),
        ],
    )


def test_transitive_contacts_form_one_encounter_group(spark):
    rows = [point(n, NOON, 40 * n / METRES_PER_DEGREE) for n in (1, 2, 3, 4, 9)]
    points = make_points_df(spark, [*rows, point(0, NOON, utc_time=None)])
    assert_rows(
        assign_encounter_groups(points, find_contacts(points)),
        [(1, 1, 4, 1), (2, 1, 4, 2), (3, 1, 4, 2), (4, 1, 4, 1), (9, 9, 1, 0)],
    )


def test_collapsing_stationary_points_preserves_all_user_pairs(spark):
    stationary = [
        point(user_id, after(NOON, second))
        for user_id in (1, 2)
        for second in range(600)
    ]
    transient = [
        point(3 + n, after(NOON, second)) for n, second in enumerate((-61, 330, 659))
    ]
    points = make_points_df(spark, stationary + transient)
    user_pairs = (
        find_contacts(points, fold_rests=True).select("user_a", "user_b").collect()
    )
    assert (
        set(user_pairs) == {(1, 2), (1, 4), (2, 4), (1, 5), (2, 5)}
        and len(user_pairs) < 150
    )


def test_similarity_matches_duplicate_days_and_days_at_threshold(spark, tiny_tasks):
    cells_by_user = (
        [range(12)] * 7 + [range(4, 16)] * 3 + [range(5, 17), range(24), range(9)]
    )
    rows = [
        point(user_id, after(NOON, cell), (cell + 0.5) / 500)
        for user_id, cells in enumerate(cells_by_user)
        for cell in cells
    ]
    expected = []
    for (user_a, cells_a), (user_b, cells_b) in combinations(
        enumerate(map(set, cells_by_user[:-1])), 2
    ):
        n_shared = len(cells_a & cells_b)
        n_union = len(cells_a | cells_b)
        if 2 * n_shared >= n_union:
            expected.append(
                (user_a, DAY, user_b, DAY, n_shared, n_union, n_shared / n_union)
            )
    assert_rows(similar_day_tracks(make_points_df(spark, rows)), expected)


def test_days_with_more_cells_than_bitmap_bits_match_at_threshold(spark):
    rows = [
        point(user_id, after(NOON, cell), (first_cell + cell + 0.5) / 500)
        for user_id, first_cell in enumerate([0, 300, 601])
        for cell in range(900)
    ]
    assert_rows(
        similar_day_tracks(make_points_df(spark, rows)),
        [(0, DAY, 1, DAY, 600, 1200, 0.5)],
    )
