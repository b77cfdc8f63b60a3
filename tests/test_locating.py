"""Compare range joins and nearest-place lookups with a brute-force search."""

import math
import random

import pytest

from tamis.operators.nearest import with_nearest_place
from tamis.operators.ranges import join_narrowest_range
from tamis.sources.tables import create_literal_df
from tests.support import assert_rows_equal, great_circle_km


def test_range_join_selects_narrowest_matching_range(spark, either_join):
    rng = random.Random(5)
    base_offsets = [0, 4095, 2**24 - 1, 2**31, 2**32 - 40]
    lower_bounds = [rng.choice(base_offsets) + rng.randrange(40) for _ in range(120)]
    intervals = [
        (low, low + rng.choice([0, 1, 15, 16, 5000, 2**25])) for low in lower_bounds
    ]
    intervals += [(-5, 3), (2**30, 2**30 + 2**28), (50, 10), (7, None), (None, 7)]
    ranges = [
        (*interval, n, None if n % 10 == 0 else f"r{n}")
        for n, interval in enumerate(intervals)
    ]
    boundary_values = {
        bound + delta
        for interval in intervals
        for bound in interval
        if bound is not None
        for delta in (-1, 0, 1)
    }
    numbers = [number for number in boundary_values if 0 <= number < 2**32]

    def find_narrowest_range_name(number):
        matching_ranges = [
            r for r in ranges if None not in r[:2] and r[0] <= number <= r[1]
        ]
        return (
            min(matching_ranges, key=lambda r: (r[1] - r[0], r[2]))[3]
            if matching_ranges
            else None
        )

    result_df = join_narrowest_range(
        create_literal_df(
            spark, [(number,) for number in [*numbers, None]], "number bigint"
        ),
        "number",
        create_literal_df(
            spark, ranges, "low bigint, high bigint, id int, name string"
        ),
        "id",
        "name",
    )
    assert_rows_equal(
        result_df,
        [
            (None, None),
            *((number, find_narrowest_range_name(number)) for number in numbers),
        ],
    )


@pytest.mark.parametrize(
    "lat, lon, lon_spread", [(48, 2, 2), (0, 180, 1), (89.3, 0, 180)]
)
def test_nearest_place_matches_brute_force_including_antimeridian_and_pole(
    spark, lat, lon, lon_spread
):
    rng = random.Random(lat)

    def generate_coordinates():
        wrapped_lon = (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180
        return min(90.0, lat + rng.uniform(-1.5, 1.5)), wrapped_lon

    place_coords = [generate_coordinates() for _ in range(12)]
    places = [
        (n, *coords, f"p{n}")
        for n, coords in enumerate(place_coords + place_coords[:3])
    ]
    points = [(n, *generate_coordinates()) for n in range(200)]

    def find_nearest_place_name(point):
        distance_km, _, name = min(
            (great_circle_km(*point[1:], *p[1:3]), p[0], p[3]) for p in places
        )
        return name if distance_km <= 50 else None

    invalid_points = [(-1, None, 0.0), (-2, 91.0, 0.0), (-3, math.inf, 0.0)]
    result_df = with_nearest_place(
        create_literal_df(
            spark, points + invalid_points, "id int, lat double, lon double"
        ),
        "id",
        create_literal_df(
            spark,
            [*places, (-1, 90.2, 0.0, "beyond"), (-2, math.nan, 0.0, "lost")],
            "place_id int, lat double, lon double, name string",
        ),
        "name",
        "place",
        within_km=50,
    )
    assert_rows_equal(
        result_df,
        [(*p, find_nearest_place_name(p)) for p in points]
        + [(*p, None) for p in invalid_points],
    )
