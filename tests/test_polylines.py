import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from hextrail.operators.trips import parse_trips, valid_trips, with_unique_key
from hextrail.plans.trips import select_polyline
from tests.awkward_tables import EDGE_CASE_POLYLINES
from tests.support import assert_matches_sql, assert_same_rows


def _parse_with_json_module(text: str | None) -> tuple[str, list | None]:
    if text is not None and not text.strip("[]"):
        return "empty", None
    try:
        points = json.loads(text, parse_constant=str, parse_int=float)
        assert points and all(
            len(point) >= 2 and all(type(coord) is float for coord in point)
            for point in points
        )
        assert all(abs(point[0]) <= 180 and abs(point[1]) <= 90 for point in points)
    except (AssertionError, TypeError, ValueError):
        return "invalid", None
    return "valid", [tuple(point[:2]) for point in points]


def _trips(spark, polylines):
    return spark.createDataFrame([(text,) for text in polylines], "polyline string")


def _assert_parsed_like_json(spark, polylines):
    rows = parse_trips(_trips(spark, polylines)).collect()
    assert len(rows) == len(polylines)
    for row in rows:
        assert (row.status, row.points) == _parse_with_json_module(
            row.polyline
        ), row.polyline


def test_edge_case_and_fuzzed_polylines_are_parsed_as_strict_json(spark):
    # Fuzz the parser with randomly corrupted copies of a synthetic polyline.
    rng = random.Random(1)
    polylines = list(EDGE_CASE_POLYLINES)
    for _ in range(20_000):
        text = "[[-8.5,41],[0,2e-1,3]]"
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice([*'[],.-+eE019 \n"', "", "null"])
                + text[pos + rng.randrange(2) :]
            )
        polylines.append(text)
    _assert_parsed_like_json(spark, polylines)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.lists(st.floats(-200, 200), min_size=1, max_size=3), max_size=3),
        min_size=20,
    )
)
def test_doubles_round_trip_exactly(spark, polylines):
    _assert_parsed_like_json(spark, [json.dumps(points) for points in polylines])


def test_long_trip_is_parsed_without_truncation(spark):
    assert (
        len(
            valid_trips(_trips(spark, [json.dumps([[1.5, 2.5]] * 200_000)]))
            .first()
            .points
        )
        == 200_000
    )


def test_supports_latlon_axis_order(spark):
    rows = valid_trips(
        _trips(spark, ["[[41,-120]]", "[[-120,41]]"]), axis_order="latlon"
    ).collect()
    assert [row.points for row in rows] == [[(-120.0, 41.0)]]
    with pytest.raises(ValueError, match="axis order"):
        valid_trips(_trips(spark, []), axis_order="xy")


def test_strict_parsing_rejects_invalid_but_allows_empty_polylines(spark):
    assert parse_trips(_trips(spark, ["[]", "[[1,2]]"]), strict=True).count() == 2
    with pytest.raises(PySparkException, match="Invalid polyline"):
        parse_trips(_trips(spark, ["[[1]]"]), strict=True).collect()


def test_derived_keys_are_unique_and_independent_of_row_order(spark, awkward_tables):
    keyed_df = select_polyline(spark, awkward_tables)
    assert_matches_sql(
        keyed_df.drop("trip_key"), awkward_tables, "SELECT trip_id, polyline FROM trips"
    )
    assert keyed_df.select("trip_key").distinct().count() == keyed_df.count()
    assert_same_rows(
        keyed_df, with_unique_key(keyed_df.drop("trip_key").repartition(3), "trip_key")
    )
