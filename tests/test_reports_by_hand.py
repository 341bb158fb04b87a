"""Test the exact (non-approximate) reports against hand-computed results on a small synthetic dataset.

The rows cover ties, nulls, NaN, duplicate keys, and day, week and stay boundaries.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import nan

import pytest

from starforge.registry import QUERIES
from tests.comparing import assert_same_rows
from tests.odd_tables import write_tables

MONDAY = 1541376000000
DAY = 86_400_000
PLAY = "NextSong"


def rows(column_names, *values):
    return [
        dict(zip(column_names.split(), row), load_seq=n, source_file=f"f{n}")
        for n, row in enumerate(values)
    ]


CENSUS_COLUMNS = (
    "state_code city race total_population foreign_born average_household_size"
)
OTHER_MEASURES = dict.fromkeys(
    [
        "median_age",
        "male_population",
        "female_population",
        "number_of_veterans",
        "count",
    ],
    1,
)
TABLES = {
    "song_catalog": rows(
        "song_id title artist_id artist_name duration",
        ("S2", "Tide", "A1", "Ana", 200),
        ("S1", "Tide", "A2", "Ana", 200),
        ("S3", "Reed", "A3", "Bo", 100),
        ("S3", "Reed II", "A3", "Cy", 100),
        ("S4", "Moss", "A4", "Cy", 50),
        ("S5", "Fog", "A5", "None", 10),
        ("S6", "Fog", "A6", "None", 10),
    ),
    "activity_log": rows(
        "user_id session_id ts page artist song length level",
        (1, 1, MONDAY, PLAY, "Bo", "Reed", 100, "paid"),
        (1, 1, MONDAY, PLAY, "Bo", "Reed", 100, "free"),
        (1, 1, MONDAY, "Home"),
        (1, 1, MONDAY - 1, PLAY, "Ana", "Tide", 200, "free"),
        (2, 1, MONDAY + 6 * DAY, PLAY, "Ana", "Tide", 200, "paid"),
        (2, 1, MONDAY + 6 * DAY + 1, PLAY, "Ana", "Reed", nan, "paid"),
        (2, 1, MONDAY + 6 * DAY + 2, PLAY, "Bo", "Reed", 100.5, "paid"),
        (None, None, None, PLAY, "Cy", "moss", 50),
        (3, 2, MONDAY + 7 * DAY, PLAY, "None", "Fog", 10),
        (3, 2, MONDAY + 7 * DAY, "nextsong", "Ana", "Tide", 200, "free"),
    ),
    "arrivals": rows(
        "cicid i94addr i94port arrdate depdate visatype i94res i94visa i94bir dtaddto",
        (1, "AA", "P1", 20454.9, 20454.1, "B1", 1, 1, 30, "01012016"),
        (1, "BB", "P2", 20460),
        (2, "AA", "P1", 20485, 20545, "B1", 1, 2, -3, "03312016"),
        (3, "AA", "P2", 20485, 0, "B1", 1, None, 41, "D/S"),
        (4, "BB", "P1", 20545, 20500, None, nan, 3),
        (nan, "AA", "P1", 20470),
        (5, None, None, 0, None, "b1", None, 2.5, 0),
        (6, "AA", "P1", 20545, 20546, "b1", 9, 2, 20, "02302016"),
    ),
    "city_demographics": [
        row | OTHER_MEASURES | {"state_name": "x"}
        for row in rows(
            CENSUS_COLUMNS,
            ("AA", "Ash", "R2", 1000, 100, 2),
            ("AA", "Ash", "R1", 9999, 999, 9),
            ("AA", "Elm", "R1", 1000, 200, 3),
            ("BB", "Oak", "R1", 0, 0, 2.5),
            ("CC", "Fir", "R1", 5, 5, nan),
            ("CC", "Fir", "R1", 5, 5, 5),
        )
    ],
    "port_lines": rows(
        "line_no line",
        *enumerate(["port_code;city;state", "P1 ;One; AA", "P1;Two;BB", "P1;Six;AA"]),
    ),
    "label_files": rows(
        "content", ("value i94cntyl\r\n 1 = 'O''Land '\r\n /* 9 = 'Gone' */\r\n;",)
    ),
}

OCT_29 = date(2018, 10, 29)
NOV_5 = date(2018, 11, 5)
NOV_12 = date(2018, 11, 12)
EVE = datetime(2018, 11, 4, 23, 59, 59, 999000)
MIDNIGHT = datetime(2018, 11, 5)
SUNDAY = datetime(2018, 11, 11)
NEXT_WEEK = datetime(2018, 11, 12)
JANUARY = date(2016, 1, 1)
FEBRUARY = date(2016, 2, 1)
APRIL = date(2016, 4, 1)
BY_VISA_CODE = [
    (1.0, None, 1, 1),
    (2.0, None, 2, 1),
    (2.5, None, 1, 0),
    (3.0, None, 1, 1),
    (None, None, 1, 1),
]

EXPECTED = {
    "top_songs": [
        (1, "S1", "Tide", "Ana", 2, 2),
        (2, "S3", "Reed", "Bo", 2, 1),
        (3, "S5", "Fog", "None", 1, 1),
    ],
    "music_star_report": [
        (2018, 11, "S1", "Tide", "Ana", 2, 2, 2, 1, 1),
        (2018, 11, "S3", "Reed", "Bo", 2, 0, 1, 0, 2),
        (2018, 11, "S5", "Fog", "None", 1, 0, 1, 0, 3),
        (2018, 11, None, None, None, 2, 2, 1, 1, None),
    ],
    "weekly_top_artists": [
        (OCT_29, 1, "A1", 1, None),
        (NOV_5, 1, "A3", 3, None),
        (NOV_5, 2, "A1", 1, 1),
    ],
    "user_top_songs": [
        (1, 1, "Bo", "Reed", 2, 2 / 3),
        (1, 2, "Ana", "Tide", 1, 1 / 3),
        (2, 1, "Ana", "Reed", 1, 1 / 3),
        (2, 2, "Ana", "Tide", 1, 1 / 3),
        (2, 3, "Bo", "Reed", 1, 1 / 3),
        (3, 1, "None", "Fog", 1, 1.0),
    ],
    "unmatched_songs": [
        ("Ana", "Reed", "artist", 1, 1),
        ("Bo", "Reed", "duration", 1, 1),
        ("Cy", "moss", "title", 1, 0),
    ],
    "artist_identity_groups": [
        ("A1", "A1", 2),
        ("A2", "A1", 2),
        ("A3", "A3", 2),
        ("A4", "A3", 2),
        ("A5", "A5", 1),
        ("A6", "A6", 1),
    ],
    "plays_by_weekday_hour": [
        (6, 23, "free", 1, 1, 1, 200.0),
        (0, 0, "paid", 1, 1, 1, 100.0),
        (0, 0, "free", 1, 1, 1, 100.0),
        (6, 0, "paid", 3, 1, 1, 300.5),
        (0, 0, None, 1, 1, 1, 10.0),
    ],
    "daily_active_listeners": [
        (EVE.date(), 1, 1, 1, 1),
        (NOV_5, 2, 1, 0, 1),
        (SUNDAY.date(), 3, 1, 1, 2),
        (NOV_12, 1, 1, 1, 2),
    ],
    "listener_retention": [
        (*week, 1, 1, 1.0)
        for week in [(OCT_29, 0), (OCT_29, 1), (NOV_5, 0), (NOV_12, 0)]
    ],
    "user_level_history": [
        (1, 1, "free", EVE, MIDNIGHT, 1),
        (1, 2, "paid", MIDNIGHT, MIDNIGHT, 1),
        (1, 3, "free", MIDNIGHT, None, 1),
        (2, 1, "paid", SUNDAY, None, 3),
        (3, 1, "free", NEXT_WEEK, None, 1),
    ],
    "session_summary": [
        (1, 1, EVE, MIDNIGHT, 4, 3, 2, 400.0, "Home", None),
        (2, 1, SUNDAY, SUNDAY.replace(microsecond=2000), 3, 3, 2, 300.5, PLAY, "paid"),
        (3, 2, NEXT_WEEK, NEXT_WEEK, 2, 1, 1, 10.0, "nextsong", "free"),
    ],
    "next_song_transitions": [
        ("Ana", "Tide", "Ana", "Reed", 1, 0.5),
        ("Ana", "Reed", "Bo", "Reed", 1, 1.0),
    ],
    "artist_session_pairs": [("Ana", "Bo", 2, 1.0)],
    "arrivals_by_state": [
        ("AA", 2, 2000, 300, 2.5, 4, 2.0),
        ("BB", 1, 0, 0, 2.5, 1, None),
    ],
    "arrival_correlations": [
        ("total_population", 2, 1.0),
        ("foreign_born", 2, 1.0),
        ("average_household_size", 2, None),
    ],
    "arrivals_monthly_trend": [
        ("AA", JANUARY, 1, 0, None, 1),
        ("AA", FEBRUARY, 2, 1, 1.0, 3),
        ("AA", APRIL, 1, 0, None, 4),
        ("BB", APRIL, 1, 0, None, 1),
    ],
    "port_state_flows": [
        ("P1", "AA", "One", "AA", 3, 0.75),
        ("P1", "BB", "One", "AA", 1, 0.25),
        ("P2", "AA", None, None, 1, 1.0),
        (None, None, None, None, 1, 1.0),
    ],
    "arrivals_by_country": [
        (1.0, "O'Land", 3, 1, 1, 0, 1, 35.5),
        (None, None, 2, 0, 0, 1, 1, 0.0),
        (9.0, None, 1, 0, 1, 0, 0, 20.0),
    ],
    "arrivals_cube": [
        (grouping_id, None, None, None, *cell)
        for grouping_id in range(16)
        for cell in ([(None, None, 6, 2)] if grouping_id & 2 else BY_VISA_CODE)
    ],
    "stay_length_by_visa": [
        ("B1", 3, 2, 30.0, 30.0, 1),
        (None, 1, 0, None, None, 0),
        ("b1", 2, 1, 1.0, 1.0, 0),
    ],
    "daily_visitors_present": [
        ("AA", JANUARY, 1, 1, 1, 0),
        ("AA", FEBRUARY, 2, 2, 0, 1),
        ("AA", APRIL, 3, 1, 1, 1),
    ],
    "arrivals_star_report": [
        ("AA", 2016, 1, "B1", 1, 1, 2000, 300, 0.5),
        ("AA", 2016, 2, "B1", 2, 1, 2000, 300, 1.0),
        ("AA", 2016, 4, "b1", 1, 1, 2000, 300, 0.5),
        ("BB", 2016, 4, None, 1, 1, 0, 0, None),
        (None, None, None, "b1", 1, 0, None, None, None),
    ],
    "sql_value_checks": [
        ("greatest_level", "paid", "paid", "passed"),
        ("first_day", "2018-11-04", "2018-11-01", "differs"),
        ("last_hour", "2018-11-12 00:00:00", "2019-01-31 23:00:00", "differs"),
        ("users_known", "false", "true", "differs"),
        ("status_number", None, "200.0", "differs"),
        ("status_text", None, "200", "differs"),
        ("guest_user", None, None, "passed"),
        ("trial_level", None, None, "no_row"),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).collect(), QUERIES[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_result(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
