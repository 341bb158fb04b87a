"""End-to-end CLI tests for the arrivals jobs, using files of synthetic traveller records."""

import logging
from math import nan

import pytest

from starforge.cli import main
from starforge.jobs.arrival_months import (
    MonthlyArrivals,
    refresh_arrival_months_from_files,
)
from starforge.plans.demographics import EXTRACT_HEADERS
from tests.comparing import assert_same_rows
from tests.odd_tables import write_table
from tests.raw_files import get_parquet_mtimes, write_files
from tests.sas_files import build_xport_file

COLUMNS = [
    *[(name, float, 8) for name in ("cicid", "i94yr", "i94mon", "arrdate")],
    ("i94addr", str, 2),
    ("visatype", str, 2),
]


@pytest.fixture
def star_command(tmp_path):
    """Convert SAS files and return the CLI arguments that build a star schema from them.

    The input has three arrivals, plus one revised record and one with a null ID.
    """
    april_rows = [
        (1.0, 2016.0, 4.0, 20545.0, "AA", "B1"),
        (2.0, 2016.0, 4.0, 20546.0, "ZZ", "B2"),
        (None, 2016.0, 4.0, 0.0, "", ""),
    ]
    may_rows = [
        (1.0, 2016.0, 5.0, 20580.0, "BB", "F1"),
        (3.0, 2016.0, 5.0, 20580.0, "AA", "B1"),
    ]
    census_lines = [
        ";".join(EXTRACT_HEADERS),
        "Ash;A land;30.5;1;2;3;;5;2.5;AA;R1;6",
        "Elm;A land;;1;2;3;;5;2.5;AA;R1;6",
        "Elm;A land;30.5;1;2;3;;5;2.5;AA;R1;6",
    ]
    files = {
        "sas/04/a.xpt": build_xport_file(COLUMNS, april_rows + may_rows),
        "sas/05/cut.xpt": b"HEADER",
        "ports.csv": [
            "port_code;city;state",
            "047 ;Zero; AA",
            "047;Zero;AA",
            'XY;"Short',
        ],
        "census.csv": census_lines,
    }
    raw_dir = write_files(tmp_path, files)
    assert main(["arrivals-convert", f"{raw_dir}/sas", f"{raw_dir}/converted"]) == 0
    return [
        "arrivals-star",
        f"{raw_dir}/converted/arrivals",
        f"{raw_dir}/ports.csv",
        f"{raw_dir}/star",
    ]


def test_builds_star_schema_and_demographics_from_raw_files(
    spark, star_command, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "starforge"):
        assert (
            main(
                [
                    *star_command,
                    "--min-rows",
                    "4",
                    "--demographics-path",
                    str(tmp_path / "census.csv"),
                ]
            )
            == 0
        )

    def read_table(name):
        return spark.read.parquet(str(tmp_path / name))

    assert_same_rows(
        read_table("converted/unreadable_files").select("source_file"),
        [("05/cut.xpt",)],
    )
    fact_df = read_table("star/fact_immigration").join(
        read_table("star/dim_visa_type"), "visa_type_id"
    )
    assert_same_rows(
        fact_df.select("id", "state", "visa_type"),
        [(1.0, "AA", "B1"), (2.0, "ZZ", "B2"), (3.0, "AA", "B1")],
    )
    assert "occup" not in fact_df.columns
    assert_same_rows(
        read_table("star/dim_port_code"),
        [("047", "Zero", "AA"), ("XY", '"Short', None)],
    )
    expected_row = (
        "Ash",
        "A land",
        30.5,
        1,
        2,
        3,
        None,
        5,
        2.5,
        "AA",
        "R1",
        6,
        1,
        True,
    )
    assert_same_rows(read_table("star/dim_demographic"), [expected_row])
    assert (
        main(
            [
                "arrivals-report",
                str(tmp_path / "star"),
                "--totals",
                "--output",
                str(tmp_path / "totals"),
            ]
        )
        == 0
    )
    assert_same_rows(
        read_table("totals").select("state_code", "cities", "total_population"),
        [("AA", 1, 3)],
    )
    assert (tmp_path / "star/fact_immigration/year=2016.0/month=5.0").is_dir()
    assert (
        tmp_path / "star/dim_arr_date/arr_year=2016/arr_month=4/arr_week=13"
    ).is_dir()
    assert (
        "rows_before=5, rows_after=3, columns_before=29, columns_after=7, failed_checks=0"
        in caplog.text
    )
    assert (
        "rows_before=3, rows_after=1, columns_before=12, columns_after=11"
        in caplog.text
    )
    assert "state_coverage failed: observed 1" in caplog.text


def test_failed_check_blocks_writes_unless_lenient(spark, star_command, tmp_path):
    assert main([*star_command, "--min-rows", "5"]) == 1
    write_files(tmp_path, {"ports.csv": ["port_code;city;state", ";Nameless;AA"]})
    assert main([*star_command, "--min-rows", "4"]) == 1
    assert not (tmp_path / "star").exists()

    assert main([*star_command, "--lenient"]) == 0
    failed_df = spark.read.parquet(str(tmp_path / "star/checks")).filter("NOT passed")
    assert_same_rows(
        failed_df.select("check_name"), [("min_rows",), ("port_code_null",)]
    )


def test_reload_overwrites_month_partition_and_preserves_surrogate_keys(
    spark, tmp_path
):
    def write_batch(name, *records):
        columns = ("i94mon", "cicid", "visatype", "arrdate")
        rows = [
            {"load_seq": n, "i94yr": 2016.0, **dict(zip(columns, record))}
            for n, record in enumerate(records)
        ]
        write_table(tmp_path / name, "arrivals", rows)
        return str(tmp_path / name)

    star_dir = tmp_path / "star"
    star = MonthlyArrivals(spark, str(star_dir))
    initial_path = write_batch(
        "first",
        (1.0, 1.0, "M", 20460.0),
        (2.0, 1.0, "Z", 20490.0),
        (2.0, 2.0, "M", 20490.0),
    )
    assert main(["arrivals-months", initial_path, str(star_dir)]) == 0
    january_mtimes = get_parquet_mtimes(
        star_dir / "fact_immigration/year=2016.0/month=1.0"
    )

    reload_path = write_batch(
        "again",
        (2.0, 3.0, "A", 20455.0),
        (2.0, 3.0, "B", 1.0),
        (2.0, nan),
        (None, 4.0),
        (1.0, 5.0),
        (1.0, None),
    )
    assert (
        main(["arrivals-months", reload_path, str(star_dir), "--months", "2016-02"])
        == 0
    )
    assert refresh_arrival_months_from_files(
        spark, reload_path, str(star_dir), [(2016, 2)]
    ) == {"loaded": 1, "rejected": 2}

    assert_same_rows(
        star.read_fact().select("month", "id", "visa_type_id"),
        [(1.0, 1.0, 1), (2.0, 3.0, 3)],
    )
    assert_same_rows(star.visa_types.read(), [("M", 1), ("Z", 2), ("A", 3)])
    assert_same_rows(
        star.dates.read().select("arrdate", "id"),
        [(20460.0, 1), (20490.0, 2), (20455.0, 3)],
    )
    assert (
        january_mtimes and january_mtimes.items() < get_parquet_mtimes(star_dir).items()
    )

    assert (
        refresh_arrival_months_from_files(
            spark, write_batch("broken", (2.0, None)), str(star_dir)
        )["loaded"]
        == 0
    )
    assert_same_rows(star.read_fact().select("month"), [(1.0,)])
    assert (
        main(
            [
                "arrivals-months",
                write_batch("nothing"),
                str(star_dir),
                "--months",
                "2016-01",
            ]
        )
        == 0
    )
    assert star.read_fact().count() == 0
