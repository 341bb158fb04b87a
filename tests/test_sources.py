"""Tests for reading source files from disk. All corrupt content is synthetic."""

import csv
import io
import json
from datetime import date
from itertools import product
from math import nan

import pandas as pd
import pytest

from starforge.jobs.arrivals_queries import arrival_files_decode
from starforge.schemas import BOOLEAN, DOUBLE, INT, TEXT, schema_of
from starforge.session import create_local_dataframe
from starforge.sources import delimited, files
from starforge.sources.json_records import (
    discover_schema,
    parse_records,
    split_rejected_records,
)
from starforge.sources.labels import parse_code_labels
from starforge.sources.sas import decode_sas7bdat_files, decode_transport_files
from starforge.sources.tables import TABLES
from tests.comparing import assert_same_rows
from tests.odd_tables import SAS_LABELS
from tests.raw_files import write_files
from tests.sas_files import build_sas7bdat_file, build_xport_file


@pytest.fixture
def lines(spark):
    return lambda *texts: create_local_dataframe(
        spark, [("f", text) for text in texts], "source_file string, line string"
    )


def read_fields(lines_df, num_fields):
    records_df = delimited.split_fields(lines_df)
    field_cols = [
        delimited.unquote_field(records_df.fields[position])
        for position in range(num_fields)
    ]
    return records_df.select(
        "line",
        delimited.detect_record_defect(records_df.fields, num_fields),
        *field_cols,
    )


def test_files_are_selected_by_path_or_filename_glob(spark, tmp_path):
    file_contents = {
        "d/1/a b+c%.json": "1",
        "d/1/deep/b.json": "2",
        "d/c.json": "3",
        "d/1/d.json.tmp": "4",
    }
    input_dir = write_files(tmp_path / "odd root+", file_contents)
    assert_same_rows(
        files.scan_lines(spark, input_dir, "d/*/*.json"), [("d/1/a b+c%.json", "1")]
    )
    assert_same_rows(
        files.scan_text_files(spark, input_dir + "/", name="*.json"),
        list(file_contents.items())[:3],
    )
    assert_same_rows(files.scan_lines(spark, input_dir), list(file_contents.items()))


def test_scan_month_matches_padded_and_unpadded_months_but_not_prefixes(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path,
        {
            f"logs/{month}/x": month
            for month in ("2019/1", "2019/01", "2019/11", "2018/1")
        },
    )
    cases = {
        date(2019, 1, 9): ["2019/01", "2019/1"],
        date(2019, 11, 9): ["2019/11"],
        date(2019, 2, 1): [],
    }
    for day, expected in cases.items():
        assert (
            sorted(
                row.line
                for row in files.scan_month(spark, input_dir, "logs", day).collect()
            )
            == expected
        )


def test_csv_shards_preserve_row_order_across_input_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    records = [f' #{n},"é, ""q""",,\\' for n in range(200)]
    input_dir = write_files(
        tmp_path,
        {
            "a.csv": ["h,h", *records[:50]],
            "b/c.csv": ["h,h", *records[50:]],
            "x.txt": ["no", "no"],
        },
    )
    assert [
        row.line
        for row in delimited.scan_csv_shards(spark, input_dir)
        .orderBy("load_seq")
        .collect()
    ] == records


def test_csv_is_read_as_strings_or_with_inferred_types(spark, tmp_path):
    path = write_files(tmp_path, {"a.csv": ["code;age;city", "047;30.5;Ash", "1;2"]})
    assert_same_rows(
        delimited.scan_csv_text(spark, path, ";").drop("load_seq"),
        [("047", "30.5", "Ash"), ("1", "2", None)],
    )
    assert_same_rows(
        delimited.scan_csv_inferred(spark, path, ";").drop("load_seq"),
        [(47, 30.5, "Ash"), (1, 2.0, None)],
    )


def test_type_inference_supports_custom_delimiter(spark):
    texts = ['"a;1";b;c;d;e', '1;2147483648;1e3;"x;y', "-2;3;4;5;;more"]
    lines_df = create_local_dataframe(
        spark,
        [(n, "f", n, text) for n, text in enumerate(texts, 1)],
        TABLES["event_csv_lines"],
    )
    expected = [
        (0, "a;1", "int", 0, 2, 0, 0),
        (1, "b", "bigint", 0, 2, 0, 0),
        (2, "c", "double", 0, 1, 1, 0),
        (3, "d", "string", 0, 1, 0, 1),
        (4, "e", "string", 2, 0, 0, 0),
    ]
    assert_same_rows(delimited.infer_column_types(lines_df, ";"), expected)


def test_json_paths_resolve_nested_keys_and_are_case_sensitive(lines):
    schema = schema_of(upper=TEXT, lower=TEXT, width=INT, second=TEXT, flag=BOOLEAN)
    paths = ["$['ID']", "id", "$.device.screen.width", "$.tags[1]", "flag"]
    valid_json = '{"ID": "a", "id": "b", "device": {"screen": {"width": "7"}}, "tags": ["x", "y"], "flag": true}'
    parsed_df = parse_records(
        lines(valid_json, '{"device": {"screen": {"width": "wide"}}}', '{"flag": 7}'),
        schema,
        paths,
    )
    accepted_df, rejected_df = split_rejected_records(parsed_df)
    assert_same_rows(accepted_df, [("f", "a", "b", 7, "y", True)])
    assert_same_rows(
        rejected_df.select("reason", "field"),
        [("bad_number", "device.screen.width"), ("bad_value", "flag")],
    )


def test_corrupted_lines_are_rejected_iff_not_json_objects(lines):
    valid_json = '{"a": "x\\",y", "b": [1.5, {"c": null}], "d": "z", "e": true}'
    texts = [valid_json[:end] for end in range(1, len(valid_json))]
    for offset, char, num_deleted in product(
        range(len(valid_json) + 1), ['"', "\\", "\t", ",", "]", "}", "0", ""], (0, 1)
    ):
        texts.append(valid_json[:offset] + char + valid_json[offset + num_deleted :])

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rejected_df = split_rejected_records(
        parse_records(lines(*texts), schema_of(a=TEXT, b=TEXT))
    ).rejected
    assert_same_rows(
        rejected_df.select("line"),
        [(text,) for text in texts if not is_json_object(text)],
    )


def test_short_csv_fields_round_trip(lines):
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product('a", \\\0\uffff', repeat=length)
    ]
    expected = []
    for value, quoting in product(values, (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow([value] * 3)
        expected.append((buffer.getvalue(), None, *[value or None] * 3))
    assert_same_rows(read_fields(lines(*[row[0] for row in expected]), 3), expected)


def test_schema_discovery_counts_duplicate_keys_once_and_infers_types_from_literals(
    lines,
):
    schema_df = discover_schema(
        lines(
            '{"a": "x", "a": 1, "b": 1.0}',
            '{"a": 123456789012345678901234567890, "b": 1e999}',
        )
    )
    assert_same_rows(
        schema_df,
        [("a", "bigint", 2, 0, 0, 2, 0, 0), ("b", "double", 2, 0, 0, 0, 2, 0)],
    )


def test_very_long_values_are_not_truncated(spark, lines):
    parsed_df = parse_records(
        lines('{"a": "' + "x" * 21_000_000 + '"}'), schema_of(a=TEXT)
    )
    assert parsed_df.selectExpr("length(a)").first()[0] == 21_000_000
    num_quotes = 200_000
    assert (
        discover_schema(lines('{"a": "' + '\\"x' * num_quotes + '"}')).first().strings
        == 1
    )
    csv_df = lines('"' + '""x' * num_quotes + '",b')
    assert read_fields(csv_df, 2).first()[1:] == (None, '"x' * num_quotes, "b")
    label_text = "value big " + " ".join(f"{n} = 'L''{n}'" for n in range(20_000)) + ";"
    assert (
        parse_code_labels(
            create_local_dataframe(spark, [("f", label_text)], TABLES["label_files"])
        ).count()
        == 20_000
    )


def test_parses_sas_code_labels(spark):
    expected = [
        ("i94cntyl", "1", "Zed"),
        ("i94cntyl", "01", "L'Eau"),
        ("i94cntyl", "047", "a; b = c /* kept */"),
        ("i94cntyl", "2", ""),
        ("i94prtl", "AAA", "Alpha"),
        ("i94prtl", "AAA", "Alpha"),
        ("i94prtl", "047", "Zero"),
        ("i94prtl", "HO", "Padded"),
        ("i94model", "1", "Air"),
        ("i94model", "0", "Unknown"),
        ("i94addrl", "AA", "Åland"),
        ("i94addrl", "BB", "Bare"),
    ]
    label_files_df = create_local_dataframe(
        spark, [("f", SAS_LABELS)], TABLES["label_files"]
    )
    assert_same_rows(parse_code_labels(label_files_df).drop("source_file"), expected)


@pytest.mark.parametrize("piece_bytes", [100, 10**6])
def test_xport_files_round_trip_with_and_without_chunking(spark, tmp_path, piece_bytes):
    rows = [
        (0.0, 1.0, "é"),
        (-0.1, None, " 07"),
        (None, 2.5, None),
        (2.0**53 - 1, -3.0, "a\t"),
        (1e-30, 0.0, "ÿÿÿ"),
    ] * 7
    content = build_xport_file(
        [("WIDE", float, 8), ("short", float, 3), ("text", str, 3)], rows
    )
    file_contents = {
        "a.xpt": content,
        "other_columns.xpt": build_xport_file(
            [("text", str, 1), ("unknown", float, 8)], [("z", 1.0)]
        ),
        "no_records.xpt": build_xport_file([("text", str, 1)], []),
        "other_type.xpt": build_xport_file([("wide", str, 8)], [("z",)]),
        "cut.xpt": content[:900],
        "cut_early.xpt": content[:100],
        "damaged.xpt": content.replace(b"0140", b"0001"),
        "foreign.xpt": b"not a data file" * 20,
    }
    binary_df = files.scan_binary_files(spark, write_files(tmp_path, file_contents))
    decoded_df = decode_transport_files(
        binary_df,
        schema_of(wide=DOUBLE, short=DOUBLE, text=TEXT),
        piece_bytes=piece_bytes,
    )
    errors = {
        "other_type.xpt": "column wide has another type",
        "cut.xpt": "incomplete header",
        "cut_early.xpt": "incomplete header",
        "damaged.xpt": "damaged header",
        "foreign.xpt": "not a version 5 transport file",
    }
    records = [("a.xpt", *row, None) for row in rows] + [
        ("other_columns.xpt", None, None, "z", None)
    ]
    assert_same_rows(
        decoded_df,
        records + [(name, None, None, None, error) for name, error in errors.items()],
    )


def test_sas7bdat_dates_remain_numeric(spark, tmp_path):
    content = build_sas7bdat_file(
        [("ARRDATE", float, 8), ("port", str, 3)],
        [(20545.0, "é"), (nan, ""), (0.0, " 07")],
    )
    binary_df = files.scan_binary_files(
        spark,
        write_files(tmp_path, {"whole": content, "cut": content[:500], "tiny": b"x"}),
    )
    decoded_df = decode_sas7bdat_files(
        binary_df, schema_of(arrdate=DOUBLE, port=TEXT, absent=TEXT)
    )
    records = [
        ("whole", 20545.0, "é", None),
        ("whole", None, None, None),
        ("whole", 0.0, " 07", None),
    ]
    assert_same_rows(decoded_df.where("error IS NULL").drop("error"), records)
    assert_same_rows(
        decoded_df.where("error IS NOT NULL").select("source_file"),
        [("cut",), ("tiny",)],
    )


def test_decoded_arrivals_match_pandas(spark, folder):
    def normalize_value(value):
        # pandas reads a stored zero as 16^-65.
        return (
            None
            if pd.isna(value) or value == ""
            else 0.0 if value == 16.0**-65 else value
        )

    expected = []
    for path, content in pd.read_parquet(f"{folder}/arrival_files.parquet").itertuples(
        index=False
    ):
        if b"OBS     HEADER RECORD" in content:
            records = pd.read_sas(
                io.BytesIO(content), format="xport", encoding="latin-1"
            )
            expected += [
                (path, *map(normalize_value, record))
                for record in records.itertuples(index=False)
            ]
    assert expected
    assert_same_rows(arrival_files_decode(spark, folder), expected)


def test_numeric_literals_are_preserved_in_string_columns(lines):
    cases = {
        f'{{"song":{literal}}}': literal
        for literal in ("1.10", "0.0001", "12345678.5", "1e5", "-0", "true")
    }
    cases |= {'{"\\u0073ong" : 2.50 }': "2.50"}
    cases |= {json.dumps({"song": text}): text for text in ('"song":1.10,', ": 1.10,")}
    accepted_df = split_rejected_records(
        parse_records(lines(*cases), schema_of(song=TEXT))
    ).accepted
    assert_same_rows(accepted_df.select("song"), [(text,) for text in cases.values()])
    nested_df = parse_records(
        lines('{"device":{"os":10.10}}'), schema_of(os=TEXT), ["$.device.os"]
    )
    assert nested_df.first().os == "10.10"


def test_malformed_json_cannot_bypass_validation_by_closing_wrapper_array(lines):
    malformed_lines = [
        '{"song":"x"}' + suffix
        for suffix in (",null]} junk", ",{}]}", ',null],"more":[1')
    ]
    malformed_lines += ['{"song":01.5}', "{1.5:2}"]
    accepted_df, rejected_df = split_rejected_records(
        parse_records(lines(*malformed_lines), schema_of(song=TEXT))
    )
    assert_same_rows(
        rejected_df.select("line", "reason"),
        [(line, "not_json_object") for line in malformed_lines],
    )
    assert accepted_df.count() == discover_schema(lines(*malformed_lines)).count() == 0
