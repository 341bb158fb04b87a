"""Generate small landing tables with nulls, NaNs, ties, duplicates and malformed lines.

All data, including the corrupted text, is synthetic. Values are sampled from short lists to force
key collisions and repeatedly exercise every tie-breaking and missing-value rule.
"""

import csv
import io
import json
import random
from math import inf, isnan, nan

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starforge.schemas import ARRIVAL, DOUBLE, EVENT, SONG_RECORD
from starforge.sources.music import EVENT_PATHS
from starforge.sources.tables import TABLES
from tests.sas_files import build_xport_file

ARTISTS = ["Ana", "Ana", "ana", 'Bo, "Jr."', "None", "", "～", "\U0001f3b5", None]
TITLES = [
    "Lanterns over Quelvora",
    "Café",
    "Café",
    " x ",
    "#a\\b",
    "",
    "long " * 400,
    None,
]
SONG_DURATIONS = [200.5, 200.5, 200.5, 201.4, 200.49999999999997, -0.5, 0.0, nan, None]
USER_VALUES = {
    "user_id": [7, 7, 7, 10, 10, 11, 12, -1, 2**40, None],
    "first_name": ["Al", "Al", "", None],
    "last_name": ["Vu", "vu ", None],
    "gender": ["F", "M", None],
    "level": ["free", "free", "paid", "paid", "Paid", None],
}
ID_VALUES = {
    "song_id": [*[f"S{n}" for n in range(60)], "s1", "None", None],
    "artist_id": [*"ABCDEFGHIJKL", "a", "None", None],
}
LOG_FILES = [
    "log_data/2018/11/2018-11-04-events.json",
    "log_data/2018/12/2018-12-31-events.json",
    "log_data/2019/1/2019-01-11-events.json",
    "log_data/2019/01/2019-01-20-events.json",
    "log_data/2019/11/2018-11-05-events.json",
    "log_data/2019/2/2019-02-01-events.json",
    "log_data/2019/2/2019-02-30-events.json",
    "log_data/2019/1/retry/2019-01-02-events.json",
    "log_data/2019/1/2019-01-03-events.json.tmp",
    "stray.json",
]
# Covers two clock changes, a year boundary in ISO week 1, and later weeks with a one-week gap.
BASE_TIMESTAMPS_MS = [
    1541289600000,
    1541309400000,
    1546214400000,
    1546300800000,
    1546819200000,
    1548028800000,
]
TIMESTAMP_OFFSETS_MS = [
    -1,
    0,
    0,
    250,
    1000,
    1_800_000,
    3_600_001,
    5_400_001,
    30_000_000,
    50_000_000,
    70_000_000,
]

ARRIVAL_VALUES = {
    "cicid": [*map(float, range(250)), *[3.0] * 80, *[nan, None] * 8],
    "i94yr": [2016.0, 2016.0, 2016.0, 2017.0, nan, None],
    "i94mon": [1.0, 2.0, 12.0, nan, None],
    "i94cit": [1.0, 47.0, 2.5, 123456789012.0, nan, None],
    "i94res": [1.0, 2.0, 5.0, nan, None],
    "i94port": ["AAA", "AAA", "047", "47", "aaa", "HO", "HO ", "", None],
    "arrdate": [
        *map(float, range(20450, 20490, 3)),
        20454.0,
        20454.75,
        20545.0,
        0.0,
        nan,
        None,
    ],
    "i94mode": [1.0, 4.0, -0.0, 0.0, nan, None],
    "i94addr": ["AA", "AA", "BB", "CC", "EE", "aa", "ZZ", "", None],
    "depdate": [20454.0, 20460.5, 20500.0, 20600.0, 0.0, nan, None],
    "i94bir": [0.0, 30.0, 41.0, -3.0, nan, None],
    "i94visa": [1.0, 2.0, 3.0, 2.5, nan, None],
    "occup": ["X", *[None] * 9],
    "entdepu": ["U", *[None] * 9],
    "insnum": ["007", *[None] * 9],
    "dtaddto": [
        "02162016",
        "01012016",
        "02302016",
        "00000000",
        "1012016",
        " 01012016",
        "D/S",
        None,
    ],
    "visatype": ["B1", "B1", "b1", "B1 ", "", "É", None],
}
CENSUS_VALUES = {
    "city": ["Ash", "Elm", "Oak", "oak", "", None],
    "state_code": ["AA", "BB", "CC", "DD", "EE", "FF", "GG", None],
    "race": ["R1", "R2", "R3", None],
    "state_name": ["Somewhere", "", "NaN"],
    "median_age": [30.5, 31.0, 40.0, 41.0, nan],
    "average_household_size": [2.1, 2.5, 2.7, 3.3, None],
    "total_population": [0, 70_000, 90_000, 2_000_000_000],
}

MALFORMED_JSON = [
    "",
    "  ",
    "restarted",
    '{"artist": "cut',
    "[]",
    '[{"ts": 1}]',
    "null",
    "7",
    '{"ts": 1} x',
    "{}{}",
    "{'ts': 1}",
]
EDGE_CASE_JSON = [
    "{}",
    ' {"ts": " +5 ", "year": "007", "length": "1e2", "duration": ".5"} ',
    '{"ts": 1.5, "year": 1999.0}',
    '{"status": 2147483648, "num_songs": -2147483649}',
    '{"userId": 9223372036854775808, "duration": "1e999"}',
    '{"length": "NaN", "duration": "Infinity"}',
    '{"length": "2d", "artist_latitude": "0x1p3", "ts": "late", "year": "old"}',
    '{"sessionId": " ", "year": " "}',
    '{"status": true, "year": [1]}',
    '{"artist": 311, "song": true, "title": 1.5, "Title": "x", "device": {"ts": "x"}, "tags": ["a"], "void": null}',
    '{"mixed": 1, "shape": {}, "odd \\" key": "\\u00e9\\n\\\\"}',
    '{"mixed": 2.5, "shape": []}',
]
MALFORMED_CSV = [
    "",
    "only,three,fields",
    'x,"never closed,,,1,,2.0,,,,,,3,s,,,4',
    'x,,,,1,,2.0,,,,,,3,s,,,4,"extra',
    "x" + "," * 15,
]

SAS_LABELS = """/* value ghost 1 = 'in a comment, isn't one' ; */ libname codes 'value x' ;\r
  value i94cntyl /* note; */\r\n 1 = 'Zed' 01='L''Eau'\t047\t=\t' a; b = c /* kept */ '\r\n /* 5 = 'gone' */ 2 = '' ;\r
9 = 'outside' ;\r\nvalue $i94prtl\r\n 'AAA'='Alpha' '047' = 'Zero' 'HO ' = 'Padded' 'AAA'='Alpha'\r\n;\r
VALUE i94model 1 = 'Air' 0 = 'Unknown';value i94addrl 'AA'\r\n=\r\n'Åland' BB='Bare';"""
PORT_LINES = [
    "port_code;city;state",
    "AAA;Alpha; AA",
    "AAA;Other;BB",
    "AAA;Alpha;AA",
    "047;Zero",
    "",
    'HO ;"Q;R";x',
    ";Lost;",
    " ",
]


def _sample_record(rng, values_by_column):
    return {name: rng.choice(choices) for name, choices in values_by_column.items()}


def _generate_event(rng):
    event = _sample_record(
        rng, USER_VALUES | {"artist": ARTISTS, "song": TITLES, "length": SONG_DURATIONS}
    )
    event["page"] = rng.choice([*["NextSong"] * 12, "nextsong", "Error", None])
    event["session_id"] = rng.choice([338, 338, 182, 182, 1, None])
    event["item_in_session"] = rng.choice([0, 1, 4, 4, 9, None])
    event["ts"] = (
        rng.choice(BASE_TIMESTAMPS_MS) + rng.choice(TIMESTAMP_OFFSETS_MS)
        if rng.random() < 0.95
        else None
    )
    return {name: event.get(name) for name in EVENT.names}


def _generate_song(rng):
    location_values = {
        "artist_latitude": [2.5, -2.5, 2.6, 1e19, nan, None],
        "artist_location": ["", "Here ", None],
    }
    metadata_values = {
        "title": TITLES,
        "artist_name": ARTISTS,
        "duration": SONG_DURATIONS,
        "year": [0, 1999, None],
    }
    song = _sample_record(rng, ID_VALUES | location_values | metadata_values)
    return {name: song.get(name) for name in SONG_RECORD.names}


def _to_json_line(rng, record):
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_JSON + EDGE_CASE_JSON)
    numeric_fields = {
        key: value for key, value in record.items() if isinstance(value, (int, float))
    }
    quoted_fields = {
        key: str(value)
        for key, value in numeric_fields.items()
        if isnan(value) or rng.random() < 0.2
    }
    return json.dumps(record | quoted_fields, ensure_ascii=rng.random() < 0.5)


def _to_csv_line(rng, event):
    if rng.random() < 0.05:
        return rng.choice(MALFORMED_CSV)
    event["status"] = rng.choice([200, "+5", "1e3", 2**63, ""])
    event["item_in_session"] = rng.choice(
        [event["item_in_session"]] * 6 + [" +4 ", "4.0", 2**31]
    )
    fields = [
        value for name, value in event.items() if name != "user_agent"
    ] + rng.choice([[], [], ["resent", ""]])
    buffer = io.StringIO()
    csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        lineterminator="",
    ).writerow(fields)
    return buffer.getvalue()


def _assign_load_seq(rng, rows):
    return [
        {"load_seq": load_seq, **row}
        for load_seq, row in zip(rng.sample(range(10**6), len(rows)), rows)
    ]


def generate_edge_case_rows(seed=0):
    """Return edge-case rows for every landing table, keyed by table name."""
    rng = random.Random(seed)
    events = [_generate_event(rng) for _ in range(900)]
    events += events[:1] * 300
    arrivals = [
        _sample_record(
            rng,
            {
                f.name: ARRIVAL_VALUES.get(
                    f.name, [1.0, nan] if f.dataType == DOUBLE else ["x", None]
                )
                for f in ARRIVAL
            },
        )
        for _ in range(700)
    ]
    census_values = {
        name: CENSUS_VALUES.get(name, [1, 20, 300])
        for name in TABLES["city_demographics"].names[1:]
    }
    log_lines = (
        [
            _to_json_line(rng, dict(zip(EVENT_PATHS, _generate_event(rng).values())))
            for _ in range(500)
        ]
        + MALFORMED_JSON
        + EDGE_CASE_JSON
    )
    song_paths = ["song_data/A/B/C/{}.json"] * 6 + [
        "song_data/{}.json",
        "song_data/A/B/C/D/{}.json",
        "song_data/A/B/C/{}.bak",
    ]
    song_files = [
        "\n".join(
            _to_json_line(rng, _generate_song(rng))
            for _ in range(rng.choice([0, 1, 1, 2]))
        )
        for _ in range(90)
    ]
    header = ",".join(key for key in EVENT_PATHS if key != "userAgent")
    csv_lines = [header] + [_to_csv_line(rng, _generate_event(rng)) for _ in range(900)]
    columns = [
        (
            f.name,
            float if f.dataType == DOUBLE else str,
            8 if f.dataType == DOUBLE else 9,
        )
        for f in ARRIVAL
    ]
    xport_bytes = build_xport_file(columns, [list(row.values()) for row in arrivals])
    return {
        "activity_log": _assign_load_seq(
            rng, [{"source_file": rng.choice(LOG_FILES), **event} for event in events]
        ),
        "song_catalog": [
            {"source_file": f"song_data/{n}.json", **_generate_song(rng)}
            for n in range(150)
        ],
        "stored_users": [
            _sample_record(rng, USER_VALUES) | {"user_id": user_id}
            for user_id in (7, 10, 12, 99)
        ],
        "stored_songs": [
            _generate_song(rng) | {"song_id": f"S{n}", "artist_id": rng.choice("ABCDZ")}
            for n in range(40, 70)
        ],
        "log_lines": _assign_load_seq(
            rng,
            [
                {"source_file": rng.choice(LOG_FILES), "line": line}
                for line in log_lines
            ],
        ),
        "song_files": [
            {
                "source_file": rng.choice(song_paths).format(n),
                "content": content + rng.choice(["", "\n"]),
            }
            for n, content in enumerate(song_files + MALFORMED_JSON + EDGE_CASE_JSON)
        ],
        "event_csv_lines": _assign_load_seq(
            rng,
            [
                {"source_file": "event_data/a.csv", "line_no": n, "line": line}
                for n, line in enumerate(csv_lines, 1)
            ],
        ),
        "arrivals": _assign_load_seq(rng, arrivals),
        "arrival_files": [
            {"source_file": "whole.xpt", "content": xport_bytes},
            {"source_file": "cut.xpt", "content": xport_bytes[:700]},
        ],
        "city_demographics": _assign_load_seq(
            rng, [_sample_record(rng, census_values) for _ in range(300)]
        ),
        "port_lines": [
            {"line_no": n, "line": line} for n, line in enumerate(PORT_LINES, 5)
        ],
        "label_files": [
            {"source_file": "labels/codes.sas", "content": SAS_LABELS},
            {"source_file": "labels/none.sas", "content": ""},
        ],
    }


def generate_extreme_rows(seed=0):
    """Return edge-case rows with about 10% of nullable values set to boundary values or path-unsafe strings."""
    rng = random.Random(seed)
    tables = generate_edge_case_rows(seed)
    extremes_by_type = {
        "bigint": [
            2**63 - 1,
            -(2**63),
            -1,
            0,
            253402300799999,
            -62135596800000,
            1542837407796000,
            -(9 * 10**15),
        ],
        "int": [2**31 - 1, -(2**31)],
        "double": [
            inf,
            -inf,
            1.7e308,
            -1.7e308,
            5e-324,
            2936549.0,
            -715509.0,
            2e9,
            -2e9,
        ],
        "string": [
            "../x",
            "a/b=c%20*?[",
            "_hidden",
            "é\U0001f3b5",
            "\0",
            "\n",
            "'",
            "x" * 5000,
        ],
    }

    def inject_extreme_values(row, schema):
        for field in schema:
            if field.name not in ("load_seq", "source_file") and rng.random() < 0.1:
                row[field.name] = rng.choice(
                    extremes_by_type[field.dataType.simpleString()]
                )
        return row

    for name in ("activity_log", "song_catalog", "arrivals", "city_demographics"):
        for row in tables[name]:
            inject_extreme_values(row, TABLES[name])
    for row in tables["log_lines"]:
        row["line"] = json.dumps(
            dict(
                zip(
                    EVENT_PATHS,
                    inject_extreme_values(_generate_event(rng), EVENT).values(),
                )
            )
        )
    for row in tables["song_files"]:
        row["content"] = "\n".join(
            json.dumps(inject_extreme_values(_generate_song(rng), SONG_RECORD))
            for _ in range(5)
        )
    return tables


def write_table(path, table_name, rows):
    """Write dict rows to Parquet using a landing table's schema. Rows may omit columns."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(data_dir, **rows):
    """Write every landing table and return the data directory. Tables not in ``rows`` are written empty."""
    for name in TABLES:
        write_table(data_dir / f"{name}.parquet", name, rows.get(name, []))
    return str(data_dir)
