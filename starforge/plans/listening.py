"""Build the listening extract from CSV exports, plus one denormalized table per query pattern."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.numbers import parse_number
from starforge.operators.balance import repartition_small_scan
from starforge.operators.cleaning import ValidationResult, require_values
from starforge.operators.joins import salted_lookup
from starforge.operators.keys import add_sequential_key
from starforge.operators.ranking import dedup_by_key
from starforge.schemas import FLOAT, INT, LONG, TEXT, schema_of
from starforge.sinks.catalog import TableSpec
from starforge.sources.delimited import (
    unquote_field,
    detect_record_defect,
    split_fields,
)
from starforge.sources.tables import LOAD_ORDER

EXPORT_FIELD_COUNT = 17
PAGE_POSITION = 10

# Maps each extract column to its field index in an exported record.
EXTRACT_POSITIONS = {
    "artist": 0,
    "first_name": 2,
    "gender": 3,
    "item_in_session": 4,
    "last_name": 5,
    "length": 6,
    "level": 7,
    "location": 8,
    "session_id": 12,
    "song": 13,
    "user_id": 16,
}
EXTRACT_SCHEMA = schema_of(**dict.fromkeys(EXTRACT_POSITIONS, TEXT))


def parse_exports(records: DataFrame, **extra_positions: int) -> DataFrame:
    """Parse exported records into ``load_seq``, the extract's eleven string columns and ``defect`` (null if valid).

    ``extra_positions`` maps additional output columns to their field indexes.
    """
    fields = F.col("fields")
    positions = EXTRACT_POSITIONS | extra_positions
    columns = [
        unquote_field(F.get(fields, position)).alias(name)
        for name, position in positions.items()
    ]
    defect = detect_record_defect(fields, EXPORT_FIELD_COUNT).alias("defect")
    return split_fields(repartition_small_scan(records)).select(
        LOAD_ORDER, *columns, defect
    )


def build_listening_extract(parsed: DataFrame) -> ValidationResult:
    """Split records into valid and malformed. Valid records without an artist are not plays and are dropped."""
    is_malformed = F.col("defect").isNotNull()
    accepted = parsed.filter(~is_malformed & F.col("artist").isNotNull()).drop("defect")
    return ValidationResult(
        accepted, parsed.filter(is_malformed).withColumnRenamed("defect", "reason")
    )


@dataclass(frozen=True)
class LookupTable:
    """A table for one access pattern. Within each ``group_key``, rows are unique on and sorted by ``row_key``."""

    name: str
    schema: StructType
    group_key: Sequence[str]
    row_key: str

    @property
    def key(self) -> list[str]:
        """The primary key columns."""
        return [*self.group_key, self.row_key]

    @property
    def spec(self) -> TableSpec:
        """The storage layout. Bucketed on the first key column only, as bucket pruning requires a single column."""
        return TableSpec(
            self.name, self.schema, cluster_by=self.group_key[:1], sort_by=self.key
        )

    def _typed(self, name: str) -> Column:
        data_type = self.schema[name].dataType
        return (
            F.col(name) if data_type == TEXT else parse_number(F.col(name), data_type)
        )

    def concerns(self, *key_prefix: object) -> Column:
        """Return a predicate matching extract records whose primary key starts with ``key_prefix``."""
        return reduce(
            and_,
            [self._typed(name) == value for name, value in zip(self.key, key_prefix)],
        )

    def writes(self, extract: DataFrame) -> ValidationResult:
        """Cast the extract to the table schema, rejecting rows with a null key or a missing or invalid number."""
        typed = extract.select(
            LOAD_ORDER, *[self._typed(name).alias(name) for name in self.schema.names]
        )
        numeric_columns = [
            field.name for field in self.schema if field.dataType != TEXT
        ]
        return require_values(typed, [*self.key, *numeric_columns])

    def rows(self, extract: DataFrame) -> DataFrame:
        """Build the table's rows, keeping the latest valid record per primary key."""
        return dedup_by_key(
            self.writes(extract).accepted, self.key, [F.desc(LOAD_ORDER)]
        ).drop(LOAD_ORDER)

    def find(self, df: DataFrame, *key_prefix: object) -> DataFrame:
        """Filter by primary key prefix and add a ``position`` row number ordered by the row key."""
        for name, value in zip(self.key, key_prefix):
            df = df.filter(F.col(name) == value)
        return add_sequential_key(df, "position", [self.row_key])

    def find_all(self, df: DataFrame, requests: DataFrame) -> DataFrame:
        """Return each row matching any request once. ``requests`` holds a subset of key columns, string or typed."""
        string_keys = requests.select(
            [F.col(name).cast(TEXT) for name in requests.columns]
        )
        keys = string_keys.select(
            [self._typed(name).alias(name) for name in string_keys.columns]
        ).distinct()
        return salted_lookup(df, keys, keys.columns, [], "inner")


SESSION_ITEMS = LookupTable(
    "session_items",
    schema_of(
        session_id=LONG, item_in_session=INT, artist=TEXT, song=TEXT, length=FLOAT
    ),
    group_key=["session_id"],
    row_key="item_in_session",
)
USER_SESSIONS = LookupTable(
    "user_sessions",
    schema_of(
        user_id=LONG,
        session_id=LONG,
        item_in_session=INT,
        artist=TEXT,
        song=TEXT,
        first_name=TEXT,
        last_name=TEXT,
    ),
    group_key=["user_id", "session_id"],
    row_key="item_in_session",
)
SONG_LISTENERS = LookupTable(
    "song_listeners",
    schema_of(song=TEXT, user_id=LONG, first_name=TEXT, last_name=TEXT),
    group_key=["song"],
    row_key="user_id",
)
LOOKUP_TABLES = (SESSION_ITEMS, USER_SESSIONS, SONG_LISTENERS)


def get_session_item(
    session_items: DataFrame, session_id: int, item_in_session: int
) -> DataFrame:
    """Return the song played at the given position in a session."""
    matches = SESSION_ITEMS.find(session_items, session_id, item_in_session)
    return matches.select("position", "artist", "song", "length")


def get_session_playlist(
    user_sessions: DataFrame, user_id: int, session_id: int
) -> DataFrame:
    """Return the songs a user played in a session, numbered in play order."""
    matches = USER_SESSIONS.find(user_sessions, user_id, session_id)
    return matches.select("position", "artist", "song", "first_name", "last_name")


def get_song_listeners(song_listeners: DataFrame, song: str) -> DataFrame:
    """Return the listeners of a song title. There is one row per user id, so names may repeat."""
    return SONG_LISTENERS.find(song_listeners, song).select(
        "position", "first_name", "last_name"
    )
