"""Queries that run each music load on the landed tables in scratch space and return its output."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.functions.times import millis_to_timestamp
from starforge.jobs import (
    backfill,
    export,
    hourly,
    lake,
    play_archive,
    repair,
    staging,
    star_merge,
    warehouse,
)
from starforge.operators.joins import salted_lookup
from starforge.operators.merge import insert_ignore, union_all
from starforge.operators.profile import count_rows
from starforge.plans import music
from starforge.schemas import INT, LONG, TEXT, TIMESTAMP, schema_of
from starforge.session import create_local_dataframe, run_concurrently
from starforge.sinks.catalog import Database, TableSpec
from starforge.sinks.files import read_parquet, write_parquet
from starforge.sinks.jdbc import JdbcDatabase, embedded_database
from starforge.sinks.loads import AppendOnlyTable, SnapshotTable
from starforge.sinks.merges import append_with_keys, insert_new_keys, upsert_into
from starforge.sources.files import path_matches, split_lines
from starforge.sources.music import EVENT_PATHS, LOG_FOLDER, LOG_PATTERN, SONG_PATTERN
from starforge.sources.tables import read_table, read_tables
from starforge.storage import materialize, new_scratch_path

LISTENERS_SQL = """
SELECT DISTINCT user_id, first_name, last_name, gender, level
FROM events
WHERE page = 'NextSong' AND user_id IS NOT NULL
"""


def song_files_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw song files, matching JSON keys to columns by name."""
    database = Database.scratch(spark, "staging")
    table = TableSpec(
        "staging_songs", schema_of(schema_of(source_file=TEXT), schemas.SONG_RECORD)
    )
    staging.stage_json(
        split_lines(read_table(spark, data_dir, "song_files")), database, table
    )
    return database.read(table)


def log_lines_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw log lines using an ordered list of JSON paths."""
    database = Database.scratch(spark, "staging")
    table = TableSpec(
        "staging_events", schema_of(schema_of(load_seq=LONG), schemas.EVENT)
    )
    staging.stage_json(
        read_table(spark, data_dir, "log_lines"), database, table, EVENT_PATHS
    )
    return database.read(table)


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw lines that do not match the staging schemas and return them with their rejection reasons."""
    path = new_scratch_path(spark, "quarantine")
    staging.quarantine_bad_lines(
        *read_tables(spark, data_dir, "log_lines", "song_files"), path
    )
    return read_parquet(spark, path, staging.QUARANTINE)


def music_lake_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Parquet star schema from files matching the standard path patterns and return the fact table."""
    log_lines, song_files = read_tables(spark, data_dir, "log_lines", "song_files")
    folder = new_scratch_path(spark, "lake")
    log_lines = log_lines.filter(path_matches(LOG_PATTERN))
    song_files = song_files.filter(path_matches(SONG_PATTERN))
    lake.build_music_lake(log_lines, song_files, folder)
    return read_parquet(spark, f"{folder}/songplays", lake.LAKE_SONGPLAYS)


def music_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw files into an empty warehouse and return the fact table."""
    database = Database.scratch(spark, "warehouse")
    warehouse.load_music_warehouse(
        *read_tables(spark, data_dir, "log_lines", "song_files"), database
    )
    return database.read(warehouse.SONGPLAYS)


def star_tables_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a warehouse from the landed tables, reset it twice, and return row counts before and after."""
    database = Database.scratch(spark, "warehouse")
    reset = partial(
        warehouse.reset_music_database, spark, database.name, database.location
    )

    def populate_table(table: TableSpec, source: str) -> None:
        database.append(
            table, read_table(spark, data_dir, source).select(table.schema.names)
        )

    def read_warehouse_tables() -> dict[str, DataFrame]:
        return {table.name: database.read(table) for table in warehouse.TABLES}

    reset()
    run_concurrently(
        spark,
        partial(populate_table, staging.STAGING_EVENTS, "activity_log"),
        partial(populate_table, staging.STAGING_SONGS, "song_catalog"),
        partial(populate_table, warehouse.USERS, "stored_users"),
        partial(populate_table, warehouse.SONGS, "stored_songs"),
    )
    before = count_rows(read_warehouse_tables())
    reset()
    reset()
    tables = read_warehouse_tables()
    rows = [
        (name, before[name], after, len(tables[name].columns))
        for name, after in count_rows(tables).items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "table_name string, rows_before long, rows_after long, column_count int",
    )


def music_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one hourly load into an empty database and return the fact table, even if quality checks fail."""
    database = Database.scratch(spark, "hourly")
    hourly.run_hourly_load(
        *read_tables(spark, data_dir, "log_lines", "song_files"),
        database,
        datetime.now(UTC),
    )
    return database.read(hourly.SONGPLAYS).drop("run")


def music_star_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all JSON files into an empty star schema and return the fact table with each user's current level."""
    raw_tables = read_tables(spark, data_dir, "log_lines", "song_files")
    log_lines, song_files = (
        table.filter(F.col("source_file").endswith(".json")) for table in raw_tables
    )
    star = star_merge.MusicStar(spark, new_scratch_path(spark, "star"))
    star_merge.merge_music_batch(log_lines, song_files, star)
    current_level = F.col("level").alias("current_level")
    return salted_lookup(
        star.songplays.read(), star.users.read(), ["user_id"], [current_level]
    )


def _materialize_star(spark: SparkSession, data_dir: str) -> str:
    events, catalog = read_tables(spark, data_dir, "activity_log", "song_catalog")
    folder = new_scratch_path(spark, "star")
    plays = music.validate_keyed_plays(events).accepted
    records = music.validate_catalog_ids(catalog).accepted
    star = star_merge.MusicStar(spark, folder)
    star_merge.merge_records(
        plays,
        records,
        star,
        play_order=music.EVENT_ORDER,
        record_order=music.CATALOG_ORDER,
    )
    return folder


def music_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and report monthly song plays and listener counts using only its tables."""
    return star_merge.report_on_music_star(spark, _materialize_star(spark, data_dir))


def music_star_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and report the ten most played songs using only its tables."""
    return star_merge.report_on_music_star(
        spark, _materialize_star(spark, data_dir), top=10
    )


def songplays_compaction(
    spark: SparkSession, data_dir: str, first_year: int = 2018
) -> DataFrame:
    """Archive and compact the plays from one year's log folder, then the rest, and return the full archive."""
    events = read_table(spark, data_dir, "activity_log")
    path = new_scratch_path(spark, "archive")
    in_first_batch = F.col("source_file").startswith(f"{LOG_FOLDER}/{first_year}/")
    for batch_filter in in_first_batch, ~in_first_batch:
        play_archive.archive_plays(events.filter(batch_filter), path)
        play_archive.compact_archive(spark, path)
    return play_archive.open_archive(spark, path).read()


def music_month_backfill(
    spark: SparkSession, data_dir: str, run_date: date = date(2019, 1, 12)
) -> DataFrame:
    """Load the files dated before the run date, backfill the run date's month, and return the full fact table."""
    events, catalog = read_tables(spark, data_dir, "activity_log", "song_catalog")
    path = new_scratch_path(spark, "songplays")
    backfill.load_log_months(events, catalog, path, run_date)
    backfill.load_log_months(events, catalog, path, run_date, backfill=True)
    return read_parquet(spark, path, backfill.MONTHLY_PLAYS)


def songs_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new catalog songs, leaving existing songs unchanged, and flag the inserted rows."""
    stored_songs, catalog = read_tables(spark, data_dir, "stored_songs", "song_catalog")
    folder = new_scratch_path(spark, "songs")
    songs = AppendOnlyTable(spark, f"{folder}/songs", schemas.SONGS)
    records = music.validate_catalog_ids(catalog)
    existing, _ = run_concurrently(
        spark,
        lambda: songs.append(stored_songs),
        lambda: write_parquet(records.rejected, f"{folder}/rejected_records"),
    )
    inserted = insert_new_keys(
        songs, records.accepted, ["song_id"], music.CATALOG_ORDER
    )
    return existing.withColumn("inserted", F.lit(False)).unionByName(
        inserted.withColumn("inserted", F.lit(True))
    )


def users_level_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert listeners into the users table, updating only ``level`` on a match, and record the change type."""
    stored_users, events = read_tables(spark, data_dir, "stored_users", "activity_log")
    users = SnapshotTable(
        spark, new_scratch_path(spark, "users"), schema_of(schemas.USERS, change=TEXT)
    )
    users.replace(stored_users.withColumn("change", F.lit("unchanged")))
    upsert_into(
        users,
        music.filter_plays(events, "user_id"),
        ["user_id"],
        ["level"],
        music.EVENT_ORDER,
    )
    return users.read()


def sql_load_modes(
    spark: SparkSession, data_dir: str, sql: str = LISTENERS_SQL
) -> DataFrame:
    """Load a query over ``events`` into the users table twice per load mode and count the copies of each row."""
    stored_users, events = read_tables(spark, data_dir, "stored_users", "activity_log")
    database = Database.scratch(spark, "load_modes")
    tables = {
        mode: TableSpec(f"users_{mode}", schemas.USERS)
        for mode in ("append", "replace")
    }
    database.create(*tables.values())

    def load_twice(mode: str) -> DataFrame:
        database.append(tables[mode], stored_users)
        database.load_query(tables[mode], sql, {"events": events}, mode)
        database.load_query(tables[mode], sql, {"events": events}, mode)
        return database.read(tables[mode]).withColumn("load_mode", F.lit(mode))

    loaded = union_all(
        run_concurrently(spark, *[partial(load_twice, mode) for mode in tables])
    )
    return loaded.groupBy("load_mode", *schemas.USERS.names).agg(
        F.count("*").alias("copies")
    )


def songplay_keys_append(
    spark: SparkSession, data_dir: str, first_year: int = 2018
) -> DataFrame:
    """Append plays from one year's log folder, then the rest, with gapless surrogate keys across both batches."""
    plays = music.filter_plays(read_table(spark, data_dir, "activity_log"), "ts")
    schema = schema_of(songplay_id=LONG, load_seq=LONG, batch=INT, start_time=TIMESTAMP)
    table = AppendOnlyTable(spark, new_scratch_path(spark, "songplays"), schema)
    order_cols = ["ts", "session_id", "item_in_session", "load_seq"]
    start_time = millis_to_timestamp(F.col("ts")).alias("start_time")
    in_first_batch = F.col("source_file").startswith(f"{LOG_FOLDER}/{first_year}/")
    for batch_id, batch_filter in enumerate([in_first_batch, ~in_first_batch], start=1):
        batch = plays.filter(batch_filter).select(
            *order_cols, start_time, F.lit(batch_id).alias("batch")
        )
        append_with_keys(table, batch, "songplay_id", order_cols)
    return table.read()


def songplays_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write plays matched on title and artist in the warehouse layout: clustered by song, sorted by time and session."""
    events, catalog = read_tables(spark, data_dir, "activity_log", "song_catalog")
    database = Database.scratch(spark, "clustered")
    table = replace(
        warehouse.SONGPLAYS,
        schema=schema_of(schema_of(load_seq=LONG), schemas.SONGPLAYS[1:]),
    )
    fact = music.fact_plays_matched(
        music.validate_artist_events(events).accepted, catalog
    )
    database.create(table)
    database.append(table, materialize(fact.select(table.schema.names)))
    return database.read(table)


def songplays_late_catalog_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match plays to stored songs, retry unmatched plays with late-arriving songs, and label when each was resolved."""
    events, stored_songs, catalog = read_tables(
        spark, data_dir, "activity_log", "stored_songs", "song_catalog"
    )
    artists = music.deduplicate_artists(catalog)
    all_songs = insert_ignore(
        stored_songs,
        music.validate_catalog_ids(catalog).accepted,
        ["song_id"],
        music.CATALOG_ORDER,
    )
    fact = repair.open_repairable_fact(spark, new_scratch_path(spark, "songplays"))
    repair.resolve_plays(
        fact, music.join_artist_names(stored_songs, artists), music.filter_plays(events)
    )
    repair.resolve_plays(fact, music.join_artist_names(all_songs, artists))
    load_id = F.col("resolved_in")
    status = (
        F.when(load_id == repair.UNRESOLVED, "never")
        .when(load_id == 0, "first")
        .otherwise("repair")
    )
    return fact.read().select(
        "load_seq", *music.SONG_ID_COLUMNS, status.alias("resolved")
    )


def songs_database_export(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Export songs and artists to a JDBC database (embedded by default) and return them joined."""
    with (
        nullcontext(JdbcDatabase(url, helper_columns=True))
        if url
        else embedded_database(spark)
    ) as database:
        export.export_dimensions(read_table(spark, data_dir, "song_catalog"), database)
        return materialize(export.exported_songs(spark, database))
