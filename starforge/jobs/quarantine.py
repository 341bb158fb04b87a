"""Stage logs with strict validation and replay quarantined lines once the rules have been relaxed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.report import Report, report_metrics
from starforge.schemas import BOOLEAN, EVENT, LONG, REJECTED_LINE, schema_of
from starforge.sinks.loads import VersionedTable
from starforge.sources.files import scan_lines
from starforge.sources.json_records import parse_every_line
from starforge.sources.music import EVENT_PATHS
from starforge.sources.tables import LOAD_ORDER


class StagedLogs(VersionedTable):
    """A staging table of typed events and a quarantine of rejected lines, stored in one folder.

    Each load appends events and writes a full snapshot of the quarantine. A single marker commits both
    atomically, so every line is in exactly one of them even if a job is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = schema_of(
            schema_of(load_seq=LONG),
            EVENT,
            REJECTED_LINE,
            recovered=BOOLEAN,
            quarantined=BOOLEAN,
        )
        super().__init__(spark, path, schema, "quarantined")

    def events(self) -> DataFrame:
        """Return the staged events, with ``recovered`` flagging those replayed from the quarantine."""
        staged = self._read([self._folder(load_id) for load_id in self.loads()]).filter(
            ~F.col("quarantined")
        )
        return staged.select(LOAD_ORDER, "source_file", *EVENT.names, "recovered")

    def quarantine(self) -> DataFrame:
        """Return the raw quarantined lines with their rejection reasons."""
        latest = self._read([self._folder(load_id) for load_id in self.loads()[-1:]])
        return latest.filter("quarantined").select(LOAD_ORDER, *REJECTED_LINE.names)

    def stage(self, lines: DataFrame, zero_fractions: bool = False) -> None:
        """Stage rows of ``load_seq``, ``source_file`` and ``line``. ``zero_fractions`` accepts ``12.0`` as an integer."""
        quarantined = self.quarantine().withColumn("quarantined", F.lit(True))
        self._write(
            _parse_and_flag_lines(lines, zero_fractions, False).unionByName(
                quarantined, allowMissingColumns=True
            ),
            None,
        )

    def replay(self, zero_fractions: bool = False) -> None:
        """Move quarantined lines that now parse to the staging table. This operation is idempotent."""
        self._write(
            _parse_and_flag_lines(
                self.quarantine().drop("reason", "field"), zero_fractions, True
            ),
            None,
        )


def _parse_and_flag_lines(
    lines: DataFrame, zero_fractions: bool, recovered: bool
) -> DataFrame:
    parsed = parse_every_line(lines, EVENT, EVENT_PATHS, zero_fractions).select(
        "*", "rejection.*"
    )
    return parsed.withColumns(
        {"quarantined": F.col("rejection").isNotNull(), "recovered": F.lit(recovered)}
    )


def stage_logs_from_files(
    spark: SparkSession,
    log_folder: str,
    staging_folder: str,
    zero_fractions: bool = False,
) -> Report:
    """Append a folder of JSON log lines to a staging table, quarantining invalid lines."""
    staged = StagedLogs(spark, staging_folder)
    staged.stage(
        scan_lines(spark, log_folder).withColumn(LOAD_ORDER, F.lit(None).cast(LONG)),
        zero_fractions,
    )
    return report_metrics(
        "staged logs", staged=staged.events(), quarantined=staged.quarantine()
    )


def replay_quarantine(
    spark: SparkSession, staging_folder: str, zero_fractions: bool = False
) -> Report:
    """Reprocess a staging table's quarantined lines without rereading the log files."""
    staged = StagedLogs(spark, staging_folder)
    staged.replay(zero_fractions)
    return report_metrics(
        "staged logs", staged=staged.events(), quarantined=staged.quarantine()
    )
