"""Typed tables in the session's catalog: creation, reset, load modes and bucketing."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.columns import quoted
from starforge.operators.cleaning import conform_to_schema
from starforge.operators.views import run_sql_with_views
from starforge.session import get_shuffle_partitions
from starforge.sinks.files import rebalance, repartition_by_range, read_parquet
from starforge.storage import materialize, new_scratch_path


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, partitioning and bucketing.

    Partition columns must come last in the schema. Rows are bucketed by ``cluster_by`` and each bucket's
    files are sorted by ``sort_by``, so joins on the bucket columns avoid a shuffle and filters on them
    prune buckets. ``buckets`` defaults to the session's shuffle partition count.
    """

    name: str
    schema: StructType
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    buckets: int | None = None


def _format_column_list(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))


@dataclass(frozen=True)
class Database:
    """A catalog database of Parquet tables, stored at ``location`` or in the session's warehouse directory."""

    spark: SparkSession
    name: str
    location: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Database:
        """Return a uniquely named database in scratch space. Its files last only as long as the application."""
        return cls(spark, f"{prefix}_{uuid4().hex}", new_scratch_path(spark, prefix))

    def create(self, *tables: TableSpec) -> None:
        """Create the database and tables if they do not exist. Raise if an existing table has a different schema."""
        statement = f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)}"
        if self.location:
            self.spark.sql(statement + " LOCATION {location}", location=self.location)
        else:
            self.spark.sql(statement)
        for table in tables:
            if not self.spark.catalog.tableExists(self._identifier(table.name)):
                self.spark.sql(self._definition(table))
            elif (
                existing_schema := self.read(table).schema.simpleString()
            ) != table.schema.simpleString():
                raise ValueError(
                    f"Table {self.name}.{table.name} exists with other columns: {existing_schema}"
                )

    def drop(self, *tables: TableSpec) -> None:
        """Drop the tables and their data, if they exist."""
        for table in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._identifier(table.name)}")

    def reset(self, *tables: TableSpec) -> None:
        """Drop and recreate the tables from their specs, creating the database if needed."""
        self.drop(*tables)
        self.create(*tables)

    def read(self, table: TableSpec) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self._identifier(table.name))

    def scan(self, table: TableSpec) -> DataFrame:
        """Read the table's files in evenly sized splits; :meth:`read` may assign a whole skewed bucket to one task."""
        return read_parquet(
            self.spark, self._details(table.name)["location"], table.schema
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each table in the database, keyed by table name."""
        table_rows = (
            self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}")
            .filter("NOT isTemporary")
            .collect()
        )
        return {
            row.tableName: self.spark.table(self._identifier(row.tableName))
            for row in table_rows
        }

    def describe(self, name: str) -> TableSpec:
        """Build the spec of any existing table from its catalog metadata."""
        details = self._details(name)
        layout = [
            details.get(f"{role}_columns", ())
            for role in ("partition", "bucket", "sort")
        ]
        return TableSpec(
            name,
            self.spark.table(self._identifier(name)).schema,
            *layout,
            details.get("num_buckets"),
        )

    def append(self, table: TableSpec, df: DataFrame) -> None:
        """Append ``df``, matching columns by position and casting them to the table's types."""
        self._arrange(table, conform_to_schema(df, table.schema)).write.insertInto(
            self._identifier(table.name)
        )

    def replace(
        self,
        table: TableSpec,
        df: DataFrame,
        partition: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the table with ``df``, matching columns by position and casting them to the table's types.

        If ``partition`` is given, only that partition is overwritten, and ``df`` must omit the columns it specifies.
        """
        partition = partition or {}
        schema = StructType(
            [field for field in table.schema if field.name not in partition]
        )
        sql_params = {
            f"value{index}": value for index, value in enumerate(partition.values())
        }
        partition_spec = ", ".join(
            f"{quoted(name)} = {{{param}}}"
            for name, param in zip(partition, sql_params)
        )
        target = self._identifier(table.name) + (
            f" PARTITION ({partition_spec})" if partition else ""
        )
        repartitioned_df = self._arrange(table, conform_to_schema(df, schema))
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {target} SELECT * FROM {{rows}}",
            rows=repartitioned_df,
            **sql_params,
        )

    def load_query(
        self,
        table: TableSpec,
        sql: str,
        inputs: Mapping[str, DataFrame],
        mode: Literal["append", "replace"],
    ) -> None:
        """Run ``sql`` over the named inputs and load the result. If the query fails, the table is unchanged."""
        if mode not in ("append", "replace"):
            raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
        result_df = conform_to_schema(
            run_sql_with_views(self.spark, sql, inputs), table.schema
        )
        if mode == "append":
            self.append(table, result_df)
        else:
            self.replace(table, materialize(result_df))

    def _identifier(self, name: str) -> str:
        return f"{quoted(self.name)}.{quoted(name)}"

    def _details(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self._identifier(name)} AS JSON"
            ).first()[0]
        )

    def _buckets(self, table: TableSpec) -> int:
        return table.buckets or get_shuffle_partitions(self.spark)

    def _definition(self, table: TableSpec) -> str:
        columns = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}"
            for field in table.schema
        )
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self._identifier(table.name)} ({columns})",
            "USING parquet OPTIONS (partitionOverwriteMode 'static')",
        ]
        if table.partition_by:
            clauses.append(
                f"PARTITIONED BY ({_format_column_list(table.partition_by)})"
            )
        if table.cluster_by:
            clauses.append(f"CLUSTERED BY ({_format_column_list(table.cluster_by)})")
            if table.sort_by:
                clauses.append(f"SORTED BY ({_format_column_list(table.sort_by)})")
            clauses.append(f"INTO {self._buckets(table)} BUCKETS")
        return " ".join(clauses)

    def _arrange(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Repartition by partition and bucket. A key stays in one file if possible; skewed keys are split by range."""
        partition_cols = [name for name in table.partition_by if name in df.columns]
        if not table.cluster_by:
            return rebalance(df, partition_cols)
        bucket_id = F.pmod(F.hash(*table.cluster_by), F.lit(self._buckets(table)))
        return repartition_by_range(
            df, [*partition_cols, bucket_id, *table.cluster_by, *table.sort_by]
        )
