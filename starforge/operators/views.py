"""Run user-supplied SQL against named DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starforge.functions.columns import quoted


def run_sql_with_views(
    spark: SparkSession, sql: str, inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query with each input DataFrame exposed as a named CTE.

    The names are scoped to this query, so they cannot collide with the session's views or with
    concurrent loads.
    """
    # Skip inputs that the SQL text never mentions, to avoid planning them.
    inputs = {name: df for name, df in inputs.items() if name.lower() in sql.lower()}
    if not inputs:
        return spark.sql(sql)
    bindings = {f"input{index}": df for index, df in enumerate(inputs.values())}
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(inputs, bindings)
    )
    query = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{query}\n)", **bindings)
