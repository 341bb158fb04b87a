"""Run queries in a separate session with auto-broadcast disabled, recording task metrics in Spark's event log.

python -m tests.skewed_run DATA_DIR OUTPUT_DIR QUERY...
"""

import sys
from functools import partial

from starforge.registry import QUERIES
from starforge.session import build_session, run_concurrently

TASKS = 24


def main(data_dir, output_dir, *query_names):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": output_dir,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(TASKS),
        "spark.sql.ui.explainMode": "simple",
        "spark.shuffle.sort.bypassMergeThreshold": "1",
        "spark.starforge.hotRows": "100",
    }
    spark = build_session("skewed", spark_conf)

    def run_query(name):
        spark.sparkContext.setLocalProperty("query", name)
        QUERIES[name](spark, data_dir).write.parquet(f"{output_dir}/{name}")

    run_concurrently(spark, *[partial(run_query, name) for name in query_names])
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
