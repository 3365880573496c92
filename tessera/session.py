"""A SparkSession with the settings the jobs are tuned for.

On a cluster, pass these settings through ``spark-submit --conf`` instead;
:func:`recommended_conf` lists them. The important ones:

* adaptive execution, so Spark coalesces small shuffle partitions, turns
  joins against sides that prove small at run time into broadcast joins, and
  splits skewed join partitions;
* the UTC session time zone, so printed timestamps match stored instants;
* Arrow for the few pandas-based operators.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }


def local_session(
    cores: int = 8,
    app_name: str = "tessera",
    checkpoint_dir: str | None = None,
    driver_memory: str = "8g",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A local session for development and tests (the web UI stays off)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = recommended_conf(shuffle_partitions=cores)
    conf.update(
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": driver_memory,
            "spark.sql.execution.pyspark.udf.faulthandler.enabled": "true",
        }
    )
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
