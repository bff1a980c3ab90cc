"""Session helpers: sensible defaults and the shared folders jobs write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. AQE re-plans joins at run time (broadcasting a
# side only once its measured size is under the threshold, splitting skewed
# partitions); UTC keeps TIMESTAMP_NTZ arithmetic free of daylight-saving gaps;
# the flat tables have 126 columns, above the default whole-stage codegen limit.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.maxFields": "200",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

WAREHOUSE_CONF = "spark.parcelbook.warehouse"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "parcelbook",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, set on the session.

    Iterative jobs cut their lineage there so a lost executor never forces a
    recomputation from the first round. When the session names no folder,
    ``_checkpoints`` under the warehouse folder is used, which every executor
    can reach as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df``, written to the shared checkpoint folder and read from there.

    Its shuffle files go once it is written. Spark would keep them until the
    driver's JVM collects garbage, and iterative jobs would fill the executors'
    disks. Spark reads that setting when a DataFrame is made, hence the select.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def warehouse_root(spark: SparkSession) -> str:
    """Where jobs write the tables they materialise.

    ``spark.parcelbook.warehouse`` when set, else Spark's own warehouse folder.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/parcelbook"
