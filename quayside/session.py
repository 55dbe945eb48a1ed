"""Session helpers: a local session for development, UTC time, and shared scratch folders."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "quayside") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Jobs read zone-less timestamps as UTC wall clock and write UTC text."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts, staged tables and stream checkpoints all live under it, so they
    survive the loss of any executor.  It is read from the session; a job never
    invents a machine-local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        sc.setCheckpointDir(configured)
    return (configured or sc.getCheckpointDir()).rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/quayside/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    What is behind it is then computed once, and a lost executor costs a read.
    """
    where = scratch_dir(df.sparkSession, name)
    df.write.parquet(where)
    return df.sparkSession.read.schema(df.schema).parquet(where)


def lasting_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A folder under the shared root that all runs over one folder of tables have in common."""
    tables = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/quayside/{name}-{tables}"


#: Bytes of rows that go to a Python worker at a time, unless the session says otherwise.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def workers_can_import(spark: SparkSession) -> None:
    """Let Python workers import this package, and hand them rows in batches of bounded size.

    Rows may hold long texts, and both sides keep more than one batch in memory.

    On a cluster the package is shipped with ``--py-files`` (or installed on the
    executors).  In local mode the workers start from the driver's environment, so the
    package root is added to the worker ``PYTHONPATH`` that Spark passes along.
    """
    import os

    import quayside

    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(quayside.__file__)))
    current = sc.environment.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        sc.environment["PYTHONPATH"] = os.pathsep.join(p for p in (current, root) if p)
