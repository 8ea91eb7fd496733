"""Session helpers: UTC clock, sensible shuffle settings and a shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app_name: str = "hourvault", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for warehouse jobs.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time; the session clock is UTC because every hour and
    day bucket of the warehouse is a UTC bucket.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # streaming state (ids seen, (window, repository) pairs) lives on local disk, not the heap
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC so hour/day truncation is machine independent."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder used to cut lineage.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session (one machine, so a local folder is shared by every task) may fall
    back to a fresh temporary folder; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="hourvault-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def snapshot_counted(df):
    """``snapshot`` that also returns the number of rows written (from the Parquet footers)."""
    snap = snapshot(df)
    return snap, snap.count()


def snapshot(df):
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    Later passes (key numbering, size checks, the final job) read the columnar
    snapshot, pruned to the columns they use, instead of recomputing its
    plan; the lineage ends at the snapshot, so a lost executor re-reads it
    from the shared folder rather than rerunning the upstream stages.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/snapshots/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def listed(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, on whatever file system it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [f.getPath().toString() for f in found or []]


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table's folder holds data files; a write that was stopped leaves only temporary ones."""
    return bool(listed(spark, f"{path.rstrip('/')}/part-*"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
