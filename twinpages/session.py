"""Spark session defaults and the shared working folder of a run."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Folders made since the innermost ``temporary_tables`` began; None outside of it.
_made_here: ContextVar[list[str] | None] = ContextVar("made_here", default=None)


def build_session(
    app_name: str = "twinpages",
    master: str | None = None,
    shuffle_partitions: int | None = None,
) -> SparkSession:
    """Return a session with adaptive execution and skew-join splitting on.

    Adaptive query execution coalesces small shuffle partitions and splits
    skewed join partitions at run time, which the similarity joins rely on
    when a few buckets or duplicate groups are much larger than the rest.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``) is used as is. Only a local session
    without one gets a fresh private folder, since a machine-local folder is
    not visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="twinpages-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark).rstrip('/')}/twinpages/{label}-{uuid.uuid4().hex[:12]}"
    made = _made_here.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written within this block when it ends, also when it fails.

    Results that are needed later must be collected or written elsewhere before.
    """
    before = _made_here.set([])
    try:
        yield
    finally:
        made = _made_here.get() or []
        _made_here.reset(before)
        for path in made:  # each has a random name of its own, given by scratch_path
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly inside ``path``, on any Hadoop file system."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(
        status.getPath().toString() for status in fs.listStatus(hpath) if status.isFile()
    )


#: Parquet settings for rows of several MB. By default a file's writer looks at its memory after
#: 100 rows only, and a reader then takes these rows up together.
WIDE_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}


def materialize(df, label: str, wide_rows: bool = False):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Later steps that use the table several times read the written copy
    instead of recomputing it, and its lineage is cut, so a lost executor
    does not send work back to the source scan. ``wide_rows`` keeps few rows
    in memory at a time, for tables with long arrays in each row.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.options(**(WIDE_ROWS if wide_rows else {})).parquet(path)
    return spark.read.parquet(path)
