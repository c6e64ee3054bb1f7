"""Session helpers: building a session and finding a shared folder for job outputs.

Jobs that write snapshots, quarantines, models or streaming checkpoints put them under
the folder the cluster names in ``spark.checkpoint.dir``, so that every executor and a
restarted driver see the same files.  Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "easel", master: str | None = None, partitions: int = 400) -> SparkSession:
    """A session with adaptive execution on; ``master`` is only for local use.

    ``partitions`` is the shuffle partition count before adaptive coalescing: size it
    so a partition of the largest shuffle fits an executor core's memory (about 128 MB
    per partition is the advisory target).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(128 << 20))
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for outputs: ``spark.checkpoint.dir``, set locally if missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="easel-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder path no earlier run used, under the shared root."""
    return f"{shared_root(spark)}/easel/{job}/{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    """Path of one table file or folder below a data folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A table's path as a pattern that file streams take for one file and a folder alike."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"


_STAGED: list[str] = []


def materialize(df):
    """Compute ``df`` once as a Parquet table under the shared checkpoint folder and
    read it back.  Later branches read the table instead of recomputing the plan, its
    lineage is cut, and the planner sees its real size (a small result can then be
    broadcast).  Each call writes a new folder; nothing is overwritten.  The folder is
    recorded so that ``release_stages`` can remove it once its results are used."""
    spark = df.sparkSession
    folder = new_folder(spark, "stage")
    df.write.mode("errorifexists").parquet(folder)
    _STAGED.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def stage_mark() -> int:
    """A marker for ``release_stages(spark, since=...)``: the tables staged so far."""
    return len(_STAGED)


def release_stages(spark: SparkSession, since: int = 0) -> int:
    """Delete the staged tables this process wrote after ``since``; returns how many
    were removed.  Call it only after every DataFrame built from them is consumed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while len(_STAGED) > since:
        path = jvm.org.apache.hadoop.fs.Path(_STAGED.pop())
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
            removed += 1
    return removed
