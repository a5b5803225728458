"""Stage tables: write guards, resumable stages and lineage cuts.

Jobs write their intermediate tables under a work folder.  A stage is complete
when its folder holds Spark's ``_SUCCESS`` marker; a rerun of a job reads
completed stages back instead of recomputing them, and rewrites incomplete ones.
Final outputs refuse to overwrite an existing table unless asked.

The default work folder is the shared folder the cluster names in
``spark.checkpoint.dir``, so stage tables and checkpoints survive the loss of
any executor.  Nothing here ever removes a folder it did not create.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class StageExistsError(RuntimeError):
    """Raised when a job would overwrite a finished table without being asked to."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A stage folder is complete when Spark's commit marker is present."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def finished_parts(spark: SparkSession, path: str, last: str = "") -> list[int]:
    """Numbers of the finished stages ``path/<number>``, ascending; those that stopped half-way are left out.

    ``last`` names the table that is written last where a stage has several.
    """
    if not path_exists(spark, path):
        return []
    p, fs = _hadoop_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return sorted(int(n) for n in names if n.isdigit() and is_complete(spark, f"{path}/{n}/{last}"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stage tables (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = jdir.get() if jdir.isDefined() else None
    if not d:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/placecast/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, overwrite: bool = False, partition_by=None) -> None:
    """Write Parquet; refuse to replace an existing table unless ``overwrite``."""
    spark = df.sparkSession
    if not overwrite and path_exists(spark, path):
        raise StageExistsError(f"table already exists: {path} (pass overwrite=True to replace it)")
    w = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(df: DataFrame, path: str, reuse: bool = True) -> DataFrame:
    """Write ``df`` as a stage table (unless a complete one exists) and read it back.

    Reading back cuts the lineage: later stages depend on the stored table, not
    on the plan that produced it, so a lost executor never forces a recompute
    of earlier stages.
    """
    spark = df.sparkSession
    if not (reuse and is_complete(spark, path)):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame, name: str = "cut") -> DataFrame:
    """Write ``df`` once to a fresh table in the shared folder and read it back.

    This cuts the lineage (a retried stage reads the table instead of
    recomputing everything before it) and, unlike ``DataFrame.checkpoint``,
    computes the input only once.  Never a local checkpoint: the table lives
    in the cluster's shared folder.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/placecast/lineage/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


_REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator:
    """Yields ``store(df)``, which writes a stage table and reads it back; all of them are removed at the end of the block.

    For computations whose stages together would fill the disks: what outlives the
    block must have been written elsewhere.  Within it, queries of the session also
    remove their shuffle files as soon as they end.
    """
    folder = f"{shared_dir(spark)}/placecast/scratch/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_REMOVE_SHUFFLE_FILES, "false")

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    spark.conf.set(_REMOVE_SHUFFLE_FILES, "true")
    try:
        yield store
    finally:
        spark.conf.set(_REMOVE_SHUFFLE_FILES, before)
        path, fs = _hadoop_path(spark, folder)
        fs.delete(path, True)
