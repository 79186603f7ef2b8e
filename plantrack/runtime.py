"""Where jobs keep intermediate state: the cluster's shared checkpoint folder.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which writes to the folder
named by ``spark.checkpoint.dir``. That folder must be shared storage visible to every
executor; this module reads it from the session and never invents a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails clearly when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir()
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def written_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back with the same schema: a short plan and real sizes.

    Unlike ``checkpoint()``, the rows read back carry their true size, so loops that join
    such tables do not multiply size estimates from round to round.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever storage the path names."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run created with :func:`scratch_folder`."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps whose DataFrames are no longer used.

    Spark does so when the JVM collects garbage, by default every half hour; a job of several
    large steps calls this between them to keep its use of disk low.
    """
    spark._jvm.System.gc()
