"""Session settings the jobs rely on.

The jobs never create their own SparkSession; callers (a cluster launcher, a
notebook, a test) do. ``recommended_conf`` lists the settings the plans were
tuned for and ``checkpoint_root`` finds the shared folder used to cut lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed join
    # partitions (one busy device can hold a tenth of all polls).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Times carry no zone; keep the session zone fixed so that any
    # zone-dependent function in user code agrees with ours.
    "spark.sql.session.timeZone": "UTC",
}


def recommended_conf() -> dict[str, str]:
    """Settings under which the plans in this package were checked."""
    return dict(RECOMMENDED_CONF)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Reads ``spark.checkpoint.dir`` from the session configuration (falling back
    to the SparkContext's checkpoint dir). Raises when neither is set: jobs
    that need durable intermediate state must not fall back to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(HDFS, object store or a shared mount) before running this job"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session names a checkpoint folder."""
    if spark.conf.get("spark.checkpoint.dir", None):
        return True
    return spark.sparkContext._jsc.sc().getCheckpointDir().isDefined()


def stable(df):
    """Cut the lineage of ``df`` for iterative jobs.

    With a checkpoint folder (the cluster setting) the rows are written there
    reliably. Without one, they are persisted to memory and disk and
    materialized; a lost executor then recomputes them from lineage.
    """
    from pyspark import StorageLevel

    if has_checkpoint_dir(df.sparkSession):
        checkpoint_root(df.sparkSession)
        return df.checkpoint()
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def measured(df):
    """``df`` written to the checkpoint folder and read back, for loops of
    many rounds.

    The rows of ``stable`` keep the size that the optimizer had estimated for
    them. A join multiplies the estimates of its sides, so where each round
    joins results of the last one, the number gets twice as many digits a
    round and fills the driver's memory in the end. Files have a known size.
    Without a checkpoint folder this is ``stable``, whose kept rows have one.
    """
    if not has_checkpoint_dir(df.sparkSession):
        return stable(df)
    folder = f"{checkpoint_root(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Pandas-map functions defined in this package run in Python workers, which
    may not have the package installed (clusters often add jobs with
    ``spark-submit`` only). Pickling the module's functions by value lets the
    workers run them without importing the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
