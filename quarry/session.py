"""Session helpers: shared scratch folder, checkpoints and output folders.

Jobs that must cut lineage or write tables use the folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; library code
never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads the SparkContext checkpoint directory, else ``spark.checkpoint.dir``
    from the configuration (and registers it with the context).  Raises when
    neither is set: on a cluster this must be a shared, durable folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running this job"
        )
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result feeds several later branches and recomputing it would
    either be costly or, for rank-based splits, would have to repeat a sort.
    Reliable checkpoints survive the loss of executors.
    """
    scratch_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save_columns(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but as a Parquet table in the scratch folder.

    Large tables take far less room in columns, and later steps read only the
    columns that they need.
    """
    folder = job_folder(df.sparkSession, "columns")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the scratch folder."""
    base = scratch_dir(spark).rstrip("/")
    return f"{base}/quarry-output/{job}-{uuid.uuid4().hex[:12]}"


def ship_by_value(module) -> None:
    """Serialise the functions of ``module`` by value when Spark sends them to
    Python workers, so executors need no installed copy of this package."""
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
