"""Materialising intermediate tables that several later steps read.

A reliable checkpoint writes the table to the session's shared checkpoint
folder and cuts its lineage, so later steps (and scalar subqueries over the
same table) read it instead of recomputing it, and a lost executor costs a
re-read rather than a recomputation of the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hapflow.session import shared_dir

# Shuffle files go as soon as a step is written, and Python tasks get texts in batches of few rows,
# as each batch is in memory several times over.
STEP_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
             "spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    The shuffle files of the work behind it are dropped at once, as nothing reads
    them again; long jobs then need disk for one step at a time.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = {key: spark.conf.get(key, None) for key in STEP_CONF}
    for key, value in STEP_CONF.items():
        spark.conf.set(key, value)
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
