"""Cutting lineage through the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopstream.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """Compute a frame once and read it back from the shared checkpoint folder.

    Used where several branches read the same intermediate rows, and between
    the rounds of an iteration.  The copy outlives any executor, and Spark
    removes it with the frame if ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is on.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()
