"""Materialize intermediate results between phases of jobs whose shuffle size is close to the corpus size."""

from pyspark.sql import DataFrame

from reelmill.workspace import stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared directory and have Spark delete its upstream shuffle files immediately.

    Otherwise the files remain until their plan is garbage collected. The session config is restored afterwards.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
