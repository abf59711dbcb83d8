"""Settings read from the Spark session config, so they can be overridden per job with ``--conf``."""

from pyspark.sql import SparkSession

HEADLINER_KEY = "spark.playlog.headliner"
ROWS_PER_TASK_KEY = "spark.playlog.rowsPerTask"
SCRATCH_KEY = "spark.playlog.scratchDir"
YEARS_BETWEEN_FETCHES_KEY = "spark.playlog.yearsBetweenFetches"

DEFAULT_HEADLINER = "Tarnwhistle"
DEFAULT_ROWS_PER_TASK = 1_000_000


def headliner(spark: SparkSession) -> str:
    """Return the artist whose performances are included in the song statistics."""
    return spark.conf.get(HEADLINER_KEY, DEFAULT_HEADLINER)


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum input or output rows per key before an operator splits that key across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def scratch_folder(spark: SparkSession) -> str | None:
    """Return the shared directory for intermediate results, if one is configured."""
    configured_dir = spark.conf.get(SCRATCH_KEY, None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    return configured_dir or spark.sparkContext.getCheckpointDir()


def years_between_fetches(spark: SparkSession) -> float:
    """Return how many years the stored attendance predates the landed responses. The tables don't record this."""
    return float(spark.conf.get(YEARS_BETWEEN_FETCHES_KEY, "1"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a stage with row fan-out.

    Adaptive query execution sizes a stage by its input, so it would give such a stage too few partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
