"""Size estimates and heuristics for broadcasting and repartitioning."""

from pyspark.sql import DataFrame

# Session config key and default for the maximum on-disk size of a "small" table, in bytes.
SMALL_TABLE_SETTING = "spark.casemart.smallTableBytes"
SMALL_TABLE_BYTES = 16 << 20

# Spark gives a scan task at least this much input, which leaves cores idle on smaller tables.
_MIN_SCAN_TASK_BYTES = 4 << 20
_MIN_USEFUL_TASK_BYTES = 128 << 10


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on input file sizes. It is very large when unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast or to sort in a single task."""
    threshold = df.sparkSession.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES))
    return estimated_bytes(df) <= int(threshold)


def is_file_scan(df: DataFrame) -> bool:
    """Return whether the DataFrame reads directly from files, so its size estimate is reliable."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize costly per-row work; return a large one as is."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    if 2 * size_bytes >= parallelism * _MIN_SCAN_TASK_BYTES:
        return df
    return df.repartition(min(parallelism, 2 + size_bytes // _MIN_USEFUL_TASK_BYTES))
