"""Tuning heuristics based on the size of a DataFrame's input files. They never affect results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.session import get_shuffle_partitions

# Approximate input size of one scan task.
TASK_BYTES = 128 << 20
# Above this much input per core, a scan has enough row groups to keep every core busy.
SUFFICIENT_BYTES_PER_CORE = 1 << 30
# Below this input size, task startup overhead outweighs the gain in parallelism.
MIN_TASK_BYTES = 256 << 10
# Lower bound on the size-based sample fraction, even if the table size is unknown.
MIN_SAMPLE_FRACTION = 1e-6


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's source tables. An unknown size counts as huge.

    Uses the plan statistics that ``explain("cost")`` prints, for which PySpark has no accessor.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether all the files behind the rows fit within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the maximum number of scan or shuffle tasks that produce the DataFrame."""
    return max(
        estimate_input_bytes(df) // TASK_BYTES, get_shuffle_partitions(df.sparkSession)
    )


def sample_for_planning(df: DataFrame, fraction: float) -> DataFrame:
    """Return a deterministic sample, used only to choose a plan and never to compute results.

    For large tables, ``fraction`` is capped to keep the sample at about one task's input size.
    """
    max_fraction = max(
        TASK_BYTES / max(estimate_input_bytes(df), TASK_BYTES), MIN_SAMPLE_FRACTION
    )
    # PySpark ignores the seed unless the fraction is passed as a keyword argument.
    return df.sample(fraction=min(fraction, max_fraction), seed=0)


def scan_position() -> Column:
    """Return a unique row ID that distributes even duplicate rows across shuffle partitions.

    Use it only directly on a file scan, where a retried task reads rows in the same order. After
    a shuffle, a retry could assign rows to different partitions and cause data loss.
    """
    return F.monotonically_increasing_id()


def ensure_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a table before expensive per-row work if its scan would leave most cores idle.

    Spark cannot split a row group, and smaller tables often have only one. Large tables are
    returned unchanged, so the shuffle volume is bounded by the cluster size.
    """
    input_bytes = estimate_input_bytes(scan_df)
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(input_bytes // MIN_TASK_BYTES, cores)
    if target_partitions < 2 or input_bytes > cores * SUFFICIENT_BYTES_PER_CORE:
        return scan_df
    if not fits_broadcast(scan_df):
        nonempty_partitions = (
            scan_df.select(F.spark_partition_id()).distinct().collect()
        )
        if len(nonempty_partitions) * 2 >= target_partitions:
            return scan_df
    return scan_df.repartition(target_partitions, scan_position())
