"""Exactly-once upserts of micro-batches into a table with one row per key."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmatlas.sources.exports import write_table
from firmatlas.workspace import write_marker_file, list_files

# Number of runs at one level that are compacted into a single run at the next level.
FAN_IN = 8


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table stored as a small set of Parquet runs that are merged on read.

    Each batch writes one new run without modifying the active ones. Compaction is tiered: every
    eighth batch also merges the previous seven runs, every 64th also merges the seven at the next
    level, and so on. A row is therefore rewritten once per level, not once per batch. A compacted
    run's folder is overwritten when a later run reuses its slot.

    Attributes:
        path, schema: the table's location and schema.
        merge: reduces a DataFrame with that schema to one row per key.
    """

    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current snapshot, which is empty until the first batch is committed."""
        markers = (
            file.path.rpartition("/")[2]
            for file in list_files(spark, f"{self.path}/batches")
        )
        runs = self._runs(
            max((int(marker) for marker in markers if marker.isdigit()), default=0)
        )
        if not runs:
            return spark.createDataFrame([], self.schema)
        df = spark.read.schema(self.schema).parquet(*runs)
        return df if len(runs) == 1 else self.merge(df)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert one batch. The call is idempotent and safe to retry after a failure at any point.

        Input runs are not modified, and the new run is visible only once its commit marker exists.
        """
        spark = rows.sparkSession
        runs_before = self._runs(batch_id)
        runs_after = self._runs(batch_id + 1)
        if runs_to_compact := runs_before - runs_after:
            rows = rows.unionByName(
                spark.read.schema(self.schema).parquet(*runs_to_compact)
            )
        (new_run,) = runs_after - runs_before
        write_table(self.merge(rows), new_run)
        write_marker_file(spark, f"{self.path}/batches/{batch_id + 1}")

    def _runs(self, num_batches: int) -> set[str]:
        """Return the paths of the active runs after ``num_batches`` batches."""
        runs, level = set(), 0
        while num_batches:
            num_batches, num_runs = divmod(num_batches, FAN_IN)
            runs |= {
                f"{self.path}/level-{level}-run-{run_no}" for run_no in range(num_runs)
            }
            level += 1
        return runs
