"""Establishment diffs, upserts and history across the stored table and later monthly releases.

Releases are ordered by folder name, never by file arrival time.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmatlas.functions.keys import fingerprint
from firmatlas.functions.lookups import value_at
from firmatlas.operators.frames import union_all
from firmatlas.operators.joins import join_skewed
from firmatlas.session import run_concurrently
from firmatlas.sizing import fits_broadcast, ensure_parallelism, scan_position
from firmatlas.sources.archives import read_landed
from firmatlas.sources.exports import write_table
from firmatlas.sources.records import load_rows, staged_rows
from firmatlas.sources.registry import Registry, table_path
from firmatlas.sources.schemas import COLUMNS, ESTABLISHMENT_KEY, string_schema
from firmatlas.workspace import (
    materialize,
    materialize_for_join,
    resolve_output_folder,
    resolve_separate_output_folder,
)

KIND = "estabelecimentos"
STORED = "stored"
COMPARED_COLUMNS = [
    column for column in COLUMNS[KIND] if column not in ESTABLISHMENT_KEY
]


def release_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the establishments the latest release added, removed or changed, with changed columns.

    A key can have several rows in a release, so a column counts as changed if its set of values
    differs. Fingerprints first filter out keys whose rows are identical in both releases; only the
    remaining keys are compared column by column.
    """
    releases = load_latest_releases(read_landed(spark, source_dir), count=2)
    if not releases:
        schema = string_schema(*ESTABLISHMENT_KEY, "change", "changed_columns")
        return spark.createDataFrame([], schema)
    key_columns = list(ESTABLISHMENT_KEY)
    rows = union_all(
        release.withColumns({"in_new": F.lit(i == 0), "in_old": F.lit(i == 1)})
        for i, release in enumerate(releases)
    ).dropna(subset=key_columns)

    changed_keys = materialize(_find_changed_keys(rows))
    added_or_removed = changed_keys.filter(~_in_both_releases()).select(
        *key_columns,
        F.when(F.col("in_new"), "added").otherwise("removed").alias("change"),
    )
    candidate_keys = changed_keys.filter(_in_both_releases()).select(*key_columns)
    candidates = join_skewed(
        rows, candidate_keys, key_columns, "left_semi", salt_by=scan_position()
    )
    return union_all([added_or_removed, _find_changed_columns(candidates)])


def release_upsert(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write a new establishments table with each key's rows taken from its latest source.

    ``source`` is ``stored`` or a release folder name. The stored table is never modified, so the
    job is idempotent. ``target_dir`` must differ from ``source_dir``.
    """
    output_dir = resolve_separate_output_folder(spark, "upsert", target_dir, source_dir)
    releases = load_rows(read_landed(spark, source_dir), KIND)
    merged = apply_releases(Registry(spark, source_dir).establishments, releases)
    return write_table(merged, table_path(output_dir, KIND))


def status_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write each establishment's status history (SCD Type 2) from the stored table and releases.

    A period is valid from the first source with that status until the next source with a different
    one. An establishment's absence from a release does not close its period.
    """
    stored = Registry(spark, source_dir).establishments
    path = table_path(
        resolve_output_folder(spark, "history", target_dir), "status_history"
    )
    with staged_rows(read_landed(spark, source_dir), KIND) as releases:
        return write_table(_build_status_periods(union_all([stored, releases])), path)


def apply_releases(
    stored: DataFrame,
    releases: DataFrame,
    key_columns: Sequence[str] = ESTABLISHMENT_KEY,
) -> DataFrame:
    """Upsert releases: take each key's rows from its latest ``folder``, falling back to ``stored``.

    Both inputs must come directly from a file scan. The stored rows are only shuffled if the
    releases have too many keys to broadcast.
    """
    columns = stored.columns
    # Encode each key column as a string and a null flag to make the joins null-safe.
    key_exprs = {f"{name}_text": F.coalesce(name, F.lit("")) for name in key_columns}
    key_exprs |= {f"{name}_is_null": F.isnull(name) for name in key_columns}
    join_keys = list(key_exprs)
    stored = stored.withColumns(key_exprs)
    releases = releases.withColumns(key_exprs)

    latest_sources = materialize_for_join(
        releases.groupBy(join_keys).agg(F.max("folder").alias("source"))
    )
    if fits_broadcast(latest_sources):
        unmatched = ensure_parallelism(stored).join(
            latest_sources, join_keys, "left_anti"
        )
    else:
        unmatched = join_skewed(
            stored, latest_sources, join_keys, "left_anti", salt_by=scan_position()
        )
    with_source = join_skewed(
        releases, latest_sources, join_keys, salt_by=scan_position()
    )
    latest_rows = with_source.filter(F.col("folder") == F.col("source"))
    merged = union_all([unmatched.withColumn("source", F.lit(STORED)), latest_rows])
    return merged.select(*columns, "source")


def load_latest_releases(landed: DataFrame, count: int) -> list[DataFrame]:
    """Load establishments from the latest ``count`` folders that contain any, newest first.

    Older folders are not extracted, regardless of how many have accumulated.
    """
    folder_rows = landed.select("folder").distinct().collect()
    folders = sorted((name for (name,) in folder_rows), reverse=True)

    def load_release(folder: str) -> DataFrame:
        return load_rows(landed.filter(F.col("folder") == folder), KIND)

    releases = []
    while folders and (remaining := count - len(releases)):
        loaded = run_concurrently(
            landed.sparkSession,
            *(partial(load_release, f) for f in folders[:remaining]),
        )
        releases += [df for df in loaded if not df.isEmpty()]
        folders = folders[remaining:]
    return releases


def _build_status_periods(rows: DataFrame) -> DataFrame:
    status_col = "situacao_cadastral"
    snapshots = (
        rows.dropna(subset=[*ESTABLISHMENT_KEY, status_col])
        .groupBy(*ESTABLISHMENT_KEY, "folder")
        .agg(F.min(status_col).alias(status_col))
    )
    # Stored rows have a null folder and sort first. Each key now has at most one row per source.
    window = Window.partitionBy(*ESTABLISHMENT_KEY).orderBy(F.asc_nulls_first("folder"))
    with_previous = snapshots.withColumn("before", F.lag(status_col).over(window))
    return with_previous.filter(~F.col(status_col).eqNullSafe(F.col("before"))).select(
        *ESTABLISHMENT_KEY,
        F.coalesce("folder", F.lit(STORED)).alias("valid_from"),
        F.lead("folder").over(window).alias("valid_to"),
        status_col,
    )


def _find_changed_keys(rows: DataFrame) -> DataFrame:
    """Return keys with a row found in only one release, flagging which releases contain the key."""
    versions = rows.groupBy(*ESTABLISHMENT_KEY, *fingerprint(COMPARED_COLUMNS)).agg(
        *_presence_flags()
    )
    is_same = F.bool_and(_in_both_releases()).alias("is_same")
    return (
        versions.groupBy(*ESTABLISHMENT_KEY)
        .agg(*_presence_flags(), is_same)
        .filter(~F.col("is_same"))
    )


def _find_changed_columns(rows: DataFrame) -> DataFrame:
    """Return keys with a value found in only one release, along with the affected column names."""
    unpivoted = rows.select(
        "*", F.posexplode(F.array(*COMPARED_COLUMNS)).alias("index", "value")
    )
    values = unpivoted.groupBy(*ESTABLISHMENT_KEY, "index", "value").agg(
        *_presence_flags()
    )
    indexes = F.sort_array(F.collect_set("index"))
    names = F.array_join(
        F.transform(indexes, lambda index: value_at(COMPARED_COLUMNS, index)), ","
    )
    per_key = values.filter(~_in_both_releases()).groupBy(*ESTABLISHMENT_KEY)
    return per_key.agg(F.lit("changed").alias("change"), names.alias("changed_columns"))


def _presence_flags() -> list[Column]:
    return [F.bool_or(flag).alias(flag) for flag in ("in_new", "in_old")]


def _in_both_releases() -> Column:
    return F.col("in_new") & F.col("in_old")
