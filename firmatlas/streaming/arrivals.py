"""Streaming jobs over downloads: fetched portal pages and landed archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.keys import descending_sort_key
from firmatlas.operators.frames import union_all
from firmatlas.plans.ingest import load_archives
from firmatlas.sizing import ensure_parallelism
from firmatlas.sources.exports import read_table
from firmatlas.sources.listings import extract_file_links
from firmatlas.sources.records import staged_rows
from firmatlas.sources.registry import Registry
from firmatlas.sources.schemas import ESTABLISHMENT_KEY, KINDS
from firmatlas.streaming.runner import read_landed_stream, read_table_stream, catch_up
from firmatlas.streaming.upserts import MergeOnReadTable
from firmatlas.workspace import resolve_output_folder

STATUS_SCHEMA = (
    "cnpj_basico string, cnpj_ordem string, folder string, situacao_cadastral string, "
    "first_folder string"
)
LINK_SCHEMA = "folder string, href string, first_seen timestamp, last_seen timestamp, pages bigint"


def stream_ingest(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each new archive once and return cumulative load metrics by folder and kind.

    Each batch writes its own partition to each kind's table, ``quarantine`` and ``members``.
    A batch replayed after a restart overwrites that partition, so the load is idempotent.
    """
    target = Registry(spark, resolve_output_folder(spark, "stream-ingest", target_dir))

    def load_batch(landed_df: DataFrame, batch_id: int) -> None:
        load_archives(landed_df, target, partition=f"batch={batch_id}")

    file_stream = read_landed_stream(Registry(spark, source_dir), files_per_batch)
    catch_up(file_stream, load_batch, target.folder, "ingest")

    def read_metric_rows(table: str, metric: str) -> DataFrame:
        df = read_table(spark, target.path(table), "folder string, kind string")
        return df.select("folder", "kind", F.lit(1).alias(metric))

    metrics_df = union_all(
        [
            read_metric_rows("members", "files").filter(F.col("kind").isin(*KINDS)),
            target.stored_files(per=["folder"]),
            read_metric_rows("quarantine", "rejected"),
        ]
    )
    sum_exprs = [
        F.sum(metric).alias(metric) for metric in ("files", "records", "rejected")
    ]
    return metrics_df.groupBy("folder", "kind").agg(*sum_exprs).fillna(0)


def stream_latest_status(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of each establishment's status from the latest release that contains it.

    Releases are ordered by folder, so a late-arriving older release only updates ``first_folder``.
    Each batch upserts only its own keys. Use ``latest_status_table`` to read the table at any time.
    """
    output_dir = resolve_output_folder(spark, "latest-status", target_dir)
    table = latest_status_table(output_dir)

    def upsert_statuses(landed_df: DataFrame, batch_id: int) -> None:
        with staged_rows(landed_df, "estabelecimentos") as df:
            statuses_df = df.select(
                *ESTABLISHMENT_KEY, "folder", "situacao_cadastral"
            ).dropna()
            table.upsert(
                statuses_df.withColumn("first_folder", F.col("folder")), batch_id
            )

    file_stream = read_landed_stream(Registry(spark, source_dir), files_per_batch)
    catch_up(file_stream, upsert_statuses, output_dir, "latest_status")
    return table.read(spark)


def stream_link_watch(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of first-seen time, last-seen time and fetched page count per file link.

    Each batch upserts only its own links. Use ``link_table`` to read the table at any time.
    """
    output_dir = resolve_output_folder(spark, "link-watch", target_dir)
    table = link_table(output_dir)

    def upsert_links(pages_df: DataFrame, batch_id: int) -> None:
        links_df = ensure_parallelism(pages_df).select(
            "folder",
            F.explode(F.array_distinct(extract_file_links())).alias("href"),
            F.col("fetched_at").alias("first_seen"),
            F.col("fetched_at").alias("last_seen"),
            F.lit(1).alias("pages"),
        )
        table.upsert(links_df, batch_id)

    page_stream = read_table_stream(
        Registry(spark, source_dir), "listing_pages", files_per_batch
    )
    catch_up(page_stream, upsert_links, output_dir, "links")
    return table.read(spark)


def latest_status_table(target_dir: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        f"{target_dir}/latest_status", STATUS_SCHEMA, _get_latest_statuses
    )


def link_table(target_dir: str) -> MergeOnReadTable:
    return MergeOnReadTable(f"{target_dir}/links", LINK_SCHEMA, _aggregate_link_history)


def _get_latest_statuses(rows: DataFrame) -> DataFrame:
    """Return each establishment's status from its latest folder, breaking ties by lowest status."""
    status_col = "situacao_cadastral"
    latest = F.max(
        F.struct(
            "folder", descending_sort_key(status_col).alias("preference"), status_col
        )
    )
    return rows.groupBy(*ESTABLISHMENT_KEY).agg(
        latest["folder"].alias("folder"),
        latest[status_col].alias(status_col),
        F.min("first_folder").alias("first_folder"),
    )


def _aggregate_link_history(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("folder", "href").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("pages").alias("pages"),
    )
