"""Streaming jobs over establishments: the live dashboard and alerts for saved prospect forms."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.text import empty_to_null
from firmatlas.operators.forms import (
    FILTER_COLUMNS,
    prepare_prospect_forms,
    prospect_matches,
)
from firmatlas.operators.joins import prefilter_by_keys
from firmatlas.plans import dashboard
from firmatlas.session import clone_session
from firmatlas.sources.exports import read_table, write_table
from firmatlas.sources.registry import Registry, table_path
from firmatlas.sources.schemas import ESTABLISHMENT_KEY
from firmatlas.streaming.runner import (
    read_batch_output_stream,
    read_table_stream,
    catch_up,
)
from firmatlas.workspace import ScratchSpace, exists, resolve_output_folder

PANEL_SCHEMA = "panel string, label string, total bigint, ativos bigint"
ALERT_SCHEMA = "filter_id bigint, cnpj_basico string, cnpj_ordem string"
ALERT_KEY = ["filter_id", *ESTABLISHMENT_KEY]

# Each shuffle partition maintains and commits its own state store.
STORES_SETTING = "spark.sql.shuffle.partitions"
# A few state stores are enough for a few hundred counts.
SMALL_STATE = {STORES_SETTING: "4"}
# Alert deduplication state is unbounded. RocksDB keeps it on disk, and changelog checkpointing
# saves only each batch's changes.
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_dashboard(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain total and active establishment counts by state, activity and opening year.

    Running counts are held in streaming state, keyed by code. Labels are added only when the small
    ``dashboard`` table is overwritten after each batch, so a renamed activity keeps its count.
    """
    registry = Registry(clone_session(spark, SMALL_STATE), source_dir)
    output_dir = resolve_output_folder(spark, "live-dashboard", target_dir)
    path = table_path(output_dir, "dashboard")
    dimensions = {
        "uf": empty_to_null("uf"),
        "cnae": F.col("cnae_fiscal_principal"),
        "ano": dashboard.opening_year(
            "data_inicio_atividade", dashboard.FIRST_YEAR
        ).cast("string"),
    }
    count_stream = dashboard.count_by_panel(
        read_table_stream(registry, "estabelecimentos", files_per_batch), dimensions
    )

    def write_dashboard(counts_df: DataFrame, _batch_id: int) -> None:
        panels_df = dashboard.add_labels(counts_df, registry.activities)
        write_table(
            panels_df.groupBy("panel", "label").agg(*dashboard.sum_count_columns()),
            path,
        )

    catch_up(
        count_stream, write_dashboard, output_dir, "dashboard", output_mode="complete"
    )
    return read_table(spark, path, PANEL_SCHEMA)


def stream_prospect_alerts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append a row to ``alerts`` the first time an establishment matches a saved prospect form.

    Two streaming queries run in sequence. The first writes each batch's ``matches``, using company
    attributes materialized once per run. The second deduplicates alerts in keyed state that never
    expires, so no alert is repeated and earlier alerts are never reread or reshuffled.
    The first run permanently sets the number of state stores: the shuffle partition count if
    configured on the session, otherwise the number of cores available at that time.
    """
    output_dir = resolve_output_folder(spark, "alerts", target_dir)
    matches_path = table_path(output_dir, "matches")
    alerts_path = table_path(output_dir, "alerts")
    _match_prospect_stream(
        Registry(spark, source_dir), output_dir, matches_path, files_per_batch
    )

    def write_alerts(alerts_df: DataFrame, batch_id: int) -> None:
        timestamped_df = alerts_df.withColumn("alerted_at", F.current_timestamp())
        write_table(timestamped_df, f"{alerts_path}/batch={batch_id}")

    if exists(spark, matches_path):
        num_partitions = (
            spark.conf.get(STORES_SETTING, None)
            or spark.sparkContext.defaultParallelism
        )
        session = clone_session(
            spark, LARGE_STATE | {STORES_SETTING: str(num_partitions)}
        )
        deduplicated_stream = read_batch_output_stream(
            session, matches_path, ALERT_SCHEMA
        ).dropDuplicates()
        catch_up(
            deduplicated_stream,
            write_alerts,
            output_dir,
            "first_matches",
            output_mode="append",
        )
    return read_table(spark, alerts_path, ALERT_SCHEMA).select(ALERT_KEY)


def _match_prospect_stream(
    registry: Registry, output_dir: str, matches_path: str, files_per_batch: int | None
) -> None:
    with ScratchSpace(registry.spark) as scratch:

        @cache
        def get_company_attributes() -> DataFrame:
            attributes_df = registry.companies.select(
                "cnpj_basico", "porte_empresa", "capital_social"
            )
            return scratch.table(attributes_df.distinct())

        def write_matches(batch_df: DataFrame, batch_id: int) -> None:
            companies_df = prefilter_by_keys(
                get_company_attributes(), batch_df, "cnpj_basico"
            )
            matches_df = prospect_matches(
                prepare_prospect_forms(registry.saved_forms), companies_df, batch_df
            )
            write_table(
                matches_df.select(ALERT_KEY).distinct(),
                f"{matches_path}/batch={batch_id}",
            )

        establishment_stream = read_table_stream(
            registry, "estabelecimentos", files_per_batch
        )
        catch_up(
            establishment_stream.select(*FILTER_COLUMNS),
            write_matches,
            output_dir,
            "matches",
        )
