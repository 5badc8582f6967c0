"""Metrics for the registry dashboard.

Source rows are not deduplicated, so an establishment that was published twice counts twice. Rows
are pre-aggregated by code, so only the small aggregates are shuffled, joined to lookups and ranked.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.codes import is_active, city_code_or_null
from firmatlas.functions.parsing import parse_date
from firmatlas.functions.text import Text, empty_to_null
from firmatlas.operators.frames import union_all, with_computed_columns
from firmatlas.operators.joins import with_description
from firmatlas.operators.ranking import top_n_rows, with_position
from firmatlas.sources.registry import Registry

TOP = 10
FIRST_YEAR = 2000


def dashboard_refresh(
    spark: SparkSession, source_dir: str, top: int = TOP, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Compute all dashboard panels in a single scan of the establishments table.

    The panels are ``totals``, the ``top`` states (``uf``) and activities (``cnae``), and openings
    per year (``ano``). A table that cannot be read raises an error rather than showing zeros.
    """
    registry = Registry(spark, source_dir)
    registry.verify("empresas", "estabelecimentos", "cnaes")
    panel_columns = {
        "uf": empty_to_null("uf"),
        "cnae": F.col("cnae_fiscal_principal"),
        "ano": F.col("data_inicio_atividade"),
        "totals": F.lit("estabelecimentos"),
    }
    counts = count_by_panel(registry.establishments, panel_columns)
    # Dates are grouped as raw strings, so each distinct value is parsed only once.
    year = opening_year("value", first_year).cast("string")
    value = F.when(F.col("panel") == "ano", year).otherwise(F.col("value"))
    panels = add_labels(counts.withColumn("value", value), registry.activities)
    metrics = union_all(
        [_add_active_total(panels), _count_companies(registry.companies)]
    )
    totals = (
        metrics.repartition("panel")
        .groupBy("panel", "label")
        .agg(F.sum("total").alias("total"))
    )
    ranked = with_position(totals, _order_by_total_desc("label"), per=["panel"])
    is_shown = ~F.col("panel").isin("uf", "cnae") | (F.col("position") <= top)
    return ranked.filter(is_shown).drop("position")


def registry_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the company, establishment and active establishment counts as a single row."""
    registry = Registry(spark, source_dir)
    company_counts = registry.companies.agg(F.count("*").alias("total_empresas"))
    establishment_counts = registry.establishments.agg(
        F.count("*").alias("total_estabelecimentos"),
        F.count_if(is_active()).alias("estabelecimentos_ativos"),
    )
    totals = union_all([company_counts, establishment_counts])
    return totals.coalesce(1).agg(*(F.max(name).alias(name) for name in totals.columns))


def establishments_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank states by establishment count, grouping on the raw ``uf`` value."""
    with_state = Registry(spark, source_dir).establishments.filter(F.col("uf") != "")
    return with_position(
        with_state.groupBy("uf").agg(F.count("*").alias("total")),
        _order_by_total_desc("uf"),
    )


def top_activities(spark: SparkSession, source_dir: str, top: int = TOP) -> DataFrame:
    """Rank the most common primary activities, grouping codes that share a description."""
    registry = Registry(spark, source_dir)
    by_code = registry.establishments.groupBy(
        F.col("cnae_fiscal_principal").alias("codigo")
    )
    joined = by_code.count().join(registry.activities, "codigo")
    totals = joined.groupBy("descricao").agg(F.sum("count").alias("total"))
    return top_n_rows(totals, _order_by_total_desc("descricao"), top).select(
        "position", *totals.columns
    )


def openings_by_year(
    spark: SparkSession, source_dir: str, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Count the establishments opened in each year from ``first_year`` on."""
    date_counts = (
        Registry(spark, source_dir)
        .establishments.groupBy("data_inicio_atividade")
        .count()
    )
    year = opening_year("data_inicio_atividade", first_year).cast("bigint")
    with_year = with_computed_columns(date_counts, ano=year).dropna()
    return (
        with_year.groupBy("ano")
        .agg(F.sum("count").alias("total"))
        .coalesce(1)
        .orderBy("ano")
    )


def establishments_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count total and active establishments per city, including unmatched and null city codes."""
    registry = Registry(spark, source_dir)
    raw_counts = registry.establishments.groupBy("municipio").agg(*_count_aggregates())
    counts = raw_counts.groupBy(city_code_or_null().alias("municipio_codigo")).agg(
        *sum_count_columns()
    )
    enriched = with_description(
        counts, "municipio_codigo", registry.city_names, "municipio_nome"
    )
    return enriched.select("municipio_codigo", "municipio_nome", "total", "ativos")


def count_by_panel(
    establishments: DataFrame, panel_columns: dict[str, Column]
) -> DataFrame:
    """Count total and active rows by ``panel`` and ``value``. Supports streaming DataFrames."""
    columns = [column.alias(panel) for panel, column in panel_columns.items()]
    unpivoted = establishments.select("situacao_cadastral", *columns).unpivot(
        "situacao_cadastral", list(panel_columns), "panel", "value"
    )
    return unpivoted.groupBy("panel", "value").agg(*_count_aggregates())


def add_labels(counts: DataFrame, activities: DataFrame) -> DataFrame:
    """Add a ``label`` column: the activity description for ``cnae`` rows, otherwise the value.

    Rows with a null value or an unmatched activity code are dropped. A code with multiple
    descriptions yields one row per description.
    """
    is_activity = F.col("panel") == "cnae"
    joined = counts.join(
        activities, is_activity & (F.col("value") == F.col("codigo")), "left"
    )
    return joined.filter(
        F.when(is_activity, F.col("codigo")).otherwise(F.col("value")).isNotNull()
    ).select(
        "panel",
        F.when(is_activity, F.col("descricao"))
        .otherwise(F.col("value"))
        .alias("label"),
        "total",
        "ativos",
    )


def opening_year(text: Text, first_year: int) -> Column:
    """Return the year of an opening date, or null if it is unparseable or before ``first_year``."""
    year = F.year(parse_date(text))
    return F.when(year >= first_year, year)


def sum_count_columns() -> list[Column]:
    return [F.sum("total").alias("total"), F.sum("ativos").alias("ativos")]


def _add_active_total(panels: DataFrame) -> DataFrame:
    """Select each panel's labels and totals, adding an active establishments row to ``totals``."""
    total = F.struct("label", "total")
    active = F.struct(F.lit("ativos").alias("label"), F.col("ativos").alias("total"))
    metrics = F.when(F.col("panel") == "totals", F.array(total, active)).otherwise(
        F.array(total)
    )
    return panels.select("panel", F.inline(metrics))


def _count_companies(companies: DataFrame) -> DataFrame:
    """Count companies for the ``totals`` panel.

    Zero-count placeholder rows keep the other labels present if the establishments table is empty.
    """
    totals = companies.agg(
        F.count("*").alias("empresas"),
        F.lit(0).alias("estabelecimentos"),
        F.lit(0).alias("ativos"),
    )
    return totals.unpivot([], None, "label", "total").withColumn(
        "panel", F.lit("totals")
    )


def _count_aggregates() -> list[Column]:
    return [F.count("*").alias("total"), F.count_if(is_active()).alias("ativos")]


def _order_by_total_desc(label: str) -> list[Column]:
    return [F.desc("total"), F.asc_nulls_last(label)]
