"""Market size, growth, survival and composition metrics for campaign targeting."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmatlas.functions.codes import all_activities, division, is_active, is_closed
from firmatlas.functions.contacts import shows_email
from firmatlas.functions.parsing import parse_amount, parse_date
from firmatlas.operators.baskets import count_co_occurrences
from firmatlas.operators.frames import with_computed_columns
from firmatlas.operators.joins import (
    company_versions,
    with_description,
    filter_known_codes,
)
from firmatlas.operators.quantiles import aggregate_with_median
from firmatlas.plans import presets
from firmatlas.sources.registry import Registry

SEGMENT = ("uf", "division", "porte_empresa")
SURVIVAL_YEARS = (1, 3, 5)


def segment_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count active establishments and companies by state, division and size, with all subtotals.

    ``level`` is the grouping ID, which distinguishes subtotals from nulls: it adds 4, 2 and 1 when
    state, division and size, respectively, are rolled up. A cube with a distinct count shuffles
    every company eight times, so single-segment companies (the majority) are pre-aggregated into
    a plain count.
    """
    registry = Registry(spark, source_dir)
    establishment_counts = (
        registry.establishments.filter(is_active())
        .groupBy("cnpj_basico", "uf", division().alias("division"))
        .agg(
            F.count("*").alias("branches"),
            F.count_if(shows_email()).alias("with_email"),
        )
    )
    company_sizes = company_versions(registry.companies, "porte_empresa")
    is_multi_segment = F.count("*").over(Window.partitionBy("cnpj_basico")) > 1
    segment_counts = (
        establishment_counts.join(company_sizes, "cnpj_basico")
        .withColumn(
            "company_in_several", F.when(is_multi_segment, F.col("cnpj_basico"))
        )
        .groupBy(*SEGMENT, "company_in_several")
        .agg(
            F.sum(F.col("branches") * F.col("copies")).alias("total"),
            F.sum(F.col("with_email") * F.col("copies")).alias("com_email"),
            F.count_if(F.isnull("company_in_several")).alias("only_here"),
        )
    )
    cube = segment_counts.cube(*SEGMENT).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("total").alias("total"),
        (F.sum("only_here") + F.count_distinct("company_in_several")).alias(
            "companies"
        ),
        F.sum("com_email").alias("com_email"),
    )
    return cube.select("level", *SEGMENT, "total", "companies", "com_email")


def monthly_openings_closures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count openings and closures by state and month, with the net running total as ``stock``.

    A closure dated before its opening counts in the opening month, so that the running total is
    never negative. Months with no events are omitted.
    """
    with_state = Registry(spark, source_dir).establishments.filter(F.col("uf") != "")
    lifecycles = _add_lifecycle_dates(with_state).filter(F.isnotnull("opening"))
    closing_date = F.when(F.isnotnull("closing"), F.greatest("opening", "closing"))
    months = lifecycles.select(
        "uf",
        F.trunc("opening", "month").alias("opened"),
        F.trunc(closing_date, "month").alias("closed"),
    )
    events = months.unpivot("uf", ["opened", "closed"], "event", "month").dropna()
    monthly_counts = events.groupBy("uf", "month").agg(
        *(
            F.count_if(F.col("event") == event).alias(event)
            for event in ("opened", "closed")
        )
    )
    cumulative_window = Window.partitionBy("uf").orderBy("month")
    return monthly_counts.withColumn(
        "stock", F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
    )


def cohort_survival(
    spark: SparkSession,
    source_dir: str,
    as_of: date = presets.SNAPSHOT_DATE,
    first_year: int = 2000,
) -> DataFrame:
    """Compute the 1-, 3- and 5-year survival rates of each opening-year cohort.

    Only anniversaries up to ``as_of`` are observed. Closures without a date are excluded.
    """
    lifecycles = _add_lifecycle_dates(Registry(spark, source_dir).establishments)
    is_undated_closure = is_closed().eqNullSafe(True) & F.isnull("closing")
    cohorts = lifecycles.filter((F.year("opening") >= first_year) & ~is_undated_closure)
    anniversary = F.add_months("opening", F.col("years") * 12)
    survived = F.isnull("closing") | (F.col("closing") >= anniversary)
    return (
        cohorts.withColumn("years", F.explode(F.lit(list(SURVIVAL_YEARS))))
        .filter(anniversary <= as_of)
        .groupBy(F.year("opening").alias("ano"), "years")
        .agg(F.count("*").alias("observed"), F.count_if(survived).alias("survived"))
        .withColumn("rate", F.col("survived") / F.col("observed"))
    )


def closure_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count inactive establishments by status and reason, with each reason's share of the status."""
    registry = Registry(spark, source_dir)
    keys = status_column, reason_column = (
        "situacao_cadastral",
        "motivo_situacao_cadastral",
    )
    inactive = registry.establishments.filter(~is_active())
    counts = inactive.groupBy(*keys).agg(F.count("*").alias("total"))
    share = F.col("total") / F.sum("total").over(Window.partitionBy(status_column))
    enriched = with_description(
        counts, reason_column, registry.table("motivos"), "descricao"
    )
    return enriched.select(*keys, "descricao", "total", share.alias("share"))


def capital_by_legal_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the sum, maximum and exact median of share capital by legal form and company size.

    A few companies hold most of the capital, so use the median to choose a capital threshold.
    """
    registry = Registry(spark, source_dir)
    keys = ["natureza_juridica", "porte_empresa"]
    capital_stats = aggregate_with_median(
        registry.companies.withColumn("capital", parse_amount("capital_social")),
        keys,
        "capital",
        F.count("*").alias("total"),
        F.count("capital").alias("known"),
        F.sum("capital").alias("capital_sum"),
        F.max("capital").alias("capital_max"),
    ).withColumnRenamed("median", "capital_median")
    enriched = with_description(
        capital_stats, keys[0], registry.table("naturezas"), "descricao"
    )
    return enriched.select(*keys, "descricao", *capital_stats.drop(*keys).columns)


def related_activities(
    spark: SparkSession, source_dir: str, least_together: int = 5
) -> DataFrame:
    """Find activities that co-occur in establishments, to suggest additional target codes.

    ``lift`` is how much more often two codes occur together than they would by chance.
    """
    registry = Registry(spark, source_dir)
    activity_columns = ["cnae_fiscal_principal", "cnae_fiscal_secundaria"]
    combination_counts = registry.establishments.groupBy(*activity_columns).agg(
        F.count("*").alias("weight")
    )
    codes = combination_counts.withColumn("code", F.explode(all_activities()))
    baskets = (
        filter_known_codes(codes, "code", registry.activities)
        .groupBy(*activity_columns, "weight")
        .agg(F.sort_array(F.collect_list("code")).alias("items"))
    )
    total_weight = baskets.agg(F.sum("weight")).scalar()
    lift = _multiply_as_double(F.col("together"), total_weight) / _multiply_as_double(
        F.col("total_a"), F.col("total_b")
    )
    frequent_pairs = count_co_occurrences(baskets).filter(
        F.col("together") >= least_together
    )
    return frequent_pairs.withColumn("lift", lift).withColumnsRenamed(
        {"item_a": "cnae_a", "item_b": "cnae_b"}
    )


def _add_lifecycle_dates(establishments: DataFrame) -> DataFrame:
    """Add the ``opening`` date and, for closed establishments, the ``closing`` date."""
    return with_computed_columns(
        establishments,
        opening=parse_date("data_inicio_atividade"),
        closing=F.when(is_closed(), parse_date("data_situacao_cadastral")),
    )


def _multiply_as_double(count: Column, other: Column) -> Column:
    """Multiply two row counts as doubles, since their product can overflow a bigint."""
    return count.cast("double") * other
