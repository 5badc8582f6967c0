"""Batch evaluation of all saved search and prospect forms using one shared registry join."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.contacts import shows_email, shows_phone
from firmatlas.operators.baskets import count_co_occurrences
from firmatlas.operators.forms import (
    match_audiences,
    prepare_prospect_forms,
    prospect_matches,
    prepare_search_forms,
    search_matches,
)
from firmatlas.operators.matching import HEADROOM
from firmatlas.operators.ranking import (
    EARLY_CUTS,
    ascending,
    estimate_key_cutoff,
    top_n_in_stages,
)
from firmatlas.session import run_concurrently, clone_session
from firmatlas.sources.exports import write_csv, write_csv_per_group
from firmatlas.sources.registry import Registry
from firmatlas.sources.schemas import FULL_CNPJ_COLUMNS
from firmatlas.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def batch_searches(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run every saved search up to its own row limit, and write one CSV file per form."""
    registry = Registry(clone_session(spark, EARLY_CUTS), source_dir)
    forms = prepare_search_forms(registry.saved_forms)
    output_columns = [*FULL_CNPJ_COLUMNS, "razao_social", "nome_fantasia", "uf"]
    results = _get_top_matches(registry, forms, search_matches, output_columns)
    output_dir = resolve_output_folder(spark, "searches", target_dir)
    write_csv_per_group(results, forms.select("filter_id"), f"{output_dir}/results")
    return results


def batch_prospect_lists(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build every saved prospect list up to its own row limit, and write one CSV file per form.

    Forms without an activity are rejected without blocking the others. They are written to
    ``refused.csv`` and their count is logged.
    """
    registry = Registry(clone_session(spark, EARLY_CUTS), source_dir)
    forms = prepare_prospect_forms(registry.saved_forms)
    valid_forms = forms.filter(F.isnotnull("activities"))
    output_columns = [
        *FULL_CNPJ_COLUMNS,
        "razao_social",
        "correio_eletronico",
        "telefone_1",
    ]
    lists = _get_top_matches(registry, valid_forms, prospect_matches, output_columns)
    output_dir = resolve_output_folder(spark, "prospect-lists", target_dir)
    run_concurrently(
        spark,
        partial(
            write_csv_per_group,
            lists,
            valid_forms.select("filter_id"),
            f"{output_dir}/lists",
        ),
        partial(report_refused, forms, f"{output_dir}/refused.csv"),
    )
    return lists


def batch_list_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the full audience size and contact coverage of every saved prospect form.

    ``status`` is refused (no activity), empty, cut (more rows than the form's limit) or complete.
    """
    registry = Registry(spark, source_dir)
    forms = prepare_prospect_forms(registry.saved_forms)
    contact_flags = {"shows_email": shows_email(), "shows_phone": shows_phone()}
    matches = match_audiences(
        forms, registry.companies, registry.establishments.withColumns(contact_flags)
    )
    metrics = matches.groupBy("filter_id").agg(
        F.sum("copies").alias("total"),
        F.count_distinct("cnpj_basico").alias("companies"),
        F.sum(F.when(F.col("shows_email"), F.col("copies"))).alias("com_email"),
        F.sum(F.when(F.col("shows_phone"), F.col("copies"))).alias("com_telefone"),
        F.count_distinct("uf").alias("estados"),
    )
    status = (
        F.when(F.isnull("activities"), "refused")
        .when(F.isnull("total"), "empty")
        .when(F.col("total") > F.col("limite"), "cut")
        .otherwise("complete")
    )
    form_metrics = forms.join(metrics, "filter_id", "left")
    return form_metrics.select(
        "filter_id", status.alias("status"), *metrics.columns[1:]
    ).fillna(0)


def approx_list_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count of every saved prospect list without building the lists.

    All rows are counted, so ``estimate`` is exact at any scale. It is fast because no names or
    addresses are read, and only the codes of establishments that match a form are shuffled.
    """
    registry = Registry(spark, source_dir)
    forms = prepare_prospect_forms(registry.saved_forms).filter(
        F.isnotnull("activities")
    )
    matches = match_audiences(forms, registry.companies, registry.establishments)
    sizes = matches.groupBy("filter_id").agg(F.sum("copies").alias("estimate"))
    return forms.select("filter_id").join(sizes, "filter_id", "left").fillna(0)


def list_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the shared company count and Jaccard index for pairs of saved prospect lists."""
    registry = Registry(spark, source_dir)
    forms = prepare_prospect_forms(registry.saved_forms)
    matches = match_audiences(forms, registry.companies, registry.establishments)
    filter_ids = F.sort_array(F.collect_set("filter_id")).alias("items")
    companies = matches.groupBy("cnpj_basico").agg(filter_ids)
    overlaps = count_co_occurrences(
        companies.groupBy("items").agg(F.count("*").alias("weight"))
    )
    union_size = F.col("total_a") + F.col("total_b") - F.col("together")
    return overlaps.select(
        F.col("item_a").alias("filter_a"),
        F.col("item_b").alias("filter_b"),
        F.col("total_a").alias("size_a"),
        F.col("total_b").alias("size_b"),
        F.col("together").alias("shared"),
        (F.col("together") / union_size).alias("jaccard"),
    )


def exclusive_list_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each company to the earliest submitted form it matches, so it is contacted only once.

    ``wanted_by`` counts the forms it matches. ``establishments`` counts its branches that match
    the assigned form.
    """
    registry = Registry(spark, source_dir)
    forms = prepare_prospect_forms(registry.saved_forms)
    candidates = (
        match_audiences(forms, registry.companies, registry.establishments)
        .groupBy("cnpj_basico", "submitted_at", "filter_id")
        .agg(F.count_distinct("cnpj_ordem").alias("establishments"))
    )
    companies = candidates.groupBy("cnpj_basico").agg(
        F.min(F.struct("submitted_at", "filter_id", "establishments")).alias("winner"),
        F.count("*").alias("wanted_by"),
    )
    return companies.select(
        "cnpj_basico", "winner.filter_id", "wanted_by", "winner.establishments"
    )


def _get_top_matches(
    registry: Registry,
    forms: DataFrame,
    match: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    shown: Sequence[str],
) -> DataFrame:
    """Return each form's top rows, ordered by the ``shown`` columns, with their ``position``.

    The lowest company IDs are matched first. Broad forms reach their limit in this pass, so the
    rest of the registry is only matched against the selective forms, and few rows need ranking.
    """

    def match_id_range(id_filter: Column, pending_forms: DataFrame) -> DataFrame:
        matches = match(
            pending_forms,
            registry.companies.filter(id_filter),
            registry.establishments.filter(id_filter),
        )
        return matches.select("filter_id", "limite", *shown)

    def take_top_n(matches: DataFrame) -> DataFrame:
        order, limit = ascending(shown), F.col("limite")
        return materialize(
            top_n_in_stages(matches, ["filter_id"], order, limit, max_limit)
        )

    (max_limit,) = forms.agg(F.max("limite")).first()
    company_id = F.col("cnpj_basico")
    cutoff = estimate_key_cutoff(
        registry.establishments, company_id, (max_limit or 0) * HEADROOM
    )
    top_rows = take_top_n(
        match_id_range(F.lit(True) if cutoff is None else company_id < cutoff, forms)
    )
    if cutoff is not None:
        at_limit = top_rows.filter(F.col("position") == F.col("limite"))
        pending_forms = materialize(forms.join(at_limit, "filter_id", "left_anti"))
        top_rows = take_top_n(
            top_rows.drop("position").union(
                match_id_range(company_id >= cutoff, pending_forms)
            )
        )
    return top_rows.select("filter_id", "position", *shown)


def report_refused(forms: DataFrame, path: str) -> None:
    """Write the prospect forms that specify no activity to CSV and log their count."""
    rejected = forms.filter(F.isnull("activities")).select(
        "filter_id", F.lit("names no activity").alias("reason")
    )
    write_csv(rejected, path)
    if count := rejected.count():
        log.warning("Refused %d forms that name no activity; see %s", count, path)
