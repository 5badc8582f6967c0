"""Monthly refresh: compute how the landed releases change each saved prospect list."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.text import empty_to_null, strip
from firmatlas.operators.forms import prepare_prospect_forms, prospect_matches
from firmatlas.plans.releases import apply_releases
from firmatlas.plans.saved_forms import report_refused
from firmatlas.session import run_concurrently
from firmatlas.sources.archives import read_landed, staged_blocks
from firmatlas.sources.exports import write_csv_folder_per_group, write_table
from firmatlas.sources.records import split_blocks, parse_table_rows
from firmatlas.sources.registry import Registry
from firmatlas.sources.schemas import ESTABLISHMENT_KEY
from firmatlas.workspace import ScratchSpace, resolve_separate_output_folder

KEYS = {"empresas": ("cnpj_basico",), "estabelecimentos": ESTABLISHMENT_KEY}


def prospect_list_refresh(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert the landed releases and return the lead changes for each saved prospect list.

    A lead is ``added``, ``removed``, or ``updated`` if its email or phone differs. ``target_dir``
    must differ from ``source_dir``. It receives both updated tables, the ``changes`` as a table and
    as CSV per form, and ``refused.csv`` with the forms that specify no activity. All outputs are
    fully overwritten.
    """
    before = Registry(spark, source_dir)
    after = Registry(
        spark, resolve_separate_output_folder(spark, "refresh", target_dir, source_dir)
    )
    _write_updated_tables(before, after)

    forms = prepare_prospect_forms(before.saved_forms)
    valid_forms = forms.filter(F.isnotnull("activities"))
    leads = _match_leads(valid_forms, before, is_after=False).union(
        _match_leads(valid_forms, after, is_after=True)
    )
    changes = write_table(_diff_leads(leads), after.path("changes"))
    changes_dir = f"{after.folder}/changes"
    run_concurrently(
        spark,
        partial(
            write_csv_folder_per_group,
            changes,
            valid_forms.select("filter_id"),
            changes_dir,
        ),
        partial(report_refused, forms, f"{after.folder}/refused.csv"),
    )
    return changes


def _write_updated_tables(source: Registry, target: Registry) -> None:
    spark = source.spark
    landed = read_landed(spark, source.folder)
    with staged_blocks(landed, KEYS) as blocks, ScratchSpace(spark) as scratch:

        def upsert_table(table: str) -> None:
            updates = scratch.table(parse_table_rows(split_blocks(blocks), table))
            valid_dfs = (
                df.dropna(subset=KEYS[table]) for df in (source.table(table), updates)
            )
            write_table(
                apply_releases(*valid_dfs, KEYS[table]).drop("source"),
                target.path(table),
            )

        run_concurrently(spark, *(partial(upsert_table, table) for table in KEYS))


def _match_leads(forms: DataFrame, registry: Registry, is_after: bool) -> DataFrame:
    valid_establishments = registry.establishments.dropna(subset=ESTABLISHMENT_KEY)
    return prospect_matches(forms, registry.companies, valid_establishments).select(
        "filter_id",
        *ESTABLISHMENT_KEY,
        F.lit(is_after).alias("is_after"),
        empty_to_null(strip("correio_eletronico")).alias("email"),
        empty_to_null(strip("telefone_1")).alias("telefone_1"),
    )


def _diff_leads(leads: DataFrame) -> DataFrame:
    """Diff leads before and after in one aggregation. A side without the lead has null contacts."""

    def aggregate_contacts(side_filter: Column) -> Column:
        min_values = (
            F.min(F.when(side_filter, F.col(c))).alias(c)
            for c in ("email", "telefone_1")
        )
        return F.when(F.bool_or(side_filter), F.struct(*min_values))

    contacts = leads.groupBy("filter_id", *ESTABLISHMENT_KEY).agg(
        aggregate_contacts(~F.col("is_after")).alias("before"),
        aggregate_contacts(F.col("is_after")).alias("after"),
    )
    change_type = F.when(F.isnull("before"), "added").when(F.isnull("after"), "removed")
    changed_leads = contacts.filter(
        ~F.col("before").eqNullSafe(F.col("after"))
    ).withColumns(
        {
            "change": change_type.otherwise("updated"),
            "shown": F.coalesce("after", "before"),
        }
    )
    return changed_leads.select("filter_id", *ESTABLISHMENT_KEY, "change", "shown.*")
