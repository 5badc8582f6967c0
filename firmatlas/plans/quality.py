"""Data quality checks on the stored tables, to run after a load and before exporting lists."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.codes import (
    compute_check_digits,
    full_id,
    is_head_office,
    city_code_or_null,
)
from firmatlas.functions.keys import fingerprint
from firmatlas.functions.lookups import value_at
from firmatlas.functions.parsing import parse_amount, parse_date
from firmatlas.functions.text import has_text
from firmatlas.operators.frames import union_all, with_computed_columns
from firmatlas.plans import presets
from firmatlas.sizing import ensure_parallelism
from firmatlas.sources.registry import Registry
from firmatlas.sources.schemas import (
    ABROAD,
    COLUMNS,
    ESTABLISHMENT_KEY,
    LARGE_TABLES,
    SIZE_NAMES,
    STATES,
    STATUS_NAMES,
)

TABLE_KEYS = {
    "empresas": ("cnpj_basico",),
    "estabelecimentos": ESTABLISHMENT_KEY,
    "simples": ("cnpj_basico",),
}


class ForeignKey(NamedTuple):
    """A column that references the first column of the target table."""

    table: str
    column: str
    target: str


LINKS = (
    ForeignKey("estabelecimentos", "cnpj_basico", "empresas"),
    ForeignKey("estabelecimentos", "cnae_fiscal_principal", "cnaes"),
    ForeignKey("estabelecimentos", "municipio", "municipios"),
    ForeignKey("estabelecimentos", "motivo_situacao_cadastral", "motivos"),
    ForeignKey("empresas", "natureza_juridica", "naturezas"),
    ForeignKey("socios", "cnpj_basico", "empresas"),
    ForeignKey("socios", "qualificacao_socio", "qualificacoes"),
    ForeignKey("simples", "cnpj_basico", "empresas"),
)
TARGETS = sorted({fk.target for fk in LINKS})


def parse_opening_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct raw opening date with its parsed date (or null) and row count."""
    raw_col = "data_inicio_atividade"
    counts = Registry(spark, source_dir).establishments.groupBy(raw_col).count()
    return counts.select(
        raw_col, parse_date(raw_col).alias("dt_inicio"), F.col("count").alias("total")
    )


def parse_capital(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each distinct raw capital value, both without and with decimal comma support.

    A filter without ``decimal_comma`` drops rows that have an ``amount`` but no ``strict_amount``.
    """
    raw_col = "capital_social"
    counts = Registry(spark, source_dir).companies.groupBy(raw_col).count()
    return counts.select(
        raw_col,
        parse_amount(raw_col, decimal_comma=False).alias("strict_amount"),
        parse_amount(raw_col).alias("amount"),
        F.col("count").alias("total"),
    )


def repeated_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate keys. ``versions`` is 1 for exact duplicates and higher for conflicting rows.

    Rows are compared by fingerprint, so only the keys and a 16-byte hash are shuffled.
    """
    registry = Registry(spark, source_dir)

    def find_duplicates(table: str) -> DataFrame:
        key_columns = TABLE_KEYS[table]
        versions = (
            registry.table(table)
            .groupBy(*key_columns, *fingerprint(COLUMNS[table]))
            .count()
        )
        key_counts = versions.groupBy(*key_columns).agg(
            F.sum("count").alias("total"), F.count("*").alias("versions")
        )
        return key_counts.filter(F.col("total") > 1).withColumn(
            "table_name", F.lit(table)
        )

    duplicates = union_all(map(find_duplicates, TABLE_KEYS))
    return duplicates.select("table_name", *ESTABLISHMENT_KEY, "total", "versions")


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count missing and orphaned foreign keys, whose rows inner joins silently drop.

    Each target table's keys are aggregated together with the foreign keys that reference it. This
    avoids joins, and each column is read and shuffled only once.
    """
    registry = Registry(spark, source_dir)
    tables = sorted({*LARGE_TABLES, *TARGETS})
    key_values = union_all(_extract_key_values(registry, table) for table in tables)
    ref_counts = [
        F.count_if(F.col("source") == i).alias(table)
        for i, table in enumerate(LARGE_TABLES)
    ]
    value_counts = key_values.groupBy("target", "value").agg(
        *ref_counts, F.bool_or(F.isnull("source")).alias("is_key")
    )
    is_orphan = F.isnotnull("value") & ~F.col("is_key")

    def build_metrics(fk: ForeignKey) -> Column:
        row_count = F.when(F.col("target") == TARGETS.index(fk.target), F.col(fk.table))
        return F.struct(
            F.lit(fk.table).alias("table_name"),
            F.lit(fk.column).alias("column_name"),
            F.sum(row_count).alias("total"),
            F.sum(F.when(F.isnull("value"), row_count)).alias("missing"),
            F.sum(F.when(is_orphan, row_count)).alias("orphans"),
            F.count_if(is_orphan & (row_count > 0)).alias("orphan_values"),
        )

    return value_counts.agg(F.inline(F.array(*map(build_metrics, LINKS)))).fillna(0)


def check_digit_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find full CNPJs whose check digits differ from those computed from the first 12 characters."""
    cnpjs = with_computed_columns(
        Registry(spark, source_dir).establishments, cnpj_completo=full_id()
    )
    well_formed = cnpjs.filter(F.col("cnpj_completo").rlike("^[0-9A-Za-z]{12}"))
    with_expected = with_computed_columns(
        well_formed, expected_dv=compute_check_digits("cnpj_completo")
    )
    mismatches = with_expected.filter(
        F.col("expected_dv") != F.substring("cnpj_completo", 13, 2)
    )
    return mismatches.groupBy("cnpj_completo", "expected_dv").agg(
        F.count("*").alias("total")
    )


def rule_violations(
    spark: SparkSession, source_dir: str, as_of: date = presets.SNAPSHOT_DATE
) -> DataFrame:
    """Count violations of each validation rule, such as unknown codes or out-of-order dates.

    Invalid rows can bypass filters or distort time series. ``checked`` counts the rows a rule could
    be evaluated on; for the head office rules, it counts companies.
    """
    registry = Registry(spark, source_dir)
    with_dates = registry.establishments.withColumns(
        {
            "opening": parse_date("data_inicio_atividade"),
            "status_day": parse_date("data_situacao_cadastral"),
        }
    )
    per_company = registry.establishments.groupBy("cnpj_basico")
    return union_all(
        [
            _count_violations(
                registry.companies,
                unknown_size=~F.col("porte_empresa").isin(*SIZE_NAMES),
                negative_capital=parse_amount("capital_social") < 0,
            ),
            _count_violations(
                with_dates,
                unknown_status=~F.col("situacao_cadastral").isin(*STATUS_NAMES),
                unknown_state=~F.col("uf").isin(*STATES, ABROAD),
                opened_in_the_future=F.col("opening") > as_of,
                status_before_opening=F.col("status_day") < F.col("opening"),
            ),
            _count_violations(
                per_company.agg(F.count_if(is_head_office()).alias("head_offices")),
                no_head_office=F.col("head_offices") == 0,
                several_head_office_rows=F.col("head_offices") > 1,
            ),
        ]
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each column: null, blank and distinct counts, max length and most frequent value.

    All metrics are exact and come from a single count by column and value of the four large tables.
    """
    registry = Registry(spark, source_dir)
    tables, columns = zip(
        *((table, column) for table in LARGE_TABLES for column in COLUMNS[table])
    )

    def unpivot_table(table: str) -> DataFrame:
        """Unpivot a table. Shuffles identify a column by ``slot``, its index across all tables."""
        values = F.posexplode(F.array(*COLUMNS[table])).alias("index", "value")
        unpivoted = ensure_parallelism(registry.table(table)).select(values)
        return unpivoted.select(
            (F.col("index") + tables.index(table)).alias("slot"), "value"
        )

    value_counts = (
        union_all(map(unpivot_table, LARGE_TABLES)).groupBy("slot", "value").count()
    )
    # Placeholder rows keep an empty table's columns in the report without affecting the counts.
    placeholders = spark.range(len(columns), numPartitions=1).toDF("slot")
    is_not_null = F.isnotnull("value")
    row_count = F.col("count")
    most_frequent = F.min(
        F.when(is_not_null, F.struct((-row_count).alias("rarity"), "value"))
    )
    per_column = union_all([value_counts, placeholders]).groupBy("slot")
    profile = per_column.agg(
        value_at(tables, "slot").alias("table_name"),
        value_at(columns, "slot").alias("column_name"),
        F.sum(row_count).alias("total"),
        F.sum(F.when(~is_not_null, row_count)).alias("null_count"),
        F.sum(F.when(is_not_null & ~has_text("value"), row_count)).alias("blank_count"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )
    return profile.drop("slot").fillna(
        0, ["total", "null_count", "blank_count", "top_count"]
    )


def _count_violations(rows: DataFrame, **violation_conditions: Column) -> DataFrame:
    """Return one row per ``rule`` with the number of rows ``checked`` and of ``violations``."""
    rule_metrics = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count(rule).alias("checked"),
            F.count_if(rule).alias("violations"),
        )
        for rule in violation_conditions
    ]
    return rows.withColumns(violation_conditions).agg(F.inline(F.array(*rule_metrics)))


def _extract_key_values(registry: Registry, table: str) -> DataFrame:
    """Return a table's foreign key values, plus its own keys if it is a referenced table.

    ``target`` and ``source`` are table indexes. ``source`` is null for the table's own keys.
    """

    def build_entry(target: str, source_index: int | None, value: Column) -> Column:
        return F.struct(
            F.lit(TARGETS.index(target)).alias("target"),
            F.lit(source_index).cast("int").alias("source"),
            value.alias("value"),
        )

    entries = [
        build_entry(
            fk.target, LARGE_TABLES.index(table), _normalize_foreign_key(fk.column)
        )
        for fk in LINKS
        if fk.table == table
    ]
    if table in TARGETS:
        entries.append(build_entry(table, None, F.col(COLUMNS[table][0])))
    return registry.table(table).select(F.inline(F.array(*entries)))


def _normalize_foreign_key(column: str) -> Column:
    """Return the foreign key in the target table's format, or null if it is missing."""
    return (
        city_code_or_null()
        if column == "municipio"
        else F.when(F.trim(column) != "", F.col(column))
    )
