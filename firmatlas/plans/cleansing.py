"""Validate and normalize e-mail addresses and phone numbers for mailers and diallers."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.codes import is_active
from firmatlas.functions.text import has_text
from firmatlas.session import run_concurrently
from firmatlas.sources.exports import export_table, write_csv, write_table
from firmatlas.sources.registry import Registry, table_path
from firmatlas.sources.schemas import ESTABLISHMENT_KEY
from firmatlas.workspace import ScratchSpace, resolve_output_folder

COUNTRY_CODE = "+55"

_EMAIL_PIECE = r"[^;,\p{IsWhite_Space}]+"
_EMAIL = r"\A[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++\z"


def contact_cleansing(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return each company's valid e-mails and phones with their active establishment counts.

    Writes to ``target_dir``: ``contacts`` as a table and as CSV, ``quarantine`` with each invalid
    value and its rejection reason, and ``report.csv`` with valid and invalid counts per type.
    """
    output_dir = resolve_output_folder(spark, "contacts", target_dir)
    active = Registry(spark, source_dir).establishments.filter(is_active())
    raw_emails = F.coalesce("correio_eletronico", F.lit(""))
    emails = F.transform(
        F.regexp_extract_all(raw_emails, F.lit(_EMAIL_PIECE), 0), _email_candidate
    )
    phones = F.array_compact(
        F.array(*(_phone_candidate(f"ddd_{n}", f"telefone_{n}") for n in "12"))
    )
    extracted = active.select(*ESTABLISHMENT_KEY, F.inline(F.concat(emails, phones)))

    is_valid = F.isnull("reason")
    with ScratchSpace(spark) as scratch:
        candidates = scratch.table(extracted)
        valid = candidates.filter(is_valid).groupBy(
            "cnpj_basico", "contact", "contact_type"
        )
        valid = valid.agg(
            F.count_distinct(F.struct("cnpj_ordem")).alias("establishments")
        )
        invalid = candidates.filter(~is_valid).drop("contact")
        report = candidates.groupBy("contact_type").agg(
            F.count_if(is_valid).alias("valid"), F.count_if(~is_valid).alias("invalid")
        )
        contacts, *_ = run_concurrently(
            spark,
            partial(write_table, valid, table_path(output_dir, "contacts")),
            partial(write_table, invalid, table_path(output_dir, "quarantine")),
            partial(write_csv, report, f"{output_dir}/report.csv"),
        )
    export_table(contacts, output_dir, "contacts")
    return contacts


def _email_candidate(piece: Column) -> Column:
    reason = F.when(~piece.contains("@"), "no @").when(
        ~piece.rlike(_EMAIL), "malformed address"
    )
    return _build_candidate("email", piece, F.lower(piece), reason)


def _phone_candidate(area_column: str, number_column: str) -> Column:
    """Build a phone candidate from an area code and number, or null if the number is blank."""
    area = F.regexp_replace(F.coalesce(area_column, F.lit("")), "^[^1-9]+|[^0-9]", "")
    number = F.regexp_replace(number_column, "[^0-9]", "")
    reason = (
        F.when(F.length(area) != 2, "no two-digit area code")
        .when(~F.length(number).between(8, 9), "not eight or nine digits")
        .when(number.rlike(r"^(.)\1*$"), "all digits equal")
    )
    raw = F.concat_ws(" ", area_column, number_column)
    candidate = _build_candidate(
        "phone", raw, F.concat(F.lit(COUNTRY_CODE), area, number), reason
    )
    return F.when(has_text(number_column), candidate)


def _build_candidate(
    contact_type: str, raw: Column, contact: Column, reason: Column
) -> Column:
    return F.struct(
        F.lit(contact_type).alias("contact_type"),
        raw.alias("raw"),
        contact.alias("contact"),
        reason.alias("reason"),
    )
