"""Tests for the consolidation, contact cleansing and prospect refresh jobs and their outputs."""

import json
from collections import defaultdict

import pytest

from firmatlas.functions.text import WHITE_SPACE
from firmatlas.plans import cleansing, consolidation, refresh
from firmatlas.plans.saved_forms_sql import PROSPECT_MATCHES
from firmatlas.sources.schemas import COLUMNS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    connect_duckdb,
    read_parquet_rows,
    write_registry,
)


def values(rows: list[dict]) -> list:
    return [row.values() for row in rows]


def test_invalid_contacts_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic data: none of these email addresses or phone numbers is real.
    fields = "cnpj_ordem", "correio_eletronico", "ddd_1", "telefone_1", "telefone_2"
    raw_contacts = [
        ("1", "A@b.example;\xa0a@b.example, nobody", "011", "5550-0100", "55500101"),
        (None, "a@b.example a@b..example", "(11)", "55500100", " \t"),
        ("3", None, "11", "00000000", None),
        ("4", "", "11", "555", None),
    ]
    active = {"cnpj_basico": "7", "situacao_cadastral": "02"}
    rows = [active | dict(zip(fields, row)) for row in raw_contacts]
    inactive = rows[3] | {"situacao_cadastral": "2"}
    source = write_registry(tmp_path, estabelecimentos=[*rows, inactive])
    cleansing.contact_cleansing(spark, source, source)

    expected_contacts = [
        ("7", "a@b.example", "email", "2"),
        ("7", "+551155500100", "phone", "2"),
    ]
    assert_same_rows(
        values(read_csv_rows(tmp_path / "contacts.csv")), expected_contacts
    )
    expected_quarantine = [
        ("7", "1", "email", "nobody", "no @"),
        ("7", None, "email", "a@b..example", "malformed address"),
        ("7", "1", "phone", "55500101", "no two-digit area code"),
        ("7", "3", "phone", "11 00000000", "all digits equal"),
        ("7", "4", "phone", "11 555", "not eight or nine digits"),
    ]
    assert_same_rows(
        values(read_parquet_rows(tmp_path, "quarantine")), expected_quarantine
    )
    expected_report = [("email", "3", "2"), ("phone", "2", "3")]
    assert_same_rows(values(read_csv_rows(tmp_path / "report.csv")), expected_report)


def test_consolidation_accounts_for_every_row_and_is_idempotent(spark, tmp_path):
    most_complete = {"cnpj_basico": "7", "razao_social": "A", "porte_empresa": ""}
    companies = [
        most_complete,
        most_complete,
        {"cnpj_basico": "007", "razao_social": "B"},
    ]
    branches = [
        {"cnpj_basico": "7", "cnpj_ordem": branch} for branch in ("1", None, "a", "A")
    ]
    source = write_registry(tmp_path, empresas=companies, estabelecimentos=branches)
    consolidation.registry_consolidation(spark, source, f"{source}/once")
    consolidation.registry_consolidation(spark, f"{source}/once", f"{source}/twice")

    expected_report = [
        ("empresas", "1", "2"),
        ("estabelecimentos", "3", "1"),
        ("socios", "0", "0"),
    ]
    expected_report.append(("simples", "0", "0"))
    assert_same_rows(
        values(read_csv_rows(tmp_path / "once/report.csv")), expected_report
    )
    dropped_rows = read_parquet_rows(tmp_path / "once", "not_kept")
    dropped_by_reason = {row["reason"]: json.loads(row["row"]) for row in dropped_rows}
    assert dropped_by_reason == {
        "no cnpj_ordem": {"cnpj_basico": "00000007"},
        "repeats the kept row": most_complete | {"cnpj_basico": "00000007"},
        "outranked by the kept row": {"cnpj_basico": "00000007", "razao_social": "B"},
    }
    for table in consolidation.KEYS:
        first_run, second_run = (
            read_parquet_rows(tmp_path / run, table) for run in ("once", "twice")
        )
        assert_same_rows(values(first_run), values(second_run))
        assert all(tuple(row) == COLUMNS[table] for row in first_run)
    with pytest.raises(ValueError, match="must differ"):
        consolidation.registry_consolidation(spark, source, source)


def updated(source: str, kind: str) -> list[dict]:
    versions = defaultdict(lambda: defaultdict(list))
    release_rows = brute_force.load_rows(
        read_parquet_rows(source, "landed_files"), kind
    )
    for row in read_parquet_rows(source, kind) + release_rows:
        if None not in (key := tuple(row[column] for column in refresh.KEYS[kind])):
            versions[key][row.pop("folder", "")].append(row)
    return [row for by_folder in versions.values() for row in by_folder[max(by_folder)]]


def listed(folder: str) -> dict[tuple, tuple]:
    columns = "filter_id, cnpj_basico, cnpj_ordem, correio_eletronico, telefone_1"
    contacts = defaultdict(list)
    with connect_duckdb(folder) as connection:
        matches = connection.sql(PROSPECT_MATCHES).filter("cnpj_ordem IS NOT NULL")
        for row in matches.select(columns).fetchall():
            contacts[row[:3]].append(
                [(text or "").strip(WHITE_SPACE) for text in row[3:]]
            )
    return {
        lead_key: tuple(
            min(filter(None, column_values), default=None)
            for column_values in zip(*rows)
        )
        for lead_key, rows in contacts.items()
    }


def test_refresh_reports_prospect_changes_per_saved_filter(spark, small_dir, tmp_path):
    tables = {kind: updated(small_dir, kind) for kind in refresh.KEYS}
    forms = [
        form
        for form in read_parquet_rows(small_dir, "saved_filters")
        if form["form"] == "prospect"
    ]
    before = listed(small_dir)
    after = listed(write_registry(tmp_path / "expected", saved_filters=forms, **tables))
    expected = [
        (*lead_key, "removed", *before[lead_key])
        for lead_key in before.keys() - after.keys()
    ] + [
        (*lead_key, "updated" if lead_key in before else "added", *contacts)
        for lead_key, contacts in after.items() - before.items()
    ]
    assert {row[3] for row in expected} == {"added", "removed", "updated"}

    for _ in range(2):
        changes_df = refresh.prospect_list_refresh(spark, small_dir, str(tmp_path))
    assert_same_rows(changes_df, expected)
    for kind, rows in tables.items():
        assert_same_rows(values(read_parquet_rows(tmp_path, kind)), values(rows))
    rejected_ids = {
        int(row["filter_id"]) for row in read_csv_rows(tmp_path / "refused.csv")
    }
    assert rejected_ids == {form["filter_id"] for form in forms if not form["cnaes"]}
    for filter_id in {form["filter_id"] for form in forms} - rejected_ids:
        partition_dir = tmp_path / f"changes/filter_id={filter_id}"
        expected_changes = [
            [value or "" for value in row[1:]]
            for row in expected
            if row[0] == filter_id
        ]
        assert list(partition_dir.glob("*.csv"))
        assert_same_rows(values(read_csv_rows(partition_dir)), expected_changes)
