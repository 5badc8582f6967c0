"""Test searches and prospect lists with custom filters, along with their exports."""

import logging
from dataclasses import replace

import pytest

from firmatlas import Filters, Registry
from firmatlas.plans import leads, presets, prospects, saved_forms, search
from firmatlas.plans.prospects_sql import CAMPAIGN_LIST
from firmatlas.plans.saved_forms_sql import PROSPECT_MATCHES, SEARCH_MATCHES
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_rows,
    connect_duckdb,
    read_sheet_rows,
    read_parquet_rows,
    treated_as_large,
    write_registry,
)


def to_csv_values(rows: list) -> list[list[str]]:
    return [["" if value is None else str(value) for value in row] for row in rows]


def read_exported_values(folder) -> list[list[str]]:
    return [list(row.values()) for row in read_csv_rows(folder)]


@pytest.mark.parametrize(
    "fields", [{"states": "SP"}, {"limit": 0}, {"min_capital": float("nan")}]
)
def test_invalid_filters_are_rejected(fields):
    with pytest.raises((TypeError, ValueError)):
        Filters(**fields)


def test_prospect_list_requires_activity_filter(spark, tiny_dir, tmp_path):
    with pytest.raises(ValueError, match="activity"):
        prospects.prospect_list(spark, tiny_dir, Filters(states=["SP"]), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_single_form_row_count_matches_batch_query(spark, small_dir):
    with connect_duckdb(small_dir) as connection:
        match_counts = {
            filter_id: count
            for query in (SEARCH_MATCHES, PROSPECT_MATCHES)
            for filter_id, count in connection.sql(query)
            .value_counts("filter_id")
            .fetchall()
        }
    for form in read_parquet_rows(small_dir, "saved_filters")[::4]:
        df = search.search_rows(Registry(spark, small_dir), Filters.from_form(form))
        assert df.count() == min(
            match_counts.get(form["filter_id"], 0), form["limite"]
        ), form


def test_search_terms_are_treated_as_literals(spark, tmp_path):
    # Synthetic test data: names containing SQL injection strings and pattern metacharacters.
    names = [
        "x' OR '1'='1",
        '"); DROP TABLE empresas; --',
        "50% _",
        "50 percent",
        ".*",
        "\\",
    ]
    source = write_registry(
        tmp_path,
        empresas=[{"cnpj_basico": name, "razao_social": name} for name in names],
        estabelecimentos=[{"cnpj_basico": name} for name in names],
    )
    for name in names:
        result_df = search.search_capped(spark, source, Filters(legal_name=name))
        assert [row.razao_social for row in result_df.collect()] == [name]


def test_each_additional_filter_reduces_row_count(spark, small_dir):
    steps = {
        "states": ["SP"],
        "sizes": ["05 - Demais"],
        "min_capital": 1,
        "decimal_comma": False,
    }
    filters, row_counts = Filters(), []
    for name, value in steps.items():
        filters = replace(filters, **{name: value})
        row_counts.append(
            search.search_rows(Registry(spark, small_dir), filters).count()
        )
    assert row_counts == sorted(set(row_counts), reverse=True) and row_counts[-1] > 0


@pytest.mark.parametrize(
    "low_ids_lack", ["nothing", "their company", "their check digits"]
)
def test_capped_list_falls_back_to_higher_ids_when_needed(
    spark, tmp_path, low_ids_lack
):
    ids = [str(number) for number in range(5, 2000)]
    high_ids = set(ids[1500:])
    source = write_registry(
        tmp_path,
        empresas=[
            {"cnpj_basico": i} for i in (high_ids if "company" in low_ids_lack else ids)
        ],
        estabelecimentos=[
            {"cnpj_basico": i, "cnpj_ordem": "1", "cnae_fiscal_principal": "1"}
            | (
                {}
                if "digits" in low_ids_lack and i not in high_ids
                else {"cnpj_dv": "0"}
            )
            for i in ids
        ],
    )
    with treated_as_large(spark):
        page = prospects.prospect_list_capped(
            spark, source, Filters(activities=["1"], limit=20)
        )
        actual_ids = [
            int(row.cnpj_completo[:8]) for row in page.orderBy("position").collect()
        ]
    start = 5 if low_ids_lack == "nothing" else 1505
    assert actual_ids == list(range(start, start + 20))


def test_search_export_preserves_order_and_logs_row_count(
    spark, small_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "firmatlas")
    filters = Filters(trade_name="a", limit=120)
    search.company_search(spark, small_dir, filters, str(tmp_path), excel=True)
    page = (
        search.search_capped(spark, small_dir, filters)
        .orderBy("position")
        .drop("position")
    )
    assert read_exported_values(tmp_path / "result.csv") == to_csv_values(
        page.collect()
    )
    assert list((tmp_path / "result.xlsx").glob("*.xlsx"))
    assert "Found 120 rows" in caplog.text


@pytest.mark.parametrize("limit", [None, 200])
def test_list_export_includes_metrics_breakdown_and_preview(
    spark, small_dir, tmp_path, limit
):
    filters = replace(presets.CAMPAIGN, limit=limit)
    prospects_df = prospects.prospect_list(spark, small_dir, filters, str(tmp_path))
    preview_df = prospects.prospect_list_capped(spark, small_dir, filters).filter(
        "in_preview"
    )
    expected = {
        "list": prospects_df,
        "metrics": prospects.prospect_list_metrics(spark, small_dir, filters),
        "breakdown": prospects.prospect_list_breakdown(spark, small_dir, filters),
        "preview": preview_df.select(prospects_df.columns),
    }
    for name, df in expected.items():
        assert list(read_csv_rows(tmp_path / f"{name}.csv")[0]) == df.columns
        assert_same_rows(
            read_exported_values(tmp_path / f"{name}.csv"), to_csv_values(df.collect())
        )


def test_empty_list_exports_all_zero_metrics(spark, tiny_dir, tmp_path):
    prospects.prospect_list(
        spark, tiny_dir, Filters(activities=["none"]), str(tmp_path)
    )
    assert read_exported_values(tmp_path / "list.csv") == []
    assert read_exported_values(tmp_path / "metrics.csv") == [["0"] * 4]


def test_contactable_list_export_matches_returned_rows(spark, small_dir, tmp_path):
    df = prospects.prospect_list_contactable(spark, small_dir, target_dir=str(tmp_path))
    assert list(read_csv_rows(tmp_path / "list.csv")[0]) == df.columns
    assert_same_rows(
        read_exported_values(tmp_path / "list.csv"), to_csv_values(df.collect())
    )


def test_workbook_rows_match_prospect_list(spark, small_dir, tmp_path):
    manifest_df = prospects.prospect_list_workbooks(
        spark, small_dir, target_dir=str(tmp_path)
    )
    sheets = {
        file.name: read_sheet_rows(file) for file in tmp_path.glob("list.xlsx/*.xlsx")
    }
    with connect_duckdb(small_dir) as connection:
        expected = connection.sql(CAMPAIGN_LIST)
        assert all(sheet[0] == expected.columns for sheet in sheets.values())
        data_rows = [row for sheet in sheets.values() for row in sheet[1:]]
        assert_same_rows(data_rows, expected.fetchall())
    assert_same_rows(
        manifest_df, [(name, len(sheet) - 1) for name, sheet in sheets.items()]
    )


def test_empty_list_exports_header_only_workbook(spark, tiny_dir, tmp_path):
    filters = Filters(activities=["none"])
    manifest_df = prospects.prospect_list_workbooks(
        spark, tiny_dir, filters, str(tmp_path)
    )
    ((name, row_count),) = manifest_df.collect()
    assert read_sheet_rows(tmp_path / "list.xlsx" / name) == [
        list(prospects.LIST_COLUMNS)
    ]
    assert row_count == 0


def test_archives_to_prospect_list_uses_latest_release(spark, small_dir, tmp_path):
    files = read_parquet_rows(small_dir, "landed_files")
    latest_folder = max(file["folder"] for file in files)
    release_files = [file for file in files if file["folder"] == latest_folder]
    kinds = "empresas", "estabelecimentos", "municipios"
    tables = {kind: brute_force.load_rows(release_files, kind) for kind in kinds}
    for _ in range(2):
        df = prospects.archives_to_prospect_list(
            spark, small_dir, target_dir=str(tmp_path)
        )
    assert_matches_sql(
        df, CAMPAIGN_LIST, write_registry(tmp_path / "expected", **tables)
    )
    assert_same_rows(
        read_exported_values(tmp_path / "list.csv"), to_csv_values(df.collect())
    )


def test_batch_lists_write_one_file_per_accepted_form(spark, tiny_dir, tmp_path):
    rows = sorted(
        saved_forms.batch_prospect_lists(spark, tiny_dir, str(tmp_path)).collect()
    )
    forms = [
        form
        for form in read_parquet_rows(tiny_dir, "saved_filters")
        if form["form"] == "prospect"
    ]
    rejected_ids = {
        int(row["filter_id"]) for row in read_csv_rows(tmp_path / "refused.csv")
    }
    assert (
        rejected_ids
        == {form["filter_id"] for form in forms if not form["cnaes"]}
        != set()
    )
    for filter_id in (form["filter_id"] for form in forms):
        folder = tmp_path / f"lists/filter_id={filter_id}"
        assert len(list(folder.glob("*.csv"))) == (filter_id not in rejected_ids)
        assert read_exported_values(folder) == to_csv_values(
            [row[1:] for row in rows if row[0] == filter_id]
        )


def test_batch_searches_write_one_file_with_header_per_form(spark, tiny_dir, tmp_path):
    result_df = saved_forms.batch_searches(spark, tiny_dir, str(tmp_path))
    rows = sorted(result_df.collect())
    searches = [
        form
        for form in read_parquet_rows(tiny_dir, "saved_filters")
        if form["form"] == "search"
    ]
    assert 0 < len({row.filter_id for row in rows}) < len(searches)
    for filter_id in (form["filter_id"] for form in searches):
        (file,) = tmp_path.glob(f"results/filter_id={filter_id}/*.csv")
        assert file.read_text("utf-8").startswith(
            ";".join(result_df.columns[1:]) + "\n"
        )
        expected = [row[1:] for row in rows if row[0] == filter_id]
        assert read_exported_values(file.parent) == to_csv_values(expected)


def test_lead_jobs_apply_company_filters(spark, tmp_path, as_if_large):
    sizes = [("1", "01"), ("1", "01"), ("1", "05"), ("2", "05")]
    source = write_registry(
        tmp_path,
        empresas=[
            {"cnpj_basico": company, "porte_empresa": size} for company, size in sizes
        ],
        estabelecimentos=[
            {"cnpj_basico": c, "cnae_fiscal_secundaria": "8, 9,"} for c in "123"
        ],
    )
    filters = Filters(activities=["9"], sizes=["01"])
    df = leads.secondary_activity_prospects(spark, source, filters)
    assert_same_rows(
        df.select("cnpj_basico", "by_main", "matched_codes"), [("1", False, "9")]
    )
