"""Test that indexed search matches unindexed search while scanning less data."""

import pytest

from firmatlas import Filters, Registry
from firmatlas.plans.search import RESULT_COLUMNS, search_rows
from firmatlas.plans.search_index import build_search_index, indexed_search
from tests.support import assert_same_rows, write_registry


@pytest.fixture(scope="module")
def index_dir(spark, odd_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("index"))
    build_search_index(spark, odd_dir, folder)
    return folder


@pytest.mark.parametrize(
    "filters",
    [
        Filters(activities=["", "#1", "0", "0410105 - Any text"]),
        Filters(legal_name="padaria", min_capital=1000, with_email=True),
        Filters(cities=["0417"], with_phone=True, limit=40),
    ],
)
def test_indexed_search_matches_unindexed_and_reads_only_index(
    spark, odd_dir, index_dir, filters
):
    expected = (
        search_rows(Registry(spark, odd_dir), filters).select(*RESULT_COLUMNS).collect()
    )
    assert expected
    result_df = indexed_search(spark, odd_dir, filters, index_dir)
    assert_same_rows(result_df, expected)
    assert all(index_dir in file for file in result_df.inputFiles())


def test_index_is_reused_until_source_tables_change(spark, tmp_path):
    def write_company(company_id: str) -> str:
        rows = [{"cnpj_basico": company_id}]
        return write_registry(tmp_path, empresas=rows, estabelecimentos=rows)

    source = write_company("1")
    first, second = (indexed_search(spark, source, Filters()) for _ in range(2))
    assert first.inputFiles() == second.inputFiles()
    assert_same_rows(second.select("cnpj_basico"), ["1"])
    assert_same_rows(
        indexed_search(spark, write_company("2"), Filters()).select("cnpj_basico"),
        ["2"],
    )


def test_indexed_search_prunes_division_partitions(spark, tmp_path):
    rows = [
        {"cnpj_basico": code, "cnae_fiscal_principal": code} for code in ("101", "451")
    ]
    source = write_registry(tmp_path, empresas=rows, estabelecimentos=rows)
    build_search_index(spark, source, source)
    (pruned_file,) = tmp_path.glob("search_index.parquet/division=45/*.parquet")
    # Deliberately corrupt the file so that any scan that opens it fails.
    pruned_file.write_bytes(b"not a table")
    result_df = indexed_search(spark, source, Filters(activities=["101"]), source)
    assert_same_rows(result_df.select("cnpj_basico"), [("101",)])
