"""Test registry tables, file exports and shared scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmatlas import Registry
from firmatlas.plans import dashboard, search
from firmatlas.sources.exports import read_csv_records, write_csv
from firmatlas.sources.registry import UnreadableTableError
from firmatlas.sources.workbooks import write_workbooks
from firmatlas.workspace import (
    ScratchSpace,
    materialize,
    scratch_folder,
    get_shared_folder,
)
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    list_scratch_tables,
    read_sheet_rows,
    temporary_settings,
    write_registry,
)

# Synthetic test data: values that often fail to round-trip through file formats.
EDGE_CASE_VALUES = [
    "007",
    " é ",
    "a;b",
    'say "x"',
    "l\nf",
    "cr\r",
    "\\",
    "#",
    "=1+1",
    '\0"\0\x85',
    None,
]


@pytest.fixture
def tricky_rows(spark):
    rows = [(text, "<&> _x0041_") for text in EDGE_CASE_VALUES]
    return spark.createDataFrame(rows, "`a&b` string, markup string").coalesce(1)


def test_csv_preserves_values_with_minimal_quoting(spark, tricky_rows, tmp_path):
    write_csv(tricky_rows, str(tmp_path))
    assert [row["a&b"] for row in read_csv_rows(tmp_path)] == [
        text or "" for text in EDGE_CASE_VALUES
    ]
    records = [row.record for row in read_csv_records(spark, str(tmp_path)).collect()]
    needs_quotes = [bool(set(text or "") & set(';"\r\n')) for text in EDGE_CASE_VALUES]
    assert [record.startswith('"') for record in records] == needs_quotes


def test_multiline_csv_records_round_trip_with_small_batch_and_split_sizes(
    spark, tmp_path
):
    texts = [f"{number}" + '\n"' * (number % 5) for number in range(60)]
    df = spark.createDataFrame(texts, "string").coalesce(2)
    write_csv(df, str(tmp_path), records_per_file=None)
    small_batch_settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
        "spark.sql.files.maxPartitionBytes": 16,
    }
    with temporary_settings(spark, small_batch_settings):
        records = read_csv_records(spark, str(tmp_path))
    quoted = [
        '"' + text.replace('"', '""') + '"' if '"' in text else text for text in texts
    ]
    assert_same_rows(records, zip(quoted))
    assert len(list(tmp_path.glob("part-*"))) == 2


def test_workbooks_preserve_values_and_overwrite_previous_export(tricky_rows, tmp_path):
    write_workbooks(tricky_rows, str(tmp_path), rows_per_workbook=1)
    manifest_df = write_workbooks(tricky_rows, str(tmp_path), rows_per_workbook=4)

    sheets = {
        file.name: read_sheet_rows(file) for file in sorted(tmp_path.glob("*.xlsx"))
    }
    assert [sheet[0] for sheet in sheets.values()] == [tricky_rows.columns] * 3
    assert_same_rows(
        [row for sheet in sheets.values() for row in sheet[1:]], tricky_rows
    )
    assert_same_rows(
        manifest_df, [(name, len(sheet) - 1) for name, sheet in sheets.items()]
    )


def test_dashboard_reports_all_unreadable_tables(spark, tmp_path):
    (tmp_path / "empresas.parquet").write_bytes(b"not a table")
    pq.write_table(pa.table({"codigo": ["1"]}), tmp_path / "cnaes.parquet")
    pattern = "(?s)Cannot read empresas.*Cannot read estabelecimentos.*cnaes lacks .* descricao"
    with pytest.raises(UnreadableTableError, match=pattern):
        dashboard.dashboard_refresh(spark, str(tmp_path))


def test_city_options_detect_alternate_schema_and_filter_by_state(spark, tmp_path):
    source = write_registry(tmp_path)
    cities = {
        "SG_UF": ["SP", "BA"],
        "Nome": ["\xa0Alta ", "Baixa"],
        "COD_MUNICIPIO": [1234, 5678],
    }
    pq.write_table(pa.table(cities), tmp_path / "municipios.parquet")
    assert_same_rows(
        search.filter_options(spark, source), [("municipio", "1234", "1234 - Alta")]
    )
    assert search.filter_options(spark, source, states=()).count() == 2

    pq.write_table(pa.table({"x": ["1"]}), tmp_path / "municipios.parquet")
    with pytest.raises(UnreadableTableError, match="no code or no name"):
        search.filter_options(spark, source)


def test_registry_views_support_sql_queries(spark, tmp_path):
    session = spark.newSession()
    source = write_registry(tmp_path, cnaes=[{"codigo": "01", "descricao": "Farming"}])
    Registry(session, source).create_views()
    result_df = session.sql(
        "SELECT descricao FROM cnaes WHERE codigo = :code", {"code": "01"}
    )
    assert_same_rows(result_df, [("Farming",)])
    assert session.catalog.isCached("cnaes") and not session.catalog.isCached(
        "empresas"
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_scratch_folder_is_deleted_on_error(spark):
    with pytest.raises(InterruptedError), scratch_folder(spark) as folder:
        spark.range(3).write.parquet(folder)
        raise InterruptedError
    assert not Path(folder).exists()


def test_scratch_table_is_deleted_on_replace_or_context_exit(spark):
    tables_before = list_scratch_tables(spark)
    with ScratchSpace(spark) as scratch:
        original_df = scratch.table(spark.range(3))
        replacement_df = scratch.replace(original_df, original_df.filter("id > 0"))
        assert (
            replacement_df.count() == 2
            and len(list_scratch_tables(spark) - tables_before) == 1
        )
    assert list_scratch_tables(spark) == tables_before
