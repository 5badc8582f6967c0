"""Tests for ingestion and load reports, checked against the standard library's ZIP and CSV readers."""

import io
import random
import zipfile
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmatlas.plans import ingest, load_reports
from firmatlas.sources import archives, records, unzip
from firmatlas.sources.schemas import LOOKUP_TABLES, COLUMNS, KINDS, NULL_MARKERS
from firmatlas.workspace import get_shared_folder
from tests import brute_force
from tests.support import (
    assert_same_rows,
    landed,
    read_parquet_rows,
    temporary_settings,
    write_registry,
    make_zip,
)

# Synthetic data: deliberately malformed records and corrupt downloads.
EDGE_CASE_COMPANIES_CSV = (
    '"1";"too";"wide";"";"";"";"";\r\n'
    '"2";"a;b";"c""d";"line\nfeed";"cr\r\nlf";"back\\";" açã\x85 "\r\n'
    "\n\r\n"
    '3;NA;"N/A";Null; NULL;;""\n'
    '4;5" PIPE;x\n'
    '#5;"""";""";"""\n'
    '""\n'
    " \n"
    '"6";"short"\n'
    '"6";"short"'
)
EDGE_CASE_FILES = {
    "2025-10/a.zip": make_zip(
        {"x/": "", "x/K.EMPRECSV": EDGE_CASE_COMPANIES_CSV, "LEIAME": "a;b;c\n"}
    ),
    "2025-10/b.zip": make_zip(
        {"empre/K.ESTABC": "1;0001\n", "cnae_socio": "", "P.PAISCSV": "1;2;3"}
    ),
    "2025-10/none.zip": make_zip({}),
    "2025-11/cut.zip": make_zip({"K.EMPRECSV": "7;cut off\n"})[:-30],
    "2025-11/page.zip": b"<html>Not found</html>",
    "2025-11/empty.zip": b"",
    "2025-11/upper.ZIP": make_zip({"K.EMPRECSV": "8;ignored\n"}),
}


def random_records(count: int) -> str:
    rng = random.Random(3)

    def generate_field() -> str:
        value = "".join(rng.choices([*'";\n\r\\ \t\0#é,', "NA"], k=rng.randrange(4)))
        is_unquoted = not set(value) & set('";\n\r') and rng.random() < 0.5
        return value if is_unquoted else '"' + value.replace('"', '""') + '"'

    records = (
        ";".join(generate_field() for _ in range(rng.randrange(10)))
        for _ in range(count)
    )
    return "".join(record + rng.choice(["\n", "\r\n"]) for record in records)


@pytest.fixture(scope="module")
def odd_downloads(spark, tmp_path_factory) -> str:
    files = EDGE_CASE_FILES | {
        "2025-11/noise.zip": make_zip({"SIMPLES": random_records(3000)})
    }
    return write_registry(
        tmp_path_factory.mktemp("downloads"), landed_files=landed(files)
    )


@pytest.fixture(scope="module", params=["small_dir", "odd_downloads", "empty_dir"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def files(source) -> list[dict]:
    return read_parquet_rows(source, "landed_files")


def values(rows: list[dict]) -> list:
    return [row.values() for row in rows]


def test_full_ingest_writes_and_reports_every_table(spark, source, files, tmp_path):
    report_df = ingest.registry_ingest(spark, source, str(tmp_path))
    expected = defaultdict(Counter)
    for member in brute_force.list_known_members(files):
        counts = {
            "files": 1,
            "records": len(member.accepted),
            "rejected": len(member.rejected),
        }
        expected[member.kind].update(counts)
    assert_same_rows(
        report_df.drop("size_mb"),
        [(kind, *totals.values()) for kind, totals in expected.items()],
    )
    for kind in expected:
        written_rows = read_parquet_rows(tmp_path, kind)
        assert_same_rows(
            values(written_rows), values(brute_force.load_rows(files, kind))
        )


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (ingest.ingest_companies, "empresas"),
        (ingest.ingest_establishments, "estabelecimentos"),
        (ingest.ingest_partners, "socios"),
        (ingest.ingest_tax_regimes, "simples"),
    ],
)
def test_single_table_ingest_matches_reference(spark, source, files, job, kind):
    df = job(spark, source)
    assert df.columns == ["folder", *COLUMNS[kind]]
    assert_same_rows(df, values(brute_force.load_rows(files, kind)))


def test_lookup_table_ingest_preserves_duplicates(spark, source, files):
    expected = [
        (row["folder"], kind, row["codigo"], row["descricao"])
        for kind in LOOKUP_TABLES
        for row in brute_force.load_rows(files, kind)
    ]
    assert_same_rows(ingest.ingest_code_lists(spark, source), expected)


def test_quarantine_reports_text_and_position_of_records_with_extra_fields(
    spark, source, files
):
    expected = [
        (member.file["file_id"], member.name, member.kind, record_no, len(fields), text)
        for member in brute_force.list_known_members(files)
        for record_no, text, fields in member.rejected
    ]
    assert_same_rows(load_reports.ingest_quarantine(spark, source), expected)


def test_null_report_counts_every_field(spark, source, files):
    counts_by_column = defaultdict(lambda: [0, 0, 0, 0])
    for member in brute_force.list_known_members(files):
        for record in member.accepted:
            for column, field in zip(COLUMNS[member.kind], record.fields + [None] * 30):
                conditions = [field is None, field == "", field in NULL_MARKERS, True]
                counts_by_column[member.kind, column][conditions.index(True)] += 1
    expected = [(*column, *counts) for column, counts in counts_by_column.items()]
    assert_same_rows(load_reports.ingest_null_report(spark, source), expected)


def test_archive_reports_cover_every_file_and_member(spark, source, files):
    def build_expected_row(file: dict) -> tuple:
        sizes = [len(member.content) for member in brute_force.iter_members([file])]
        skip_status = "unreadable" if file["file_name"].endswith(".zip") else "ignored"
        is_valid = brute_force.is_archive(file)
        status, *metrics = (
            ("ok", len(sizes), sum(sizes)) if is_valid else (skip_status, None, None)
        )
        file_info = file["file_id"], file["folder"], file["file_name"]
        return *file_info, status, len(file["content"]), *metrics

    members = brute_force.iter_members(files)
    inventory = [(m.file["file_id"], m.name, m.kind, len(m.content)) for m in members]
    assert_same_rows(
        load_reports.archive_check(spark, source), map(build_expected_row, files)
    )
    assert_same_rows(load_reports.archive_inventory(spark, source), inventory)


def test_rerun_overwrites_output_and_cleans_up_staging_files(
    spark, odd_downloads, tmp_path, caplog
):
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    ingest.registry_ingest(spark, odd_downloads, str(tmp_path))
    ingest.registry_ingest(spark, odd_downloads, str(tmp_path), markers=["N/A"])

    companies = read_parquet_rows(tmp_path, "empresas")
    assert len(companies) == 8
    assert ("NA", None) in {
        (row["razao_social"], row["natureza_juridica"]) for row in companies
    }
    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before
    assert "3 unreadable archives and 1 unknown members" in caplog.text
    assert f"{tmp_path}/members.parquet" in caplog.text
    skipped = [row for row in read_parquet_rows(tmp_path, "members") if row["fault"]]
    names = {row["member"] or row["file_name"] for row in skipped}
    assert names == {"LEIAME", "cut.zip", "page.zip", "empty.zip"}

    part_files = list((tmp_path / "empresas.parquet").glob("part-*"))
    assert (
        pq.read_metadata(part_files[0]).row_group(0).column(0).compression == "SNAPPY"
    )
    report_df = ingest.table_report(spark, str(tmp_path)).filter("kind = 'empresas'")
    size_mb = sum(path.stat().st_size for path in part_files) / 2**20
    assert_same_rows(report_df, [("empresas", len(part_files), 8, size_mb, None)])


def read_blocks_in_single_task(contents: dict[str, bytes]) -> list[dict]:
    batches = [pa.RecordBatch.from_pylist(landed(contents))]
    blocks = unzip.cut_into_blocks(batches, archives.ALL_MEMBERS, unzip.BLOCK_BYTES)
    return [row for batch in blocks for row in batch.to_pylist()]


def test_every_skipped_file_is_logged_with_its_reason(caplog):
    contents = {f"f/page{i}.zip": b"<html>" for i in range(50)}
    read_blocks_in_single_task(
        contents | {"f/a.zip": make_zip({f"notes{i}": "" for i in range(50)})}
    )
    for i in range(50):
        assert f"f/page{i}.zip: File is not a zip file" in caplog.text
        assert f"f/a.zip/notes{i}: its name fits no table" in caplog.text


def test_members_are_decompressed_once_for_ingest_and_never_for_inventory():
    contents = {"f/a.zip": make_zip({"EMPRE": "1;x\n" * (10 << 20), "LEIAME": "x"})}
    batches = [pa.RecordBatch.from_pylist(landed(contents))]
    zip_class = zipfile.ZipFile
    with patch.object(
        zip_class, "open", autospec=True, side_effect=zip_class.open
    ) as open_spy:
        (inventory,) = unzip.list_members(batches, verify=False)
        assert len(inventory["entries"][0]) == 2 and open_spy.call_count == 0
        assert (
            sum(len(row["block"] or "") for row in read_blocks_in_single_task(contents))
            == 40 << 20
        )
        assert open_spy.call_count == 2


def test_unclosed_quote_is_reported_instead_of_consuming_rest_of_member(
    spark, tmp_path
):
    # Synthetic data: an unclosed quote after more than one block of valid records.
    malformed_csv = "1;sound\n" * 20_000 + '2;"open\n' + "3;swallowed\n" * 2_000_000
    contents = {
        "f/runaway.zip": make_zip({"EMPRE": malformed_csv}),
        "f/b.zip": make_zip({"EMPRE": "4;kept"}),
    }
    assert (
        max(len(row["block"] or "") for row in read_blocks_in_single_task(contents))
        < 1 << 20
    )

    source = write_registry(tmp_path, landed_files=landed(contents))
    ingest.registry_ingest(spark, source, f"{source}/out")
    assert [
        row["razao_social"] for row in read_parquet_rows(f"{source}/out", "empresas")
    ] == ["kept"]
    errors = {
        row["file_name"]: row["fault"]
        for row in read_parquet_rows(f"{source}/out", "members")
    }
    assert "a record does not end" in errors["runaway.zip"] and errors["b.zip"] is None


def test_table_report_lists_empty_and_corrupt_tables(spark, tmp_path):
    source = write_registry(tmp_path, cnaes=[{"codigo": "1"}] * 3)
    # Synthetic data: a table that is not valid Parquet.
    (tmp_path / "socios.parquet").write_bytes(b"not a table")
    (tmp_path / "paises.parquet").unlink()
    report = {row.kind: row for row in ingest.table_report(spark, source).collect()}
    expected = dict.fromkeys(set(KINDS) - {"paises"}, 0) | {"cnaes": 3, "socios": None}
    assert {kind: row.records for kind, row in report.items()} == expected
    assert [kind for kind, row in report.items() if row.fault] == ["socios"]
    assert (report["socios"].files, report["socios"].size_mb) == (1, 11 / 2**20)


def test_directory_source_includes_empty_and_underscore_prefixed_files(spark, tmp_path):
    contents = {"ok.zip": make_zip({"EMPRE": "1"}), "_x.zip": make_zip({"EMPRE": "2"})}
    contents["empty.zip"] = b""
    for name, content in (
        contents | {"_SUCCESS": b"", ".draft-1.zip": b"half"}
    ).items():
        (tmp_path / name).write_bytes(content)
    status_df = load_reports.archive_check(spark, str(tmp_path)).select(
        "file_name", "status"
    )
    assert_same_rows(
        status_df, [("ok.zip", "ok"), ("_x.zip", "ok"), ("empty.zip", "unreadable")]
    )
    assert_same_rows(
        ingest.ingest_companies(spark, str(tmp_path)).select("cnpj_basico"), "12"
    )


@pytest.mark.parametrize("largest_inline", [0, archives.LARGEST_INLINE_FILE])
def test_directory_source_matches_landed_files_table(
    spark, tmp_path, monkeypatch, largest_inline
):
    monkeypatch.setattr(archives, "LARGEST_INLINE_FILE", largest_inline)
    folder = tmp_path / "open data"
    for name, content in EDGE_CASE_FILES.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    expected = brute_force.load_rows(landed(EDGE_CASE_FILES), "empresas")
    assert_same_rows(ingest.ingest_companies(spark, str(folder)), values(expected))


def test_archive_with_corrupt_member_is_skipped_entirely(spark, tmp_path):
    # Synthetic data: flip one bit in the second member.
    corrupt_zip = bytearray(
        make_zip({"1.EMPRECSV": "1;sound\n", "2.EMPRECSV": random_records(500)})
    )
    corrupt_zip[len(corrupt_zip) // 2] ^= 1
    contents = {
        "f/damaged.zip": bytes(corrupt_zip),
        "f/sound.zip": make_zip({"EMPRE": "2;kept"}),
    }
    source = write_registry(tmp_path, landed_files=landed(contents))
    assert_same_rows(
        ingest.ingest_companies(spark, source).select("razao_social"), [("kept",)]
    )
    status_df = load_reports.archive_check(spark, source).select("file_name", "status")
    assert_same_rows(status_df, [("damaged.zip", "unreadable"), ("sound.zip", "ok")])


@pytest.mark.parametrize("in_row", [True, False], ids=["in a row", "on storage"])
def test_single_byte_corruption_never_fails_ingest_or_alters_records(tmp_path, in_row):
    with patch("zipfile.ZIP64_LIMIT", 1):
        valid_zip = make_zip({"é/EMPRE": "1;first"})
    # Synthetic data: replace each byte in turn with each of four values.
    corrupt_zips = [
        valid_zip[:offset] + bytes([value]) + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
        for value in (0, 127, 255, valid_zip[offset] ^ 8)
    ]
    files = landed({f"f/{i}.zip": content for i, content in enumerate(corrupt_zips)})
    for file in [] if in_row else files:
        (tmp_path / file["file_name"]).write_bytes(file["content"])
        file |= {"content": None, "location": str(tmp_path / file["file_name"])}
    batches = unzip.cut_into_blocks([pa.RecordBatch.from_pylist(files)], KINDS, 64)
    assert {row["block"] for batch in batches for row in batch.to_pylist()} == {
        b"1;first",
        None,
    }


def test_large_member_is_parsed_across_multiple_partitions(spark, tmp_path):
    text = random_records(4000)
    source = write_registry(
        tmp_path, landed_files=landed({"f/a.zip": make_zip({"CNAE": text})})
    )
    blocks_df = archives.read_archive_blocks(
        archives.read_landed(spark, source), KINDS, block_bytes=512
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        rows = (
            records.explode_records(blocks_df)
            .select("record", F.spark_partition_id())
            .collect()
        )
    expected = brute_force.parse_records(text.encode("latin-1"))
    assert Counter(row[0] for row in rows) == Counter(
        record.text for record in expected
    )
    assert max(Counter(row[1] for row in rows).values()) < len(rows) / 4

    with patch.object(records, "BLOCKS_PER_RUN", 7):
        rejected_df = records.get_rejected_records(records.split_blocks(blocks_df))
    rejected_df = rejected_df.select("record_no", "record")
    assert_same_rows(
        rejected_df, [record[:2] for record in expected if len(record.fields) > 2]
    )


def test_staged_member_is_read_across_multiple_partitions(spark, tmp_path):
    text = random.Random(4).randbytes(12 << 20).hex("\n", 40)
    source = write_registry(
        tmp_path, landed_files=landed({"f/a.zip": make_zip({"CNAE": text})})
    )
    with archives.staged_blocks(
        archives.read_landed(spark, source), KINDS
    ) as blocks_df:
        partition_sizes = dict(
            records.explode_records(blocks_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        len(partition_sizes) >= 3
        and sum(partition_sizes.values()) == text.count("\n") + 1
    )


@settings(max_examples=2000, database=None, deadline=None)
@given(
    st.lists(st.sampled_from(['"', '"', ";", "\n", "\r\n", "é", 'é";']), min_size=1),
    st.integers(1, 19),
    st.integers(0, 19),
)
def test_records_are_independent_of_block_boundaries(tokens, block_bytes, tail_bytes):
    content = ("".join(tokens) * 3).encode("latin-1")
    with patch.object(unzip, "TAIL_BYTES", tail_bytes):
        blocks = list(unzip.read_blocks(io.BytesIO(content), block_bytes))
    actual = [
        record.text for block in blocks for record in brute_force.parse_records(block)
    ]
    assert b"".join(blocks) == content
    assert actual == [record.text for record in brute_force.parse_records(content)]


def test_record_splitting_matches_csv_reader_on_malformed_quotes(spark, tmp_path):
    rng = random.Random(5)
    tokens = ['"', '"', ";", "\n", "\r\n", "é", "\x85"]
    member_contents = {
        f"CNAE{n}": "".join(rng.choices(tokens, k=n % 25)) + "z" for n in range(2000)
    }
    files = landed({"f/a.zip": make_zip(member_contents)})
    landed_df = archives.read_landed(
        spark, write_registry(tmp_path, landed_files=files)
    )
    actual_df = records.explode_records(
        archives.read_archive_blocks(landed_df, KINDS, block_bytes=4)
    )
    expected = [
        (member.name, record.text)
        for member in brute_force.iter_members(files)
        for record in brute_force.parse_records(member.content)
    ]
    assert_same_rows(actual_df.select("member", "record"), expected)
