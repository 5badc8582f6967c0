"""Test that streaming results are unaffected by arrival order, batch size and failure recovery."""

from collections import Counter, defaultdict
from collections.abc import Callable
from pathlib import Path
from shutil import copyfile
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from firmatlas.streaming import arrivals, monitors, monitors_sql, runner, upserts
from tests import brute_force
from tests.support import (
    FIXED_TIMESTAMP,
    append_part_file,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    landed,
    read_parquet_rows,
    temporary_settings,
    make_zip,
)


def stopping_before_the_commit(stream, handle, *arguments, **options) -> None:
    def handle_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        handle(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    runner.catch_up(stream, handle_then_fail, *arguments, **options)


def run_in_micro_batches(
    spark, job: Callable, folder: Path, table: str, rows: list
) -> DataFrame:
    """Run the job with the later half of the rows arriving first, and replay the second batch."""
    source = str(folder)
    target = str(folder / "target")
    append_part_file(folder, table, rows[len(rows) // 2 :])
    job(spark, source, target)
    append_part_file(folder, table, rows[: len(rows) // 2])
    with (
        patch(f"{job.__module__}.catch_up", stopping_before_the_commit),
        pytest.raises(StreamingQueryException, match="stopped by the test"),
    ):
        job(spark, source, target)
    append_part_file(folder, table, [])
    job(spark, source, target, files_per_batch=1)
    return job(spark, source, target)


def test_archives_are_ingested_exactly_once(spark, tiny_dir, tmp_path):
    files = read_parquet_rows(tiny_dir, "landed_files")
    report = run_in_micro_batches(
        spark, arrivals.stream_ingest, tmp_path, "landed_files", files
    )
    expected = defaultdict(Counter)
    for member in brute_force.list_known_members(files):
        counts = {
            "files": 1,
            "records": len(member.accepted),
            "rejected": len(member.rejected),
        }
        expected[member.file["folder"], member.kind].update(counts)
    assert_same_rows(
        report, [(*group, *counts.values()) for group, counts in expected.items()]
    )
    partners = spark.read.parquet(f"{tmp_path}/target/socios.parquet").drop("batch")
    assert_same_rows(
        partners, [row.values() for row in brute_force.load_rows(files, "socios")]
    )


def test_late_arriving_release_does_not_overwrite_newer_status(
    spark, tiny_dir, tmp_path
):
    files = read_parquet_rows(tiny_dir, "landed_files")
    job = arrivals.stream_latest_status
    statuses = defaultdict(lambda: defaultdict(list))
    for row in brute_force.load_rows(files, "estabelecimentos"):
        *key, status = row["cnpj_basico"], row["cnpj_ordem"], row["situacao_cadastral"]
        if all(key) and status:
            statuses[*key][row["folder"]].append(status)
    expected = [(*key, max(s), min(s[max(s)]), min(s)) for key, s in statuses.items()]
    assert_same_rows(
        run_in_micro_batches(spark, job, tmp_path, "landed_files", files), expected
    )


def test_streams_zip_files_from_directory(spark, tmp_path, caplog):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/empty.zip").touch()
    archives = [
        ("2025-11/a.zip", "08"),
        ("2025-10/a.zip", "01"),
        ("2025-11/b.zip", "02"),
    ]
    for name, status in archives:
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(make_zip({"ESTAB": f"1;2;;;;{status}"}))
        status_df = arrivals.stream_latest_status(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
    assert_same_rows(status_df, [("1", "2", "2025-11", "02", "2025-10")])
    assert "in/empty.zip: a stream sees no empty file" in caplog.text


def test_small_batch_writes_only_upserted_keys(spark, tmp_path):
    def ingest_archive(name: str, company_ids: range) -> DataFrame:
        records = "".join(f"{company_id};1;;;;02\n" for company_id in company_ids)
        append_part_file(
            tmp_path, "landed_files", landed({name: make_zip({"ESTAB": records})})
        )
        return arrivals.stream_latest_status(spark, str(tmp_path), f"{tmp_path}/out")

    ingest_archive("2025-10/a.zip", range(2000))
    before = get_file_mtimes(tmp_path / "out")
    assert ingest_archive("2025-11/a.zip", range(1950, 2050)).count() == 2050
    after = get_file_mtimes(tmp_path / "out")
    assert before.items() < after.items()
    assert (
        sum(pq.read_metadata(file).num_rows for file in after.keys() - before.keys())
        == 100
    )


def test_upserts_compact_by_level_and_are_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "FAN_IN", 2)
    table = upserts.MergeOnReadTable(
        str(tmp_path),
        "id bigint, n bigint",
        lambda df: df.groupBy("id").sum("n").toDF("id", "n"),
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 5, 6):
        keys_df = spark.range(batch_id + 1, numPartitions=1)
        table.upsert(keys_df.selectExpr("id", "1L AS n"), batch_id)
    assert_same_rows(table.read(spark), [(key, 7 - key) for key in range(7)])
    assert len(list(tmp_path.glob("level-*"))) == 3


def test_link_watch_counts_each_page_once_per_link(spark, small_dir, tmp_path):
    pages = read_parquet_rows(small_dir, "listing_pages")
    times = defaultdict(list)
    for page in pages:
        for href in set(brute_force.extract_file_links(page["html"])):
            times[page["folder"], href].append(
                page["fetched_at"].astimezone().replace(tzinfo=None)
            )
    links = run_in_micro_batches(
        spark, arrivals.stream_link_watch, tmp_path, "listing_pages", pages
    )
    assert_same_rows(
        links, [(*link, min(t), max(t), len(t)) for link, t in times.items()]
    )


@pytest.mark.parametrize(
    ("job", "sql", "times_arriving"),
    [
        (monitors.stream_dashboard, monitors_sql.STREAM_DASHBOARD, 1),
        (monitors.stream_prospect_alerts, monitors_sql.STREAM_PROSPECT_ALERTS, 2),
    ],
    ids=["dashboard", "alerts"],
)
def test_streaming_monitors_match_batch_results(
    spark, tiny_dir, tmp_path, job, sql, times_arriving
):
    for name in ("cnaes", "empresas", "saved_filters"):
        copyfile(f"{tiny_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    rows = read_parquet_rows(tiny_dir, "estabelecimentos")
    rows += rows[:200] * (times_arriving - 1)
    result_df = run_in_micro_batches(spark, job, tmp_path, "estabelecimentos", rows)
    assert_matches_sql(result_df, sql, tiny_dir)


def test_alerts_are_deduplicated_per_form_and_establishment(spark, tmp_path):
    form = {"form": "prospect", "submitted_at": FIXED_TIMESTAMP, "limite": 100}
    forms = [
        form | {"filter_id": 1, "cnaes": ["2"]},
        form | {"filter_id": 2, "cnaes": ["1", "2"]},
    ]
    append_part_file(tmp_path, "saved_filters", forms)
    append_part_file(
        tmp_path, "empresas", [{"cnpj_basico": str(number)} for number in range(20_000)]
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        for activity in "12":
            null_branch_row = {"cnpj_basico": "7", "cnae_fiscal_principal": activity}
            append_part_file(tmp_path, "estabelecimentos", [null_branch_row] * 2)
            alerts = monitors.stream_prospect_alerts(
                spark, str(tmp_path), f"{tmp_path}/out"
            )
    assert_same_rows(alerts, [(2, "7", None), (1, "7", None)])


def test_alert_deduplication_state_survives_restart_without_reading_sink(
    spark, tmp_path
):
    form = {
        "filter_id": 1,
        "form": "prospect",
        "submitted_at": FIXED_TIMESTAMP,
        "limite": 100,
    }
    rows = [
        {"cnpj_basico": company_id, "cnae_fiscal_principal": "1"} for company_id in "78"
    ]
    append_part_file(tmp_path, "saved_filters", [form | {"cnaes": ["1"]}])
    append_part_file(tmp_path, "empresas", rows)
    append_part_file(tmp_path, "estabelecimentos", rows[:1])
    monitors.stream_prospect_alerts(spark, str(tmp_path), f"{tmp_path}/out")
    for file in get_file_mtimes(tmp_path / "out"):
        # Deliberately corrupt the output files so that any batch that opens them fails.
        file.write_bytes(b"not a table")

    def interrupt_second_stream(stream, handle, *arguments, **options) -> None:
        run = (
            stopping_before_the_commit
            if "filter_id" in stream.columns
            else runner.catch_up
        )
        run(stream, handle, *arguments, **options)

    append_part_file(tmp_path, "estabelecimentos", rows)
    with (
        patch.object(monitors, "catch_up", interrupt_second_stream),
        pytest.raises(StreamingQueryException, match="stopped by the test"),
    ):
        monitors.stream_prospect_alerts(spark, str(tmp_path), f"{tmp_path}/out")
    monitors.stream_prospect_alerts(spark, str(tmp_path), f"{tmp_path}/out")
    new_alerts = pq.read_table(f"{tmp_path}/out/alerts.parquet/batch=1")
    assert new_alerts["cnpj_basico"].to_pylist() == ["8"]


def test_alert_state_store_uses_configured_shuffle_partitions(
    spark, tiny_dir, tmp_path
):
    n_partitions = spark.sparkContext.defaultParallelism + 1
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
        monitors.stream_prospect_alerts(spark, tiny_dir, str(tmp_path))
    assert len(list(tmp_path.glob("**/state/0/[0-9]*"))) == n_partitions
