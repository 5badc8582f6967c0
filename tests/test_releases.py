"""Test release diffs, upserts and status history against plain Python references."""

from collections import defaultdict
from itertools import groupby, pairwise

import pytest

from firmatlas.plans import releases
from firmatlas.sources.schemas import COLUMNS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    landed,
    read_parquet_rows,
    write_registry,
    make_zip,
)

KIND = "estabelecimentos"


@pytest.fixture(scope="module")
def odd_releases(spark, tmp_path_factory) -> str:
    """Write releases with partly null keys, conflicting rows, swapped values and a history gap."""
    records = {
        "2025-11/a.zip": "1;1;;;new;02\n2;1;;;x;08\n2;1;;;y;02\n3;;;;n\n5;1;;;;02\n;1\n6;1;;;;02",
        "2025-10/a.zip": "1;1;;;;08\n1;1;;;;08\n2;1;;;x;02\n2;1;;;y;08\n4;1;;;gone;04\n;1;old",
        "2025-09/a.zip": "5;1;;;;02\n7;1;;;early;03",
    }
    files = {name: make_zip({"ESTAB": text}) for name, text in records.items()}
    files["2025-12/a.zip"] = make_zip({"ESTAB": "", "EMPRE": "1"})
    keys = [("1", "1"), ("3", None), ("5", "1"), ("8", "1"), ("8", "1"), ("8", None)]
    stored_rows = [
        {"cnpj_basico": a, "cnpj_ordem": b, "situacao_cadastral": "02"} for a, b in keys
    ]
    folder = tmp_path_factory.mktemp("releases")
    return write_registry(
        folder, landed_files=landed(files), estabelecimentos=stored_rows
    )


@pytest.fixture(params=["small_dir", "odd_releases", "empty_dir"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def versions_by_key(source: str) -> dict[tuple, dict[str, list[dict]]]:
    """Group rows by key and then by source, oldest source first."""
    landed_rows = brute_force.load_rows(read_parquet_rows(source, "landed_files"), KIND)
    versions = defaultdict(lambda: defaultdict(list))
    for row in read_parquet_rows(source, KIND) + sorted(
        landed_rows, key=lambda row: row["folder"]
    ):
        versions[row["cnpj_basico"], row["cnpj_ordem"]][
            row.pop("folder", "stored")
        ].append(row)
    return versions


def test_release_changes_compares_two_latest_releases(spark, source):
    versions = versions_by_key(source)
    folders = {folder for sources in versions.values() for folder in sources} - {
        "stored"
    }
    expected = []
    for key, sources in versions.items():
        old, new = (sources[folder] for folder in sorted(folders)[-2:])
        changed_columns = [
            c for c in COLUMNS[KIND] if {r[c] for r in old} != {r[c] for r in new}
        ]
        if changed_columns and None not in key:
            change_type = "added" if not old else "removed" if not new else "changed"
            expected.append(
                (*key, change_type, ",".join(changed_columns) if old and new else None)
            )
    assert_same_rows(releases.release_changes(spark, source), expected)


def test_first_release_marks_all_keys_as_added(spark, tmp_path):
    source = write_registry(
        tmp_path, landed_files=landed({"f/a.zip": make_zip({"ESTAB": "1;2"})})
    )
    assert_same_rows(
        releases.release_changes(spark, source), [("1", "2", "added", None)]
    )


def test_upsert_keeps_rows_from_latest_source_per_key(spark, source, tmp_path):
    latest_versions = [
        sources.popitem() for sources in versions_by_key(source).values()
    ]
    expected = [
        (*row.values(), origin) for origin, rows in latest_versions for row in rows
    ]
    assert_same_rows(releases.release_upsert(spark, source, str(tmp_path)), expected)


def test_upsert_is_idempotent(spark, odd_releases, tmp_path):
    upserted_rows = releases.release_upsert(spark, odd_releases).collect()
    merged_dir = write_registry(
        tmp_path,
        estabelecimentos=[row.asDict() for row in upserted_rows],
        landed_files=read_parquet_rows(odd_releases, "landed_files"),
    )
    assert_same_rows(releases.release_upsert(spark, merged_dir), upserted_rows)


def test_upsert_rejects_source_as_target(spark, odd_releases):
    with pytest.raises(ValueError, match="must differ"):
        releases.release_upsert(spark, odd_releases, f"file:{odd_releases}/")


def test_status_history_periods_are_contiguous(spark, source):
    expected = []
    for key, sources in versions_by_key(source).items():
        statuses = {
            origin: min(non_null)
            for origin, rows in sources.items()
            if (non_null := {row["situacao_cadastral"] for row in rows} - {None})
            and None not in key
        }
        starts = [next(origins) for _, origins in groupby(statuses, key=statuses.get)]
        for start, end in pairwise([*starts, None]):
            expected.append((*key, start, end, statuses[start]))
    assert_same_rows(releases.status_history(spark, source), expected)
