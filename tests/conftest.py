import os
import random
from pathlib import Path

import pytest

from firmatlas import build_session
from firmatlas.sources.schemas import KINDS
from tests.support import read_parquet_rows, treated_as_large, write_registry

# Synthetic values that cover the edge cases of every field parsing rule.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t",
    "\xa0",
    " x\0 ",
    'a;"b"\r\nc\\',
    "#1",
    "0",
    "12345678901234567",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_registry(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_dir(spark, small_dir, tmp_path_factory) -> str:
    """The small registry with corrupt values, conflicting versions and a heavily duplicated row."""
    rng = random.Random(7)

    def corrupt_row(row: dict, probability: float) -> dict:
        _key, *value_columns = row
        return row | {
            name: rng.choice(EDGE_CASE_TEXTS)
            for name in value_columns
            if rng.random() < probability
        }

    tables = {}
    for name in sorted(set(KINDS) - {"paises"}):
        rows = read_parquet_rows(small_dir, name)
        conflicting_rows = [
            corrupt_row(row, 0.3) for row in rng.sample(rows, len(rows) // 5)
        ]
        tables[name] = (
            [corrupt_row(row, 0.03) for row in rows] + conflicting_rows + rows[:1] * 40
        )
    required_fields = ("filter_id", "form", "submitted_at", "limite")
    tables["saved_filters"] = [
        {
            field: form[field]
            for field in form
            if field in required_fields or rng.random() > 0.2
        }
        for form in read_parquet_rows(small_dir, "saved_filters")
    ]
    return write_registry(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture
def as_if_large(spark):
    with treated_as_large(spark):
        yield
