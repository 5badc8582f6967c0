"""Tests that jobs tolerate executor loss and executors without this package installed."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from firmatlas.functions import signatures
from firmatlas.operators.joins import join_company
from firmatlas.plans import ownership, serving
from firmatlas.session import clone_session
from firmatlas.sources import csv_lines, portal, unzip, workbooks
from firmatlas.workspace import materialize
from tests.support import assert_same_rows, losing_shuffle_output, temporary_settings


def test_task_functions_unpickle_without_package_installed(tmp_path):
    functions = [
        unzip.list_members,
        unzip.cut_into_blocks,
        csv_lines.join_into_records,
        signatures._compute_signatures,
        portal._fetch_all,
        workbooks._write_partition_workbooks,
    ]
    script = "import pickle, sys; sys.modules['firmatlas'] = None; pickle.load(sys.stdin.buffer)"
    serialized = cloudpickle.dumps(functions)
    subprocess.run(
        [sys.executable, "-c", script], input=serialized, cwd=tmp_path, check=True
    )


def test_salted_join_partitioning_is_deterministic(spark, as_if_large):
    branches_df = materialize(spark.range(5000).withColumn("cnpj_basico", F.lit("7")))
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_company(
            branches_df, branches_df.select("cnpj_basico").distinct()
        )
        first, second = (
            dict(joined_df.select("id", F.spark_partition_id()).collect()) for _ in "12"
        )
    assert first == second and len(set(first.values())) > 1


@pytest.mark.parametrize(
    "job", [ownership.ownership_groups, serving.curated_establishments]
)
def test_job_returns_same_rows_after_shuffle_output_loss(
    spark, tiny_dir, as_if_large, job
):
    expected = job(spark, tiny_dir).collect()
    with losing_shuffle_output(spark):
        assert_same_rows(job(spark, tiny_dir), expected)


def test_clone_session_does_not_modify_original_session(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    timezone_key = "spark.sql.session.timeZone"
    assert (
        SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
        is spark
    )
    with temporary_settings(spark, {timezone_key: "America/Manaus"}):
        clone = clone_session(spark, {partitions_key: "3"})
    assert (clone.conf.get(partitions_key), clone.conf.get(timezone_key)) == (
        "3",
        "America/Manaus",
    )
    assert (
        spark.conf.get(partitions_key) == "8"
        and SparkSession.getActiveSession() is spark
    )
