"""Test physical plans for column pruning, predicate pushdown and shuffles."""

import re
from unittest.mock import patch

import pytest

from firmatlas import Filters, Registry
from firmatlas.plans import (
    dashboard,
    downloads,
    leads,
    markets,
    presets,
    prospects,
    saved_forms,
    search,
    serving,
)
from tests.support import append_part_file, temporary_settings


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        with temporary_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}
        ):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_scans_push_down_code_filters_and_prune_columns(spark, tiny_dir, plan_of):
    df = prospects.build_prospect_list(
        Registry(spark, tiny_dir), presets.SMALL_IN_SOUTHEAST
    )
    plan = plan_of(df.select(*prospects.LIST_COLUMNS))
    pushed_filters = " ".join(re.findall("PushedFilters: (.*), ReadSchema", plan))
    for column in (
        "cnae_fiscal_principal",
        "uf",
        "situacao_cadastral",
        "porte_empresa",
    ):
        assert re.search(rf"(In|EqualTo)\({column},", pushed_filters)
    assert "complemento" not in plan and "natureza_juridica" not in plan


def test_salting_preserves_pushdown_and_column_pruning(
    spark, tiny_dir, plan_of, as_if_large
):
    df = search.search_rows(Registry(spark, tiny_dir), Filters(states=["SP"]))
    plan = plan_of(df.select("uf"))
    assert "_salt" in plan and "EqualTo(uf,SP)" in plan
    assert "ReadSchema: struct<cnpj_basico:string,uf:string>" in plan


def test_aqe_splits_skewed_company_partition_in_salted_join(
    spark, tmp_path, plan_of, as_if_large
):
    for _ in range(4):
        append_part_file(
            tmp_path,
            "empresas",
            [{"cnpj_basico": "1", "razao_social": "copied"}] * 5000,
        )
    append_part_file(
        tmp_path, "estabelecimentos", [{"cnpj_basico": c} for c in "1" + "2" * 100]
    )
    skew_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, skew_settings):
        df = search.search_rows(Registry(spark, str(tmp_path)), Filters()).select(
            "razao_social"
        )
        assert len(df.collect()) == 20_000
    assert re.search(r"SortMergeJoin\(skew=true\).*_salt", plan_of(df))


def test_selective_name_search_avoids_shuffle(spark, small_dir, plan_of):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        plan = plan_of(search.search_by_pattern(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_dashboard_scans_establishments_once(spark, tiny_dir, plan_of):
    plan = plan_of(dashboard.dashboard_refresh(spark, tiny_dir))
    assert plan.count("estabelecimentos.parquet") == 1


def test_rankings_apply_limit_before_shuffle(spark, tiny_dir, plan_of):
    assert "TakeOrderedAndProject(limit=1000" in plan_of(
        search.search_capped(spark, tiny_dir)
    )
    per_city_plan = plan_of(leads.top_prospects_per_city(spark, tiny_dir))
    assert re.search("WindowGroupLimit .* Partial", per_city_plan)


@pytest.mark.parametrize(
    "job", [saved_forms.batch_searches, saved_forms.batch_prospect_lists]
)
def test_saved_forms_filter_before_join_and_limit_before_ranking(
    spark, small_dir, plan_of, job
):
    with (
        temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}),
        patch.object(saved_forms, "materialize", side_effect=InterruptedError) as mock,
        pytest.raises(InterruptedError),
    ):
        job(spark, small_dir)
    top_down_patterns = [
        r"hashpartitioning\(filter_id\S* _shard[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial",
        r"Exchange hashpartitioning\(cnpj_basico",
        r"BroadcastHashJoin[^\n]*(LeftSemi|ExistenceJoin)",
        r"FileScan[^\n]*cnae_fiscal_principal",
    ]
    assert re.search(
        "(?s)" + ".*".join(top_down_patterns), plan_of(mock.call_args.args[0])
    )


@pytest.mark.parametrize(
    "job",
    [
        dashboard.dashboard_refresh,
        downloads.link_manifest,
        markets.related_activities,
        prospects.prospect_list_metrics,
        search.fuzzy_name_search,
        serving.company_profile,
    ],
)
def test_plans_avoid_python_udfs_and_forced_broadcasts(
    spark, tiny_dir, plan_of, as_if_large, job
):
    operators = " ".join(
        re.findall(r"(?m)^[ :]*[+:]- (\w+)", plan_of(job(spark, tiny_dir)))
    )
    assert "FileScan" in operators
    assert not re.search("Python|Pandas|Arrow|Broadcast|Cartesian", operators)
