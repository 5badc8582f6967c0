"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from firmatlas.cli import build_parser, main
from firmatlas.jobs import JOBS
from tests.support import read_csv_rows, read_parquet_rows


def test_every_job_is_documented_in_help_and_readme(capsys):
    parser = build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    help_text = parser.format_help()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "source_dir" in capsys.readouterr().out
        assert name in help_text and f"`{name}`" in readme


def test_options_are_parsed_to_parameter_types():
    options = build_parser().parse_args(
        "new_openings_leads in --as-of 2024-02-29 --days 7".split()
    )
    assert (options.as_of, options.days) == (date(2024, 2, 29), 7)


def test_conf_option_is_repeatable():
    options = build_parser().parse_args(
        "registry_totals in --conf a=1 --conf b=-Dc=2".split()
    )
    assert dict(options.conf) == {"a": "1", "b": "-Dc=2"}


def test_company_search_applies_filters(spark, tiny_dir, tmp_path, capsys):
    output_args = ["--target-dir", str(tmp_path), "--save", f"{tmp_path}/saved.parquet"]
    main(
        [
            "company_search",
            tiny_dir,
            *"--states SP RJ --with-email --limit 7".split(),
            *output_args,
        ]
    )
    rows = read_csv_rows(tmp_path / "result.csv")
    assert len(rows) == len(read_parquet_rows(tmp_path, "saved")) == 7
    assert all(row["uf"] in ("SP", "RJ") and row["correio_eletronico"] for row in rows)
    assert rows[0]["cnpj_basico"] in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "complaint"),
    [([], "Cannot read empresas"), (["--states", "SP"], "activity code")],
)
def test_invalid_request_exits_with_error_message(
    spark, tmp_path, capsys, options, complaint
):
    with pytest.raises(SystemExit, match="1"):
        main(["prospect_list", str(tmp_path), *options])
    assert complaint in capsys.readouterr().err


def test_save_does_not_overwrite_existing_path(spark, tiny_dir, tmp_path, capsys):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(SystemExit, match="1"):
        main(["registry_totals", tiny_dir, "--save", str(tmp_path)])
    assert "needs a new path" in capsys.readouterr().err
    assert [file.name for file in tmp_path.iterdir()] == ["kept.txt"]
