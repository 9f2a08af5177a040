import inspect

import pytest

from planwright.cli import build_parser, main
from planwright.commands import COMMANDS
from tests.builders import flag, target_line
from tests.compare import assert_rows

INJECTED_PARAMS = {"spark", "warehouse", "feed", "database", "rules"}


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_help_lists_every_parameter(capsys, command):
    with pytest.raises(SystemExit):
        build_parser().parse_args([command.__name__.replace("_", "-"), "--help"])
    help_text = capsys.readouterr().out
    for name in set(inspect.signature(command).parameters) - INJECTED_PARAMS:
        assert f"--{name.replace('_', '-')}" in help_text


def test_missing_required_option_exits_with_error(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["promote-pillar", "--data-dir", "tables", "--pillar", "VET"]
        )
    assert "--snapshot" in capsys.readouterr().err


def test_job_runs_against_a_separate_store(spark, tables, tmp_path):
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "output")
    dir_args = [
        "--data-dir",
        tables(target_landing=[target_line()]),
        "--store-dir",
        store_dir,
    ]
    scope_args = [
        "--pillar",
        "KA_1",
        "--customers",
        "C1",
        "C2",
        "--snapshot",
        "2024P09",
    ]
    main(["promote-customers", *dir_args, *scope_args])
    main(
        [
            "show-table",
            *dir_args,
            "--table",
            "target_integrated",
            "--output",
            output_dir,
        ]
    )
    assert_rows(spark.read.parquet(output_dir), [tuple(target_line().values())])


def test_report_is_printed(spark, tables, capsys):
    data_dir = tables(submission=[flag("VET", 1)])
    main(["submission-gate", "--data-dir", data_dir, "--as-of", "2024-09-25"])
    assert "|2024P09|ALL|1|1|true|true|" in capsys.readouterr().out.replace(" ", "")


def test_invalid_argument_exits_with_error(spark, tables, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["open-next-cycle", "--data-dir", tables(), "--snapshot", "2024P14"])
    assert "'2024P14' is not a period label" in capsys.readouterr().err
