import inspect

import pytest

from lakeloom.apartments.schemas import VIEWING_SCHEMA
from lakeloom.cli import COMMANDS, OPTIONS, main
from lakeloom.web.sql import DEVICE_SEGMENTS
from tests.support import assert_matches_sql, at, sample_folder, table


@pytest.mark.parametrize("command", COMMANDS)
def test_command_has_help_and_options_for_required_parameters(command, capsys):
    spark_param, *params = inspect.signature(COMMANDS[command]).parameters.values()
    assert spark_param.name == "spark"
    assert {
        param.name for param in params if param.default is param.empty
    } <= OPTIONS.keys()
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: lakeloom {command}" in capsys.readouterr().out


def test_query_writes_result_to_parquet(spark, tmp_path):
    data_dir = sample_folder("sf0.001")
    output = f"{tmp_path}/result"
    assert (
        main(
            [
                "query",
                "--name",
                "device_segments",
                "--data-dir",
                data_dir,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(output), DEVICE_SEGMENTS, data_dir)


@pytest.mark.usefixtures("spark")
def test_missing_input_logs_error_and_exits_nonzero(tmp_path, caplog):
    assert (
        main(
            ["music-kpis", "--source", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
        )
        == 1
    )
    assert "There is no CSV file" in caplog.text


@pytest.mark.usefixtures("spark")
def test_fare_report_fails_without_creating_missing_directory(tmp_path):
    assert main(["taxi-fare-report", "--output", f"{tmp_path}/mistyped"]) == 1
    assert not (tmp_path / "mistyped").exists()


def test_sql_queries_tables_in_output_directory(spark, tmp_path, capsys):
    table(spark, "amount int", (40,), (2,)).write.parquet(f"{tmp_path}/payments")
    statement = "SELECT sum(amount) AS total FROM payments"
    assert main(["sql", "--output", str(tmp_path), "--statement", statement]) == 0
    assert "|42" in capsys.readouterr().out
    assert main(["rental-reports", "--output", str(tmp_path)]) == 1
