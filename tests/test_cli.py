import pytest

from tests.helpers import rows_from_columns, collect_tuples, write_parquet
from tillroll import cli
from tillroll.queries import dataset
from tillroll.sources import schemas, tables


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.available_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_forwards_options_and_writes_result(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        [
            "run",
            "churned_customers",
            "--data",
            awkward_dir,
            "--as-of",
            "2023-12-01",
            "--output",
            str(tmp_path),
        ]
    )
    assert "last_purchase_date" in capsys.readouterr().out
    dates = [
        row["last_purchase_date"]
        for row in tables.read_table(spark, str(tmp_path)).collect()
    ]
    assert "2023-01-01" < max(dates).isoformat() < "2023-06-01"


def test_rejects_unsupported_query_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "daily_sales", "--data", "anywhere", "--as-of", "2024-01-01"])
    assert "daily_sales takes no --as-of" in capsys.readouterr().err


def test_suggests_match_for_misspelled_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "daly_sales", "--data", "anywhere"])
    assert "try daily_sales" in capsys.readouterr().err


def test_missing_data_exits_with_one_line_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["run", "daily_sales", "--data", str(tmp_path)])
    assert (
        capsys.readouterr().err
        == f"tillroll: FileNotFoundError: {tmp_path}/sales_data.parquet\n"
    )


def test_correct_clean_refresh_and_report_on_stored_tables(spark, tmp_path, capsys):
    history_dir, feed_dir, corrected_dir, cleaned_dir, report_dir = (
        str(tmp_path / name) for name in "abcde"
    )
    write_parquet(
        f"{history_dir}/{dataset.RAW_SALES}",
        rows_from_columns(city=["Avon", "Avon", "Typo"]),
    )
    write_parquet(
        f"{history_dir}/{dataset.CORRECTIONS}",
        [{"transaction_id": 3, "city": "Brill"}],
        schemas.CORRECTION_SCHEMA,
    )
    messages = rows_from_columns(
        transaction_id=[1, 4, 5, 6], city=["Avon", "Brill", "Crewe", "Brill"]
    )
    write_parquet(f"{feed_dir}/{dataset.FEED}", messages, schemas.FEED_MESSAGE_SCHEMA)

    cli.main(
        [
            "run",
            "merge_sales_corrections",
            "--data",
            history_dir,
            "--output",
            corrected_dir,
        ]
    )
    cli.main(["run", "clean_sales", "--data", corrected_dir, "--output", cleaned_dir])
    cli.main(
        ["run", "refresh_cleaned_sales", "--data", feed_dir, "--output", cleaned_dir]
    )
    cli.main(["run", "city_revenue", "--data", cleaned_dir, "--output", report_dir])
    assert collect_tuples(tables.read_table(spark, report_dir)) == [
        ("Brill", 300),
        ("Avon", 100),
        ("Crewe", 100),
    ]
    assert all(
        cleaned_dir in file
        for file in dataset.cleaned_sales(spark, cleaned_dir).inputFiles()
    )

    command = [
        "run",
        "report_from_stored_table",
        "--report",
        "top_cities_by_revenue",
        "--output",
        report_dir,
    ]
    cli.main([*command, "--stored", cleaned_dir, "--param", "n=1"])
    assert collect_tuples(tables.read_table(spark, report_dir)) == [("Brill", 300)]
    error_cases = {
        f"TableNotFound: {history_dir}": ["--stored", history_dir],
        "there is no report 'best'": ["--stored", cleaned_dir, "--report", "best"],
        "takes no m": ["--stored", cleaned_dir, "--param", "m=1"],
        "`transaction_amount` cannot be resolved": ["--stored", report_dir],
    }
    for message, args in error_cases.items():
        with pytest.raises(SystemExit, match="1"):
            cli.main([*command, *args])
        assert message in capsys.readouterr().err
