"""Tests for the CLI, run in-process with the test SparkSession."""

import pytest

from specworth import COMPONENTS
from specworth.cli import main
from specworth.jobs.estimator import StoredCostModel
from specworth.plans.catalog import QUERIES
from tests.samples import (
    HEADER,
    SAMPLE_CSV_LINES,
    SAMPLE_SALES_ROWS,
    make_feed_df,
    make_message,
    make_requests_df,
    write_export,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def exports(tmp_path):
    write_export(tmp_path / "exports" / "good.csv", [HEADER, *SAMPLE_CSV_LINES])
    write_export(tmp_path / "exports" / "bad.csv", [HEADER, "too,short"])
    return tmp_path / "exports"


def test_report(run, exports, tmp_path):
    report_path = tmp_path / "report.txt"
    assert "wrote 53 data lines" in run(
        "report", exports, report_path, "--shares", "cpu=35"
    )
    assert "Every laptop carries Rs. 0.00" in report_path.read_text()


def test_quote_and_stream_use_model_stored_by_estimate(spark, run, exports, tmp_path):
    configs_path = tmp_path / "configs"
    output_path = tmp_path / "estimator"
    make_requests_df(spark, {}, {"cpu": "i9"}).write.parquet(str(configs_path))
    assert "priced 1 of 2" in run(
        "estimate", configs_path, output_path, "--exports", exports
    )
    component_args = (f"--{name}={SAMPLE_SALES_ROWS[0][name]}" for name in COMPONENTS)
    assert "57062.63" in run("quote", output_path / "model", *component_args)
    assert "57062.63" in run("stream", "quotes", configs_path, output_path)


def test_options_branded_quotes_and_rejected_requests(
    spark, run, shop, tmp_path, capsys
):
    model_path = str(tmp_path / "model")
    requests_path = str(tmp_path / "requests")
    StoredCostModel(spark, model_path).fit(shop)
    assert (
        run("options", model_path, "--field", "ram")
        == "ram\t8GB\nram\t4GB\nram\t16GB\n"
    )
    component_args = [f"--{name}={SAMPLE_SALES_ROWS[0][name]}" for name in COMPONENTS]
    assert "57625.11" in run("quote", model_path, *component_args, "--company", "Bolt")
    assert main(["quote", model_path, *component_args, "--company", "bollt"]) == 1
    assert "'bollt' is no company; did you mean 'Bolt'?" in capsys.readouterr().err
    make_requests_df(spark, {}, {"cpu": "i9"}, {}).write.parquet(requests_path)
    assert "quoted 2 requests and refused 1" in run(
        "desk", model_path, requests_path, tmp_path / "desk"
    )


def test_ingest(run, exports, tmp_path):
    assert "loaded 8 rows and quarantined 1 lines" in run(
        "ingest", exports, tmp_path / "rows"
    )
    assert "accepted 1 of 2 files" in run(
        "ingest", exports, tmp_path / "files", "--whole-files"
    )


def test_strict_ingest_fails_and_reports_malformed_line(
    spark, exports, tmp_path, capsys
):
    assert main(["ingest", str(exports), str(tmp_path / "rows"), "--strict"]) == 1
    assert "bad.csv: too,short" in capsys.readouterr().err


def test_missing_input_error_includes_path(spark, tmp_path, capsys):
    assert (
        main(["report", str(tmp_path / "nowhere"), str(tmp_path / "report.txt")]) == 1
    )
    assert "nowhere" in capsys.readouterr().err


def test_stream(run, shop, exports, tmp_path):
    assert "Celeron" in run("stream", "exports", exports, tmp_path / "loader")
    shop.write.parquet(str(tmp_path / "inbox"))
    assert "Ultrabook" in run(
        "stream", "leaderboard", tmp_path / "inbox", tmp_path / "leaders"
    )


def test_publish(run, data_dir, tmp_path):
    assert "price_range_by_year" in run(
        "publish", f"{data_dir}/laptop_sales.parquet", tmp_path
    )


def test_feed_commands(spark, run, shop, exports, tmp_path):
    sales_path, feed_path, model_path = (
        str(tmp_path / name) for name in ("sales", "feed", "model")
    )
    shop.write.parquet(sales_path)
    make_feed_df(spark, [make_message(1, 1, 1, cpu="i9", year=2026)]).write.parquet(
        feed_path
    )
    StoredCostModel(spark, model_path).fit(shop)
    assert "deleted 1 records" in run("merge", feed_path, tmp_path / "records")
    assert "deleted 0 records" in run("merge", feed_path, tmp_path / "records")
    assert "i9" in run("refresh", feed_path, model_path)
    assert "insert" in run("restate", sales_path, feed_path, tmp_path / "revenue")
    assert "quarantined" in run(
        "consolidate", sales_path, exports, feed_path, tmp_path / "united"
    )
    stream_output = run(
        "stream", "os-revenue", feed_path, tmp_path / "systems", "--shares", "op_sys=7"
    )
    assert "3500.0" in stream_output


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in QUERIES.items()
    )


def test_query(spark, run, data_dir, tmp_path):
    assert "est_profit" in run("query", "best_investment", data_dir)
    run("query", "overhead_cost", data_dir, "--output", tmp_path / "overhead")
    assert spark.read.parquet(str(tmp_path / "overhead")).count() == 1


def test_shares_over_100_percent_report_error(capsys):
    with pytest.raises(SystemExit):
        main(["report", "in", "out", "--shares", "cpu=90"])
    assert "more than 100%" in capsys.readouterr().err
