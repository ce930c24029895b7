"""Test that streaming jobs recover from mid-batch failures without data loss or duplicates."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from specworth.operators.estimator import CostModel
from specworth.plans import streams
from specworth.schema import SALES_SCHEMA
from specworth.sources.keyed_table import KeyedTable
from specworth.sources.tables import (
    read_feed,
    read_requests,
    read_sales,
    read_parquet_stream,
)
from specworth.streaming.feed import CorrectedOsRevenue, PriceRecordAlerts
from specworth.streaming.replay import (
    split_ordered_batches,
    replay_batches,
    replay_table,
)
from specworth.streaming.requests import OptionDemand, QuoteStream
from specworth.streaming.sales import (
    Leaderboard,
    LiveCostModel,
    LiveInvestmentRanking,
)
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.samples import (
    BASE_TIMESTAMP,
    make_feed_df,
    make_message,
    make_requests_df,
    make_sale,
    make_sales_df,
)
from tests.stops import stopped_at


@pytest.mark.parametrize(
    ("job_type", "read_table", "arrival", "statement"),
    [
        (LiveCostModel, read_sales, "price", streams.STREAM_COMPONENT_COSTS_SQL),
        (Leaderboard, read_sales, "sales", streams.STREAM_TOP_MODELS_SQL),
        (
            LiveInvestmentRanking,
            read_sales,
            "price",
            streams.STREAM_INVESTMENT_RANKING_SQL,
        ),
        (OptionDemand, read_requests, "request_id", streams.STREAM_OPTION_DEMAND_SQL),
        (
            CorrectedOsRevenue,
            read_feed,
            "price",
            streams.STREAM_CORRECTED_OS_REVENUE_SQL,
        ),
        (PriceRecordAlerts, read_feed, "message_id", streams.STREAM_PRICE_RECORDS_SQL),
    ],
    ids=["costs", "leaderboard", "ranking", "demand", "os revenue", "price records"],
)
def test_job_recovers_from_failures_before_and_after_commit(
    spark, odd_dir, tmp_path, monkeypatch, job_type, read_table, arrival, statement
):
    # Lower the threshold so the second batch also compacts the first into its commit.
    monkeypatch.setattr(KeyedTable, "FOLDED_FROM", 1)
    batches = split_ordered_batches(read_table(spark, odd_dir), arrival, 2)
    job = job_type(spark, str(tmp_path))
    with stopped_at(job.output.folder(0), after=True):
        replay_batches(job, batches)
    with stopped_at(job.output.folder(1)):
        replay_batches(job, batches)
    assert_matches_sql(
        replay_batches(job_type(spark, str(tmp_path)), batches), statement, odd_dir
    )
    assert job.output.numbers() == [0, 1]


def test_batch_retry_does_not_duplicate_quotes(spark, shop, tmp_path):
    job = QuoteStream(spark, str(tmp_path), CostModel.fit(shop))
    batches = split_ordered_batches(
        make_requests_df(spark, {}, {"cpu": "i9"}), "request_id", 2
    )
    assert replay_batches(job, batches[:1]).count() == 1
    # Simulate a failure after the batch is written but before it is committed to the checkpoint.
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    quotes_df = replay_batches(job, batches)
    assert_rows_equal(
        quotes_df.select("request_id", "est_price"), [(1, 57062.63125), (2, None)]
    )


def test_negative_sales_rank_leader_below_model_absent_from_batch(spark, tmp_path):
    batches = [
        make_sales_df(
            spark,
            [make_sale(type_name="A", sales=9), make_sale(type_name="B", sales=5)],
        ),
        make_sales_df(spark, [make_sale(type_name="A", sales=-6)]),
    ]
    assert_rows_equal(
        replay_batches(Leaderboard(spark, str(tmp_path), k=1), batches),
        [("Acme", "B", 5, 1)],
    )


def test_superseded_and_withdrawn_versions_are_retracted_from_totals(spark, tmp_path):
    batches = [
        [
            make_message(1, 1, 1, op_sys="Old"),
            make_message(2, 2, 1, op_sys="New", price=700),
        ],
        [
            make_message(3, 1, 2, op_sys="New", price=100, sales=None),
            make_message(4, 2, 2, withdrawn=True),
        ],
    ]
    job = CorrectedOsRevenue(spark, str(tmp_path))
    totals_df = replay_batches(job, [make_feed_df(spark, batch) for batch in batches])
    assert_rows_equal(totals_df, [("New", 1, None, 5.0, None)])


def test_demand_is_grouped_by_utc_day_regardless_of_session_time_zone(
    spark, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    end_of_day_request = {
        "requested_at": BASE_TIMESTAMP - timedelta(microseconds=1),
        "company": "Acme",
    }
    batches = [
        make_requests_df(spark, {}, end_of_day_request),
        make_requests_df(spark, end_of_day_request),
    ]
    demand_df = replay_batches(OptionDemand(spark, str(tmp_path)), batches).filter(
        "component = 'cpu'"
    )
    counts_df = demand_df.select("day", "requests", "with_brand")
    assert_rows_equal(counts_df, [(date(2026, 1, 1), 1, 0), (date(2025, 12, 31), 2, 2)])


def test_running_job_respects_files_per_batch_limit(spark, shop, tmp_path):
    shop.repartition(4).write.parquet(str(tmp_path / "inbox"))
    job = Leaderboard(spark, str(tmp_path / "job"), k=1)
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "inbox"), SALES_SCHEMA, files_per_batch=2
    )
    query = job.start(stream_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert job.output.numbers() == [0, 1]
    assert_rows_equal(job.result().select("total_sales"), [(30,), (11,), (11,), (40,)])


def test_batch_writes_only_affected_companies(spark, shop, tmp_path):
    batches = [
        shop,
        make_sales_df(spark, [make_sale(company="Bolt", year=2030, price=None)]),
    ]
    leaderboard = Leaderboard(spark, str(tmp_path / "leaders"))
    ranking = LiveInvestmentRanking(spark, str(tmp_path / "ranking"))
    replay_batches(leaderboard, batches)
    assert {row.company for row in replay_batches(ranking, batches).collect()} == {
        "Acme",
        "Crux",
    }
    for table in (
        leaderboard.totals,
        leaderboard.output,
        ranking.years,
        ranking.profits,
    ):
        assert {
            row.company for row in spark.read.parquet(table.folder(1)).collect()
        } == {"Bolt"}
    assert not list(tmp_path.glob("*/checkpoint/state"))


def test_price_alerts_fail_on_out_of_order_message(spark, tmp_path):
    job = PriceRecordAlerts(spark, str(tmp_path))
    batches = [
        make_feed_df(spark, [make_message(n, n, 1, price=100 * n)]) for n in (2, 1)
    ]
    with pytest.raises(StreamingQueryException, match="message 1 came after message 2"):
        replay_batches(job, batches)
    assert job.result().count() == 0


@pytest.mark.parametrize("count", [1, 4])
def test_batches_contain_each_row_exactly_once(spark, odd_dir, count):
    sales_df = read_sales(spark, odd_dir)
    batches = split_ordered_batches(sales_df, "year", count)
    assert len(batches) == count
    assert_rows_equal(
        [row for batch_df in batches for row in batch_df.collect()], sales_df.collect()
    )


@pytest.mark.parametrize(("files", "copied"), [(1, True), (3, False)])
def test_replay_copies_table_only_if_it_has_too_few_files(
    spark, shop, tmp_path, files, copied
):
    shop.coalesce(1).repartition(files).write.parquet(str(tmp_path / "sales"))
    job = Leaderboard(spark, str(tmp_path / "job"), k=1)
    leaderboard_df = replay_table(job, str(tmp_path / "sales"), SALES_SCHEMA)
    assert_rows_equal(
        leaderboard_df.select("total_sales"), [(30,), (11,), (11,), (40,)]
    )
    assert job.output.numbers() == [0, 1, 2]
    assert (tmp_path / "job" / "inbox").exists() is copied
