"""Tests that batch jobs are idempotent and resume correctly after an interruption."""

import pytest

from specworth import Shares
from specworth.jobs.estimator import StoredCostModel, run_price_estimator
from specworth.jobs.publish import Analysis, publish_analyses
from specworth.jobs.records import RecordTable
from specworth.jobs.restatement import YearlyRevenueTable
from specworth.operators.components import os_revenue, overhead_cost
from specworth.operators.estimator import build_cost_table
from specworth.plans.catalog import QUERIES
from specworth.sources.store import SnapshotTable
from specworth.sources.tables import read_sales
from tests.comparison import assert_rows_equal
from tests.samples import (
    HEADER,
    SAMPLE_CSV_LINES,
    SAMPLE_SALES_ROWS,
    make_feed_df,
    make_message,
    make_requests_df,
    make_sale,
    make_sales_df,
    write_export,
)
from tests.stops import stopped_at


def test_estimator_rerun_uses_stored_model(spark, tmp_path):
    export_path = write_export(tmp_path / "sales.csv", [HEADER, *SAMPLE_CSV_LINES])
    configs_path = str(tmp_path / "configs")
    output_path = str(tmp_path / "estimator")
    make_requests_df(spark, {}, {"cpu": "i9"}).write.parquet(configs_path)
    with pytest.raises(FileNotFoundError):
        run_price_estimator(spark, None, configs_path, output_path)

    cpu_only_shares = Shares(0, 0, 100, 0, 0, 0, 0)
    first_run_df = run_price_estimator(
        spark, export_path, configs_path, output_path, cpu_only_shares, strict=True
    )
    assert_rows_equal(
        first_run_df.select("request_id", "est_price"), [(1, 56250.0), (2, None)]
    )
    assert_rows_equal(
        run_price_estimator(spark, None, configs_path, output_path),
        first_run_df.collect(),
    )


def test_publish_resumes_only_uncommitted_tables(spark, shop, tmp_path):
    calls = []

    def track_calls(compute):
        return lambda sales_df: calls.append(compute) or compute(sales_df)

    analyses = {
        "overhead": Analysis(track_calls(overhead_cost), "overhead"),
        "systems": Analysis(track_calls(os_revenue), "total_sales"),
    }
    with stopped_at("systems/commit-"):
        publish_analyses(shop, str(tmp_path), analyses)
    assert SnapshotTable(spark, f"{tmp_path}/systems").numbers() == []
    assert SnapshotTable(spark, f"{tmp_path}/manifest").numbers() == []

    calls.clear()
    manifest_df = publish_analyses(shop, str(tmp_path), analyses)
    assert calls == [os_revenue]
    assert_rows_equal(manifest_df, [("overhead", 1, 10125.01875), ("systems", 3, 97.0)])

    manifest_df = publish_analyses(
        shop.filter("company = 'Crux'"), str(tmp_path), analyses
    )
    assert_rows_equal(manifest_df, [("overhead", 1, 2250.0), ("systems", 1, 40.0)])
    assert_rows_equal(SnapshotTable(spark, f"{tmp_path}/overhead").read(), [(2250.0,)])


def test_published_tables_match_catalog_queries(spark, odd_dir, tmp_path):
    manifest_rows = publish_analyses(
        read_sales(spark, odd_dir), str(tmp_path)
    ).collect()
    assert len(manifest_rows) == 10
    for name, *_ in manifest_rows:
        published_df = SnapshotTable(spark, f"{tmp_path}/{name}").read()
        expected_df = QUERIES[name](spark, odd_dir)
        assert published_df.dtypes == expected_df.dtypes
        assert_rows_equal(published_df, expected_df.collect())


def test_shared_aggregate_is_computed_once_and_only_for_uncommitted_tables(
    shop, tmp_path
):
    calls = []

    def count_by_company(sales_df):
        calls.append(sales_df)
        return sales_df.groupBy("company").count()

    analyses = {
        name: Analysis(lambda df: df, "count", count_by_company)
        for name in ("one", "other")
    }
    with stopped_at("manifest/commit-"):
        publish_analyses(shop, str(tmp_path), analyses)
    manifest_df = publish_analyses(shop, str(tmp_path), analyses)
    assert len(calls) == 1
    assert_rows_equal(manifest_df.drop("row_count"), [("one", 8.0), ("other", 8.0)])


def test_publish_resumes_interrupted_run_with_explicit_run_number(
    spark, shop, tmp_path
):
    analyses = {"overhead": Analysis(overhead_cost, "overhead")}
    with stopped_at("manifest/commit-"):
        publish_analyses(shop, str(tmp_path), analyses, run=5)
    for expected in (10125.01875, 2250.0):
        manifest_df = publish_analyses(
            shop.filter("company = 'Crux'"), str(tmp_path), analyses
        )
        assert_rows_equal(manifest_df, [("overhead", 1, expected)])
        assert_rows_equal(
            SnapshotTable(spark, f"{tmp_path}/overhead").read(), [(expected,)]
        )


FEED_BATCHES = [
    [
        make_message(1, 10, 5),
        make_message(2, 20, 5),
        make_message(3, 30, 5),
        make_message(4, None, 5),
    ],
    [
        make_message(5, 10, 6, price=None),
        make_message(6, 20, 7, withdrawn=True),
        make_message(7, 30, 6, withdrawn=True),
        make_message(8, 40, None, price=1),
    ],
    [
        make_message(9, 10, None),
        make_message(10, 20, 6),
        make_message(11, 30, 6, price=3),
        make_message(12, 40, None, price=2),
    ],
]
EXPECTED_CURRENT_RECORDS = [(10, 5, None), (30, 11, 3), (40, 12, 2)]


@pytest.mark.parametrize(
    "order", [(0, 1, 2), (2, 1, 0, 1, 0)], ids=["as sent", "reordered"]
)
def test_stale_messages_do_not_overwrite_or_undelete_records(spark, tmp_path, order):
    table = RecordTable(spark, str(tmp_path))
    for index in order:
        table.merge(make_feed_df(spark, FEED_BATCHES[index]))
    assert_rows_equal(
        table.current().select("record_id", "message_id", "price"),
        EXPECTED_CURRENT_RECORDS,
    )
    assert_rows_equal(table.quarantine().select("message_id"), [(4,)])


def test_merge_interrupted_mid_batch_completes_on_retry(spark, tmp_path):
    with stopped_at("records/commit-"):
        RecordTable(spark, str(tmp_path)).merge(make_feed_df(spark, FEED_BATCHES[0]), 0)
    table = RecordTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2):
        table.merge(make_feed_df(spark, FEED_BATCHES[batch_id]), batch_id)
    assert_rows_equal(
        table.current().select("record_id", "message_id", "price"),
        EXPECTED_CURRENT_RECORDS,
    )
    assert_rows_equal(table.quarantine().select("message_id"), [(4,)])


INITIAL_MESSAGES = [
    make_message(1, 1, 1, cpu="i9", year=2026, price=200),
    make_message(2, 2, 1, price=100),
]
CORRECTIONS = [make_message(3, 1, 2, withdrawn=True), make_message(4, 2, 2, price=300)]


def test_incremental_cost_model_refresh_matches_full_refit(spark, shop, tmp_path):
    shares = Shares(cpu=30)
    StoredCostModel(spark, str(tmp_path)).fit(shop, shares)
    model = StoredCostModel(spark, str(tmp_path))
    with stopped_at("commit-", after=True):
        model.refresh(make_feed_df(spark, INITIAL_MESSAGES))
    model.refresh(make_feed_df(spark, INITIAL_MESSAGES))
    assert_rows_equal(
        model.changes().filter("value = 'i9'"), [("cpu", "i9", None, 60.0, 1)]
    )

    with stopped_at("records/commit-", after=True):
        model.refresh(make_feed_df(spark, CORRECTIONS))
    model.refresh(make_feed_df(spark, [make_message(5, 3, 1, price=7)]))
    refitted_df = build_cost_table(
        make_sales_df(
            spark, [*SAMPLE_SALES_ROWS, make_sale(price=300), make_sale(price=7)]
        ),
        shares,
    )
    assert_rows_equal(
        model.table.read().select(*refitted_df.columns), refitted_df.collect()
    )


def test_restatement_is_idempotent_and_updates_only_affected_years(
    spark, shop, tmp_path
):
    table = YearlyRevenueTable(spark, str(tmp_path))
    table.create(shop)
    unaffected_rows = (
        table.read().filter("NOT (company = 'Acme' AND year = 2021)").collect()
    )
    with stopped_at(table.table.folder(1), after=True):
        table.restate(make_feed_df(spark, INITIAL_MESSAGES))
    table.create(shop)
    table.restate(make_feed_df(spark, INITIAL_MESSAGES))
    assert_rows_equal(
        table.restatements(),
        [
            ("Acme", 2021, 1, 500000, 501000, "update"),
            ("Acme", 2026, 1, None, 2000, "insert"),
        ],
    )
    assert [spark.read.parquet(table.table.folder(n)).count() for n in (1, 2)] == [2, 0]

    for correction in CORRECTIONS:
        table.restate(make_feed_df(spark, [correction]))
    assert_rows_equal(table.read(), [*unaffected_rows, ("Acme", 2021, 503000)])
