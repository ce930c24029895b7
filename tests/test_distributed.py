"""Tests for ranking, joins and connected components on data spread over many partitions."""

import random
import statistics
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, rank, row_number, spark_partition_id

from specworth.distributed import joins, ranking
from specworth.distributed.graph import connected_components
from specworth.distributed.workspace import CHECKPOINT_DIR_CONF, get_checkpoint_dir
from tests.comparison import assert_rows_equal, get_executed_plan
from tests.samples import make_df


@pytest.fixture
def skewed(spark, as_if_large):
    """Return a skewed DataFrame with one hot key, many tied scores and a null group."""
    rng = random.Random(5)
    groups = rng.choices(["hot", None, "", "a", "b"], [20, 3, 2, 1, 1], k=600)
    scores = [rng.choice([0, rng.randrange(-50, 50)]) for _ in groups]
    rows = zip(range(600), groups, scores)
    return make_df(
        spark, [*rows, (600, "alone", 1)], "id bigint, team string, score bigint"
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_row_number_matches_window_function(skewed, within):
    order_by = [desc("score"), "id"]
    expected_col = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    numbered_df = ranking.with_row_number(skewed, order_by, within)
    assert_rows_equal(numbered_df, skewed.select("*", expected_col).collect())


def test_row_number_spreads_hot_key_across_partitions(skewed):
    numbered_df = ranking.with_row_number(skewed, ["team", "score", "id"])
    partition_sizes_df = numbered_df.groupBy(spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes_df.collect()) < 150


def test_rank_matches_window_function(skewed):
    expected_col = rank().over(Window.partitionBy("team").orderBy(desc("score")))
    ranked_df = ranking.with_rank(skewed, "score", ["team"], "rank")
    assert_rows_equal(ranked_df, skewed.select("*", expected_col).collect())


def test_preceding_min_max_matches_window_function(skewed):
    window = (
        Window.partitionBy("team")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*", F.max("score").over(window), F.min("score").over(window)
    )
    assert_rows_equal(
        ranking.with_preceding_min_max(skewed, "score", "id", ["team"]),
        expected_df.collect(),
    )


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = list(range(300))
    random.Random(2).shuffle(chain)
    star = [(1500, leaf) for leaf in range(1000, 1200)]
    ring = [(2000, 2001), (2001, 2002), (2002, 2000), (2002, 2001), (2005, 2005)]
    edges_df = make_df(spark, [*zip(chain, chain[1:]), *star, *ring], "a int, b int")
    assert_rows_equal(
        connected_components(edges_df),
        [
            *((node, 0) for node in range(1, 300)),
            *((node, 1000) for node in [*range(1001, 1200), 1500]),
            (2001, 2000),
            (2002, 2000),
        ],
    )


def test_join_with_aggregate_uses_aqe_skew_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id) AS key"
    )
    joined_df = joins.null_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.filter("count = 30000").count() == 30_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_without_aqe(spark, configure, how):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(4000).selectExpr("id", "IF(id % 2 = 0, NULL, id) AS key")
    lookup_df = spark.range(3000).selectExpr("nullif(id, 0) AS key", "-id AS figure")
    salted_df = joins.salted_join(skewed_df, lookup_df, ["key"], "id", how)
    assert_rows_equal(
        salted_df, joins.null_safe_join(skewed_df, lookup_df, ["key"], how).collect()
    )
    partition_sizes_df = salted_df.groupBy(spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes_df.collect()) < 1000


@pytest.mark.parametrize(("limit", "broadcast"), [("110000", True), ("90000", False)])
def test_fits_broadcast_compares_string_bytes_with_limit(
    spark, configure, limit, broadcast
):
    configure(joins.BROADCAST_BYTES_CONF, limit)
    lookup_df = spark.range(100).selectExpr("repeat('é', 500) || id AS value")
    assert joins.fits_broadcast(lookup_df) is broadcast


def capture_checkpoint_dirs(
    master: str, configured_dir: str | None, current_dir: str | None
) -> list[str]:
    """Return the checkpoint directories that ``get_checkpoint_dir`` sets on a mock session."""
    mock_context = Mock(master=master, **{"getCheckpointDir.return_value": current_dir})
    get_checkpoint_dir(
        SimpleNamespace(
            sparkContext=mock_context, conf={CHECKPOINT_DIR_CONF: configured_dir}
        )
    )
    return [call.args[0] for call in mock_context.setCheckpointDir.call_args_list]


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        capture_checkpoint_dirs("yarn", None, None)


def test_configured_checkpoint_dir_takes_precedence():
    configured_dir = "hdfs:///shared/"
    assert capture_checkpoint_dirs("yarn", configured_dir, None) == [configured_dir]
    assert capture_checkpoint_dirs("yarn", configured_dir, "file:/elsewhere/1") == [
        configured_dir
    ]
    assert (
        capture_checkpoint_dirs("yarn", configured_dir, "hdfs://host:8020/shared/1")
        == []
    )


def test_local_session_defaults_to_temp_checkpoint_dir():
    (checkpoint_dir,) = capture_checkpoint_dirs("local[2]", None, None)
    assert Path(checkpoint_dir).is_dir()
