"""Compare range-partitioned operators with reference windows, which sort each group in one task."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.operators import ordered
from tests.helpers import assert_same_rows, index_by_key, make_df, values

pytestmark = pytest.mark.usefixtures("large_data_plans")


@pytest.fixture(params=[1, 3], ids=["one slice", "many slices"])
def rows(spark, request):
    rng = random.Random(4)
    keys = ["hot"] * 30 + [None] * 20 + [f"k{n}" for n in range(15)]
    records = [
        (
            n,
            rng.choice(keys),
            rng.choice([1, 1, 2, None]),
            rng.choice([None, -3, 0, 5, 8]),
        )
        for n in range(600)
    ]
    schema = "id BIGINT, key STRING, tied INT, amount INT"
    return make_df(spark, schema, records).repartition(request.param)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals(rows, keys):
    order_by = [F.desc("tied"), "id"]
    window = Window.partitionBy(*keys)
    total = F.sum(F.coalesce("amount", F.lit(0)))
    result_df = ordered.with_running_totals(
        rows, order_by, {"rows": F.lit(1), "sum": "amount"}, keys
    )
    expected_df = rows.select(
        "*",
        F.row_number().over(window.orderBy(*order_by)),
        total.over(window.orderBy(*order_by)),
        F.count("*").over(window),
        total.over(window),
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_lag_crosses_partitions_but_not_groups(rows):
    result_df = ordered.with_lag(rows, ["key"], ["tied", "id"], "amount", "previous")
    expected_lag = F.lag("amount").over(Window.partitionBy("key").orderBy("tied", "id"))
    assert_same_rows(result_df.collect(), rows.select("*", expected_lag).collect())


def test_ranks_leave_gaps_after_ties(rows):
    expected_df = rows.select("*", F.rank().over(Window.orderBy(F.desc("amount"))))
    assert_same_rows(
        ordered.with_rank(rows, F.col("amount"), "rank").collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("tiles", [1, 4, 7])
def test_ntile_from_position_matches_builtin_ntile(spark, tiles):
    records = [
        (size, position) for size in range(1, 30) for position in range(1, size + 1)
    ]
    result_df = make_df(spark, "size INT, position INT", records).select(
        ordered.ntile_from_position(F.col("position"), F.col("size"), tiles).alias(
            "tile"
        ),
        F.ntile(tiles)
        .over(Window.partitionBy("size").orderBy("position"))
        .alias("ntile"),
    )
    assert all(actual == expected for actual, expected in values(result_df))


def test_paged_and_unpaged_string_agg_include_all_values_in_order(rows):
    texts_df = rows.withColumn("text", F.concat(F.lit("é"), "amount"))
    texts_by_key = {}
    for key, text in values(texts_df.dropna(subset="text"), "key", "text"):
        texts_by_key.setdefault(key, []).append(text)

    unpaged_df = ordered.sorted_string_agg(texts_df, ["key"], "text", "id", "|")
    assert index_by_key(unpaged_df, "key", "entries", "listed") == {
        key: (len(entries), "|".join(sorted(entries)))
        for key, entries in texts_by_key.items()
    }
    paged_df = ordered.sorted_string_agg_paged(texts_df, ["key"], "text", "id", 50, "|")
    assert set(values(paged_df, "key", "page_no", "listed")) == {
        (key, start // 50 + 1, "|".join(sorted(entries)[start : start + 50]))
        for key, entries in texts_by_key.items()
        for start in range(0, len(entries), 50)
    }


def test_single_group_is_distributed_across_partitions(spark):
    df = spark.range(5000, numPartitions=4).withColumn("key", F.lit("hot"))
    numbered_df = ordered.with_running_totals(df, ["id"], {"rows": F.lit(1)}, ["key"])
    counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("running_rows").alias("rows")
    )
    assert max(values(counts_df, "rows")) < 5000 * 0.3


def test_running_totals_are_correct_after_shuffle_output_loss(spark):
    df = spark.range(5000, numPartitions=4)
    numbered_df = ordered.with_running_totals(df, ["id"], {"rows": F.lit(1)})
    assert len(numbered_df.collect()) == 5000
    # Unregister the shuffle map outputs, as Spark does when an executor is lost.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(map(tuple, numbered_df.collect())) == [
        (n, n + 1, 5000) for n in range(5000)
    ]
