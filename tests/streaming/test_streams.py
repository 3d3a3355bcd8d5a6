"""Streaming results match a batch computation over the full input, even after failures."""

from datetime import date
from functools import partial
from operator import itemgetter
from shutil import copytree, ignore_patterns

import pytest

from tallyframe.streaming import revenue, sql, stock, tickets
from tallyframe.streaming.micro_batches import StreamOptions
from tests.helpers import (
    assert_matches_sql,
    read_rows,
    stopped_at_commit,
    split_into_thirds,
    values,
    write_table,
)
from tests.rows import customer, item, order, product, ticket

OPTIONS = StreamOptions(state_partitions=2)


def run_streams_to_completion(spark, start, base_dir, *tables):
    inboxes = [f"{base_dir}/{table}" for table in tables]
    # The merge query is listed first. Await it last, since a test may inject a failure into it.
    for query in reversed(
        start(spark, *inboxes, output_dir=f"{base_dir}/out", options=OPTIONS)
    ):
        query.awaitTermination()


def run_with_failures(spark, start, base_dir, **tables) -> str:
    """Stream the input in three batches, restarting on failure, and return the output directory.

    The second batch fails before its commit. The third fails after its commit, but before
    Spark records it in the checkpoint.
    """
    for batch_index, committed in enumerate([None, False, True]):
        for name, rows in tables.items():
            write_table(
                base_dir / name / str(batch_index),
                name,
                split_into_thirds(rows)[batch_index],
            )
        if committed is not None:
            with stopped_at_commit(recorded=committed):
                run_streams_to_completion(spark, start, base_dir, *tables)
        run_streams_to_completion(spark, start, base_dir, *tables)
    return f"{base_dir}/out"


def test_support_kpis(spark, awkward_dir, tmp_path):
    rows = read_rows(awkward_dir, "support_tickets")
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    output_dir = run_with_failures(
        spark, tickets.start_support_kpis, tmp_path, support_tickets=rows
    )
    result_df = tickets.read_support_kpis(spark, output_dir)
    assert_matches_sql(result_df, sql.DAILY_SUPPORT_KPIS, awkward_dir)
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_running_stream_picks_up_new_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = f"{tmp_path}/out"
    inbox.mkdir()
    options = StreamOptions(interval="100 milliseconds", state_partitions=2)
    (query,) = tickets.start_support_kpis(spark, str(inbox), output_dir, options)
    try:
        for ids, expected_count in [("ab", 2), ("bc", 3)]:
            write_table(
                tmp_path / ids,
                "support_tickets",
                [ticket(ticket_id=id_) for id_ in ids],
            )
            (tmp_path / ids).rename(inbox / ids)
            query.processAllAvailable()
            assert values(tickets.read_support_kpis(spark, output_dir), "tickets") == [
                expected_count
            ]
    finally:
        query.stop()


@pytest.mark.parametrize("batches", [1, 2])
def test_rejects_existing_tables_with_missing_checkpoint(spark, tmp_path, batches):
    for batch_index in range(batches):
        write_table(
            tmp_path / f"first/inbox/{batch_index}", "support_tickets", [ticket()]
        )
        run_streams_to_completion(
            spark, tickets.start_support_kpis, tmp_path / "first", "inbox"
        )
    copytree(
        tmp_path / "first",
        tmp_path / "restored",
        ignore=ignore_patterns("_checkpoints"),
    )
    write_table(tmp_path / "restored/inbox/new", "support_tickets", [ticket()])
    with pytest.raises(Exception, match="does not belong to its tables"):
        run_streams_to_completion(
            spark, tickets.start_support_kpis, tmp_path / "restored", "inbox"
        )


def test_agent_alerts_and_late_rows(spark, awkward_dir, tmp_path):
    rows = read_rows(awkward_dir, "support_tickets")
    start = tickets.start_agent_sla_alerts
    output_dir = run_with_failures(spark, start, tmp_path, support_tickets=rows)
    result_df = tickets.read_agent_sla_alerts(spark, output_dir)
    assert_matches_sql(result_df, sql.AGENT_SLA_ALERTS, awkward_dir)
    late_row_ids = [
        row["row_id"]
        for row in rows
        if row["agent"] is not None and row["created_date"]
        if (row["exported_at"].date() - row["created_date"]).days > 7
    ]
    assert (
        sorted(values(spark.read.parquet(f"{output_dir}/late_rows"), "row_id"))
        == late_row_ids
    )


def test_agent_alert_is_retracted_when_breach_rate_drops(spark, tmp_path):
    for minutes, ticket_count, expected_alerts in [("20", 5, 4), ("5", 10, 0)]:
        rows = [ticket(handle_time_min=minutes) for _ in range(ticket_count)]
        write_table(tmp_path / "inbox" / minutes, "support_tickets", rows)
        run_streams_to_completion(
            spark, tickets.start_agent_sla_alerts, tmp_path, "inbox"
        )
        assert (
            tickets.read_agent_sla_alerts(spark, f"{tmp_path}/out").count()
            == expected_alerts
        )


def test_region_revenue_with_items_arriving_before_and_after_orders(
    spark, awkward_dir, tmp_path
):
    tables = {
        name: read_rows(awkward_dir, name)[::-1]
        for name in ("shop_orders", "order_items")
    }
    start = partial(revenue.start_region_revenue, input_dir=awkward_dir)
    result_df = revenue.read_region_revenue(
        spark, run_with_failures(spark, start, tmp_path, **tables)
    )
    assert_matches_sql(result_df, sql.DAILY_REGION_REVENUE, awkward_dir)


def test_stock_alerts(spark, awkward_dir, large_data_plans, tmp_path):
    orders = sorted(
        read_rows(awkward_dir, "shop_orders"), key=itemgetter("loaded_at", "order_id")
    )
    start = partial(stock.start_stock_alerts, input_dir=awkward_dir)
    output_dir = run_with_failures(spark, start, tmp_path, shop_orders=orders)
    assert_matches_sql(
        stock.read_stock_alerts(spark, output_dir), sql.STOCK_ALERTS, awkward_dir
    )


def test_region_revenue_keeps_one_state_row_per_order(spark, tmp_path):
    write_table(tmp_path, "shop_customers", [customer(1)])
    start = partial(revenue.start_region_revenue, input_dir=str(tmp_path))
    batches = [
        (
            [order(1), order(3, customer_id=9)],
            [item(1), item(2, quantity=2), item(3)],
            (10, 1, 1),
        ),
        ([order(2), order(4)], [item(1, quantity=-1)], (20, 3, 2)),
        ([], [item(2, unit_price="0.05")], (20.05, 4, 2)),
    ]
    for batch_index, (orders, items, expected_metrics) in enumerate(batches):
        write_table(tmp_path / f"orders/{batch_index}", "shop_orders", orders)
        write_table(tmp_path / f"items/{batch_index}", "order_items", items)
        run_streams_to_completion(spark, start, tmp_path, "orders", "items")
        result_df = revenue.read_region_revenue(spark, f"{tmp_path}/out")
        assert values(result_df) == [("North", date(2024, 6, 1), *expected_metrics)]
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/out/_checkpoints/merge"
    )
    assert sorted(values(state_df.select("key.order_id"))) == [1, 2, 3, 4]


def test_stock_alert_fires_once_with_out_of_order_ids_and_compaction(spark, tmp_path):
    write_table(
        tmp_path,
        "products",
        [product(1, stock_on_hand=10), product(2, stock_on_hand=5)],
    )
    quantities = {9: 3, 1: 1, 5: 1, 7: -20, 3: 30}
    items = [
        item(order_id, product_id, qty)
        for order_id, qty in quantities.items()
        for product_id in (1, 2)
    ]
    write_table(tmp_path, "order_items", items)
    start = partial(stock.start_stock_alerts, input_dir=str(tmp_path))
    for day, order_ids in enumerate([(9, 1), (5, 7), (3,)], 1):
        orders = [order(order_id, f"2024-06-0{day}") for order_id in order_ids]
        write_table(tmp_path / f"inbox/{day}", "shop_orders", orders)
        run_streams_to_completion(spark, start, tmp_path, "inbox")
        watchlist_df = stock.fold_stock_watch(spark, f"{tmp_path}/out")
        assert values(watchlist_df, "stock") == ([6] if day == 1 else [])
    alerts_df = stock.read_stock_alerts(spark, f"{tmp_path}/out")
    assert values(alerts_df, "product_id", "order_id", "stock_after") == [(1, 5, 5)]
