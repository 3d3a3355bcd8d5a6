"""Test that incremental merges match a full recompute despite failures and replayed batches."""

from datetime import datetime
from operator import itemgetter

import pytest

from tallyframe.jobs import bookings, order_merges, sql, ticket_merge
from tallyframe.plans.bookings.sql import CURRENT_BOOKINGS
from tallyframe.sources.store import Store
from tests.helpers import (
    assert_matches_sql,
    index_by_key,
    read_rows,
    stage_totals,
    stopped_at_commit,
    split_into_thirds,
    values,
    write_table,
)
from tests.rows import booking, item, order, product, ticket


def write_order_batch(batch_dir, orders, items):
    order_ids = {row["order_id"] for row in orders}
    write_table(batch_dir, "shop_orders", orders)
    write_table(
        batch_dir, "order_items", [row for row in items if row["order_id"] in order_ids]
    )


def test_booking_merge_handles_out_of_order_batches(spark, awkward_dir, tmp_path):
    log = sorted(read_rows(awkward_dir, "booking_log"), key=itemgetter("logged_at"))
    early, middle, late = split_into_thirds(log)
    for batch_id, batch in enumerate([late, early, middle, early]):
        write_table(tmp_path / f"inbox/{batch_id}", "booking_log", batch)
    dirs = f"{tmp_path}/inbox", f"{tmp_path}/output"
    with stopped_at_commit(2):
        bookings.booking_log_merge(spark, *dirs)
    assert values(Store(spark, dirs[1]).read("merged_batches")) == ["0"]
    assert_matches_sql(
        bookings.booking_log_merge(spark, *dirs), CURRENT_BOOKINGS, awkward_dir
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        (order_merges.daily_sales_upsert, sql.DAILY_SALES),
        (order_merges.inventory_depletion_merge, sql.DEPLETED_INVENTORY),
    ],
    ids=["daily sales", "inventory"],
)
def test_orders_are_deduplicated_across_batches(
    spark, awkward_dir, tmp_path, job, statement
):
    orders = sorted(read_rows(awkward_dir, "shop_orders"), key=itemgetter("loaded_at"))
    first, second, third = split_into_thirds(orders)
    for batch_id, batch in enumerate([first, second, [], second[-20:] + third, first]):
        write_order_batch(
            tmp_path / f"inbox/{batch_id}", batch, read_rows(awkward_dir, "order_items")
        )
    dirs = f"{tmp_path}/inbox", awkward_dir, f"{tmp_path}/output"
    with stopped_at_commit(2, recorded=True):
        job(spark, *dirs)
    assert_matches_sql(job(spark, *dirs), statement, awkward_dir)


def test_upsert_rewrites_only_affected_quarter_partitions(spark, tmp_path):
    write_table(tmp_path, "products", [product(1)])
    items = [item(1), item(2), item(3)]

    def merge_batch(batch_id, *orders):
        write_order_batch(tmp_path / "inbox" / batch_id, orders, items)
        dirs = f"{tmp_path}/inbox", str(tmp_path), f"{tmp_path}/out"
        order_merges.daily_sales_upsert(spark, *dirs)
        return set(Store(spark, f"{tmp_path}/out").folders("daily_sales"))

    before = merge_batch("a", order(1, "2024-01-05"), order(2, "2024-06-05"))
    after = merge_batch("b", order(3, "2024-01-05", loaded_at="2024-06-06 08:00:00"))
    assert (len(before), len(after), len(before & after)) == (2, 2, 1)


def test_redelivered_order_is_counted_once(spark, tmp_path):
    counted_at = "2024-06-01 12:00:00"
    products = [
        product(1, stock_on_hand=8),
        product(2, last_updated=counted_at, reorder_point=None),
    ]
    write_table(tmp_path, "products", [*products, product(3, stock_on_hand=None)])
    items = [item(1, 1, 3), item(1, 2, 1), item(1, 3, 1)]
    redelivered = order(1, loaded_at="2024-06-09 08:00:00")
    for batch_id, orders in {"a": [order(1), redelivered], "b": [redelivered]}.items():
        write_order_batch(tmp_path / "inbox" / batch_id, orders, items)
    dirs = f"{tmp_path}/inbox", str(tmp_path)
    sales = order_merges.daily_sales_upsert(spark, *dirs, f"{tmp_path}/sales")
    assert values(sales, "orders", "units", "revenue") == [(1, 5, 50)]
    stock = order_merges.inventory_depletion_merge(spark, *dirs, f"{tmp_path}/stock")
    updated_at = datetime(2024, 6, 1, 12)
    assert sorted(values(stock)) == [
        (1, 3, 5, 5, updated_at, True),
        (2, 0, 100, 20, updated_at, False),
    ]


def count_rows_per_folder(spark, output_dir, table_name):
    return [
        spark.read.parquet(path).count()
        for path in Store(spark, output_dir).folders(table_name)
    ]


def test_booking_update_is_stored_as_one_delta_row_until_compaction(spark, tmp_path):
    write_table(tmp_path / "inbox/a", "booking_log", [booking(n) for n in range(5000)])
    write_table(tmp_path / "inbox/b", "booking_log", [booking(7, units=9)])
    output_dir = f"{tmp_path}/out"
    merged = sorted(
        values(bookings.booking_log_merge(spark, f"{tmp_path}/inbox", output_dir))
    )
    assert count_rows_per_folder(spark, output_dir, "bookings") == [5000, 1]
    assert values(
        bookings.fold_bookings(spark, output_dir).filter("units = 9"), "booking_id"
    ) == [7]
    assert count_rows_per_folder(spark, output_dir, "bookings") == [5000]
    assert sorted(values(bookings.read_bookings(spark, output_dir))) == merged


def test_sale_appends_one_delta_row_before_and_after_compaction(spark, tmp_path):
    write_table(tmp_path, "products", [product(n) for n in range(5000)])
    output_dir = f"{tmp_path}/out"
    for order_id in (1, 2):
        write_order_batch(
            tmp_path / f"inbox/{order_id}", [order(order_id)], [item(order_id, 7, 30)]
        )
        order_merges.inventory_depletion_merge(
            spark, f"{tmp_path}/inbox", str(tmp_path), output_dir
        )
        assert count_rows_per_folder(spark, output_dir, "inventory") == [5000, 1]
        order_merges.fold_inventory(spark, output_dir)
    changed = order_merges.read_inventory(spark, output_dir).filter(
        "stock_on_hand != 100"
    )
    assert values(changed, "product_id", "stock_on_hand") == [(7, 40)]


def test_ticket_backfill_resumes_after_failure(spark, awkward_dir, tmp_path):
    with stopped_at_commit(3):
        ticket_merge.ticket_monthly_merge(spark, awkward_dir, str(tmp_path))
    assert Store(spark, str(tmp_path)).read("merged_exports").count() == 2

    merge_log = ticket_merge.ticket_monthly_merge(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(merge_log, sql.MERGED_TICKET_EXPORTS, awkward_dir)
    store = Store(spark, str(tmp_path))
    assert store.version == merge_log.count()
    ticket_ids = values(store.read("tickets"), "ticket_id")
    assert (
        len(ticket_ids)
        == len(set(ticket_ids))
        == sum(values(merge_log, "rows_inserted"))
    )
    assert store.read("quarantine").count() == sum(values(merge_log, "rows_invalid"))

    ticket_merge.ticket_monthly_merge(spark, awkward_dir, str(tmp_path))
    assert Store(spark, str(tmp_path)).version == store.version


def test_ticket_merge_is_insert_only(spark, tmp_path):
    january = [ticket(ticket_id="T", csat_score="2")]
    february = [
        ticket(ticket_id=ticket_id, exported_at="2024-02-01 00:00:00")
        for ticket_id in "TU"
    ]
    for month, export in {"january": january, "february": february}.items():
        write_table(tmp_path / month, "support_tickets", export)
        merge_log = ticket_merge.ticket_monthly_merge(
            spark, f"{tmp_path}/{month}", f"{tmp_path}/out"
        )
    assert values(merge_log) == [
        ("2024-01", 1, 0, 0, 1, 0, 1),
        ("2024-02", 2, 0, 1, 1, 1, 2),
    ]
    stored = Store(spark, f"{tmp_path}/out").read("tickets")
    assert sorted(values(stored, "ticket_id", "csat_score")) == [("T", 2), ("U", 4)]


def test_ticket_merge_fails_when_merged_export_has_new_rows(spark, tmp_path):
    export = [ticket()]
    write_table(tmp_path, "support_tickets", export)
    ticket_merge.ticket_monthly_merge(spark, str(tmp_path), f"{tmp_path}/out")
    write_table(tmp_path, "support_tickets", [*export, ticket()])
    with pytest.raises(
        ValueError, match="export 2024-01 has 2 rows but was merged with 1"
    ):
        ticket_merge.ticket_monthly_merge(spark, str(tmp_path), f"{tmp_path}/out")


def make_exported_ticket(month, ticket_id, **overrides):
    return ticket(
        ticket_id=ticket_id, exported_at=f"2024-{month:02d}-15 08:00:00", **overrides
    )


def test_ticket_backfill_does_not_rescan_input_per_export(spark, tmp_path):
    rows = [
        make_exported_ticket(month, f"{month}-{n}")
        for month in range(1, 6)
        for n in range(400)
    ]
    write_table(tmp_path, "support_tickets", rows)
    with stage_totals(spark) as metrics:
        merge_log = ticket_merge.ticket_monthly_merge(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert values(merge_log, "rows_inserted") == [400] * 5
    assert len(rows) <= metrics["rows_read"] < 10 * len(rows)


def test_ticket_backfill_handles_null_ids_duplicates_and_exports_without_inserts(
    spark, tmp_path
):
    duplicate = make_exported_ticket(2, "U", csat_score="3")
    rows = [
        make_exported_ticket(4, "T", csat_score="5"),
        make_exported_ticket(1, "T", csat_score=None),
        make_exported_ticket(2, "T", csat_score="5", row_id=None),
        make_exported_ticket(2, "T", csat_score="1"),
        make_exported_ticket(2, None, csat_score="2"),
        make_exported_ticket(2, None, csat_score="5"),
        duplicate,
        duplicate,
        make_exported_ticket(4, None, csat_score="5"),
        make_exported_ticket(5, "", created_date=None),
        make_exported_ticket(5, "T", csat_score="5"),
    ]
    write_table(tmp_path, "support_tickets", rows)
    merge_log = ticket_merge.ticket_monthly_merge(
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    assert values(merge_log) == [
        ("2024-01", 1, 1, 0, 0, 0, 0),
        ("2024-02", 6, 0, 3, 3, 3, 3),
        ("2024-04", 2, 0, 2, 0, 0, 3),
        ("2024-05", 2, 0, 1, 1, 0, 4),
    ]
    store = Store(spark, f"{tmp_path}/out")
    scores = index_by_key(store.read("tickets"), "ticket_id", "csat_score")
    assert scores == {"T": 1, None: 2, "U": 3, "": 4}
    assert values(store.read("quarantine"), "ticket_id", "csat_score") == [("T", None)]
