"""Streams give the batch result, whatever the batching, with replays and a restart."""

from __future__ import annotations

import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import D, event, make_db, order
from reelmart.operators import carts, customers, ledger, quality
from reelmart.operators.events import LINE_CHANGE_KINDS, events_of
from reelmart.sources import load_tables
from reelmart.streaming import upkeep


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def _split_log(src: str, folder: str, parts: int) -> list[str]:
    """Write the log as ``parts`` files in order of arrival, each ending with a replay of its first row.

    Events that arrive late then come in a later file than events after them.
    """
    table = pq.read_table(src)
    size = table.num_rows // parts + 1
    paths = []
    for i in range(parts):
        part = table.slice(i * size, size)
        path = f"{folder}/part-{i}.parquet"
        paths.append(path)
        pq.write_table(pa.concat_tables([part, part.slice(0, 1)]), path)
    return paths


def _run_in_two_goes(small, tmp, start, table="shop_events"):
    """Run a stream over the first two files, then again after the third arrives."""
    src = f"{small}/{table}.parquet"
    staging = tempfile.mkdtemp(dir=tmp)
    files = _split_log(src, staging, 3)
    live = tempfile.mkdtemp(dir=tmp)
    out = tempfile.mkdtemp(dir=tmp)
    for f in files[:2]:
        shutil.copy(f, live)
    start(live, out, f"{out}/_ck")
    shutil.copy(files[2], live)
    return start(live, out, f"{out}/_ck")


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_order_totals_stream_equals_batch(spark, small, tmp_path):
    db = load_tables(spark, small)
    result = _run_in_two_goes(small, str(tmp_path), lambda live, out, ck: upkeep.stream_order_totals(
        spark, live, db.shop_orders, out, ck))
    changes = events_of(db.shop_events, *LINE_CHANGE_KINDS).withColumn(
        "op", F.regexp_replace("kind", "^line_", ""))
    expected = ledger.order_deltas(db.shop_orders, changes)
    assert rows(result, "orderid", "netamount", "totalamount") == rows(
        expected, "orderid", "netamount", "totalamount")


def test_topup_stream_equals_batch(spark, small, tmp_path):
    db = load_tables(spark, small)
    result = _run_in_two_goes(small, str(tmp_path), lambda live, out, ck: upkeep.stream_wallet_topups(
        spark, live, db.customers, out, ck))
    payers = db.shop_events.filter(F.col("kind") == "topup").select("customerid")
    expected = customers.top_up_balances(db).join(payers, "customerid", "left_semi")
    assert rows(result, "customerid", "balance") == rows(expected, "customerid", "balance")


def test_signup_stream_equals_batch(spark, small, tmp_path):
    db = load_tables(spark, small)
    result = _run_in_two_goes(small, str(tmp_path), lambda live, out, ck: upkeep.stream_signup_quarantine(
        spark, live, db.customers, out, ck))
    expected = quality.validate_signups(db)
    assert rows(result, "event_id", "reason") == rows(expected, "event_id", "reason")


def test_cart_stream_equals_batch(spark, small, tmp_path):
    db = load_tables(spark, small)
    result = _run_in_two_goes(small, str(tmp_path), lambda live, out, ck: upkeep.stream_cart_lines(
        spark, live, db.shop_orders, db.orderdetail, db.products, db.inventory, out, ck))
    expected = carts.apply_cart_commands(db)["lines"]
    assert rows(result, "orderid", "prod_id", "quantity") == rows(
        expected, "orderid", "prod_id", "quantity")


def test_stock_alerts_do_not_depend_on_the_cut(spark, small, tmp_path):
    db = load_tables(spark, small)
    alerts = _run_in_two_goes(small, tmp_path, lambda live, out, ck: upkeep.stream_stock_alerts(
        spark, live, db.inventory, out, ck), "accepted_sales")
    stock = {r["prod_id"]: r["stock"] for r in db.inventory.collect()}
    last, seen = {}, set()
    for r in sorted(spark.read.parquet(f"{small}/accepted_sales.parquet").collect(), key=lambda r: r["sale_id"]):
        if r["sale_id"] not in seen and stock.get(r["prod_id"]):
            seen.add(r["sale_id"])
            stock[r["prod_id"]] -= r["quantity"]
            if stock[r["prod_id"]] == 0:
                last[r["prod_id"]] = r["sale_id"]
    assert last and dict(rows(alerts, "prod_id", "sale_id")) == last


def test_ledger_batch_runs_again_from_the_same_state(spark, small, tmp_path):
    from reelmart.streaming import ledger as ledger_stream
    db = load_tables(spark, small)
    out = str(tmp_path / "out")

    def run(checkpoint):
        ledger_stream.stream_ledger(spark, f"{small}/shop_events.parquet", db, out, str(tmp_path / checkpoint))
        return rows(ledger_stream.current_state(spark, db, f"{out}/state").shop_orders, "orderid", "customerid", "status")

    first = sorted(run("one"), key=str)
    assert sorted(run("two"), key=str) == first


def test_totals_and_stock_are_right_after_every_batch(spark, tmp_path):
    db = make_db(spark, shop_orders=[order(1, 1, "2023-10-01", "Paid", tax="10", net="10.00", total="11.00"),
                                     order(2, 1, "2023-10-01", "Paid", tax="10", net="5.00", total="5.50")],
                 inventory=[dict(prod_id=1, stock=3, sales=0), dict(prod_id=2, stock=5, sales=0)])
    first = event(1, "line_insert", orderid=1, new_price="2.00")
    changes = [[first, event(4, "line_delete", orderid=2, old_price="1.00")],
               [first, event(2, "line_update", orderid=1, old_price="2.00", new_price="3.00")]]
    sales = [[(2, 1, 2), (3, 2, 1)], [(2, 1, 2), (1, 1, 1)]]
    totals = [[(1, D("12.00"), D("13.20")), (2, D("4.00"), D("4.40"))], [(1, D("13.00"), D("14.30")), (2, D("4.00"), D("4.40"))]]
    stock = [[(1, 2, 1), (2, 3, 4)], [(1, 2, 0), (2, 3, 4)]]
    log, sold, out = (str(tmp_path / name) for name in ("log", "sold", "out"))
    for i in (0, 1):
        make_db(spark, shop_events=changes[i]).shop_events.coalesce(1).write.mode("append").parquet(log)
        spark.createDataFrame([(s, None, p, q) for s, p, q in sales[i]], upkeep.SALES_SCHEMA).coalesce(1).write.mode("append").parquet(sold)
        # The second time, a new checkpoint makes the stream run everything again.
        for checkpoint in ("one", "two")[:i + 1]:
            result = upkeep.stream_order_totals(spark, log, db.shop_orders, f"{out}/orders", f"{out}/{checkpoint}/orders")
            assert rows(result, "orderid", "netamount", "totalamount") == totals[i]
        alerts = upkeep.stream_stock_alerts(spark, sold, db.inventory, f"{out}/sales", f"{out}/one/sales")
        assert rows(upkeep.current_rows(spark, f"{out}/sales/stock", upkeep.STOCK_SCHEMA), "prod_id", "sale_id", "stock") == stock[i]
        assert rows(alerts, "prod_id") == [(1,)][:i]
