"""Jobs whose output is not fixed by SQL: tolerance, invariants and round trips."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import D, event, line, make_db, order
from pyspark.sql import functions as F

from reelmart.operators import analytics, catalog, customers, purge, quality
from reelmart.plans import jobs
from reelmart.plans.checkout import checkout_batch
from reelmart.plans.migration import migrate
from reelmart.plans.sql_functions import register_sql
from reelmart.sources import load_tables
from reelmart.sources.catalogue_json import read_catalogue
from reelmart.sources.schemas import RAW_TABLES
from reelmart.sources.tables import SchemaMismatch, load_checked_tables
from reelmart.streaming import ledger as ledger_stream


@pytest.fixture(scope="module")
def mid(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def test_approx_distinct_cities_within_tolerance(spark, mid):
    db = load_tables(spark, mid)
    approx = analytics.approx_distinct_cities(db)
    exact = (db.shop_orders.select("customerid", F.date_format("orderdate", "yyyyMM").alias("month"))
             .join(db.customers.filter(F.col("creditcardtype").isNotNull())
                   .select("customerid", F.col("creditcardtype").alias("card_type"), "city"), "customerid")
             .groupBy("month", "card_type").agg(F.count_distinct("city").alias("exact")))
    joined = exact.join(approx, ["month", "card_type"], "full").collect()
    assert all(r["cities"] is not None and r["exact"] is not None for r in joined)
    within = [abs(r["cities"] - r["exact"]) <= 0.05 * r["exact"] for r in joined]
    assert sum(within) >= 0.95 * len(within)
    assert all(r["cities"] > 0 for r in joined if r["exact"] > 0)


def test_top_products_bound(spark, mid):
    db = load_tables(spark, mid)
    top = {r["prod_id"]: r["units"] for r in analytics.top_products(db, 20).collect()}
    exact = (db.orderdetail.join(analytics.closed_orders(db).select("orderid"), "orderid")
             .groupBy("prod_id").agg(F.sum("quantity").alias("u")).collect())
    units = sorted((r["u"] for r in exact), reverse=True)
    total = sum(units)
    kth = units[19]
    must = {r["prod_id"] for r in exact if r["u"] > kth + 0.01 * total}
    assert must <= set(top) and len(top) == 20


def test_register_customers_numbering(spark, mid):
    db = load_tables(spark, mid)
    fresh = customers.new_customers(db, seed=1).orderBy("event_id").collect()
    base = analytics.max_key(db.customers, "customerid")
    assert [r["customerid"] for r in fresh] == list(range(base + 1, base + 1 + len(fresh)))
    assert all(0 <= r["balance"] <= 10000 for r in fresh)
    assert any(r["balance"] % 100 for r in fresh)
    valid = quality.validate_signups(db).filter(F.col("reason").isNull()).count()
    assert len(fresh) == valid > 0


def test_schema_mismatch_fails(spark, small, tmp_path):
    for name in RAW_TABLES:
        os.symlink(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    os.remove(tmp_path / "products.parquet")
    pq.write_table(pa.table({"prod_id": pa.array(["x"]), "movieid": pa.array([1]),
                             "price": pa.array([1.5]), "description": pa.array(["d"])}),
                   tmp_path / "products.parquet")
    with pytest.raises(SchemaMismatch):
        load_checked_tables(spark, str(tmp_path))


def test_clustered_orders_layout(spark, small):
    out = jobs.write_clustered_orders_job(spark, small)
    db = load_tables(spark, small)
    assert out.count() == db.shop_orders.count()
    path = out.inputFiles()[0]
    assert "/month=" in path


def test_catalogue_round_trip(spark, small, tmp_path):
    out = jobs.read_catalogue_json_job(spark, small)
    db = load_tables(spark, small)
    assert out.count() == db.imdb_movies.count()
    assert sorted(r["id"] for r in out.collect()) == sorted(r["movieid"] for r in db.imdb_movies.collect())
    # A made-up catalogue file in the pretty-printed, one-object layout.
    doc = {"peliculas": [{"id": 1, "titulo": "Sample", "poster": "p.jpg", "director": "Someone",
                          "precio": 10, "categoria": ["Drama", "War"], "duracion": "100 min",
                          "anno": 1999, "descripcion_resumen": "s", "descripcion_extra": "e",
                          "actores": [{"nombre": "A", "personaje": "B", "foto": "f.jpg"}]}]}
    (tmp_path / "catalogue.json").write_text(json.dumps(doc, indent=2))
    films = read_catalogue(spark, str(tmp_path / "catalogue.json")).collect()
    assert len(films) == 1 and films[0]["categoria"] == ["Drama", "War"]
    assert films[0]["actores"][0]["nombre"] == "A"


def test_orphan_side_table_matches_counts(spark, small):
    db = load_tables(spark, small)
    orphans = quality.orphan_rows(db)
    counts = quality.count_orphans(orphans)
    assert orphans.count() == sum(r["orphans"] for r in counts.collect())
    assert counts.count() == len(quality.FOREIGN_KEYS)


def test_cascade_delete_leaves_no_orphans(spark, small):
    db = load_tables(spark, small)
    ids = [r["customerid"] for r in db.customers.limit(5).collect()]
    result = purge.cascade_delete(db, db.customers.filter(F.col("customerid").isin(ids)))
    assert result["shop_orders"].filter(F.col("customerid").isin(ids)).count() == 0
    gone = result["deleted_shop_orders"].select("orderid")
    assert result["orderdetail"].join(gone, "orderid", "left_semi").count() == 0
    counts = {r["table"]: (r["remaining"], r["deleted"]) for r in purge.delete_counts(result).collect()}
    assert sum(counts["orderdetail"]) == db.orderdetail.count()
    assert counts["customers"][1] == 5


def test_ledger_stream_conserves_stock(spark, small, tmp_path):
    db = load_tables(spark, small)
    out = str(tmp_path / "ledger")
    summary = ledger_stream.stream_ledger(spark, f"{small}/shop_events.parquet", db, out,
                                          f"{out}/_ck", seed=3).collect()
    assert summary and sum(r["events"] for r in summary) > 0
    state = ledger_stream.current_state(spark, db, f"{out}/state")
    inventory = state.inventory
    before = {r["prod_id"]: (r["stock"], r["sales"]) for r in db.inventory.collect()}
    after = inventory.collect()
    assert len(after) == len(before)
    for r in after:
        stock, sales = before[r["prod_id"]]
        if stock is not None:
            assert r["stock"] >= 0
            assert r["stock"] + r["sales"] == stock + sales
    customers_after = state.customers
    assert customers_after.count() == customers_after.select("customerid").distinct().count()
    added = sum(r["new_customers"] for r in summary)
    assert customers_after.count() == db.customers.count() + added
    orders_after = state.shop_orders
    assert orders_after.count() == orders_after.select("orderid").distinct().count()
    assert state.orderdetail.count() == db.orderdetail.count()
    sold = sum(r["sales"] for r in after) - sum(v[1] for v in before.values())
    assert (sold > 0) == (sum(r["accepted"] for r in summary) > 0)


def test_sql_functions_match_operators(spark, small):
    db = load_tables(spark, small)
    register_sql(spark, db)
    genre = jobs.busiest_genre(db)
    sql_rows = spark.sql(f"SELECT * FROM top_actors('{genre}', 5)").collect()
    op_rows = analytics.top_actors(db, genre).collect()
    assert sorted(map(tuple, sql_rows)) == sorted(map(tuple, op_rows))
    sql_hits = spark.sql("SELECT * FROM search_movies('the', array('%a%'))").collect()
    op_hits = catalog.search_movies(db, "the", ["%a%"]).collect()
    assert sorted(map(tuple, sql_hits)) == sorted(map(tuple, op_hits))
    months = spark.sql("SELECT month_text(DATE'2016-04-09') AS m").first()["m"]
    assert months == "201604"


def test_latin9_csv_dump_loads(spark, tmp_path):
    import gzip
    from reelmart.sources.tables import read_table
    # Made-up names with Latin-9 letters for the test.
    with gzip.open(tmp_path / "imdb_people.csv.gz", "wb") as f:
        f.write("personid,name\n1,\"Müller, Jürgen\"\n2,\"Œuvre, Zoë\"\n".encode("iso-8859-15"))
    people = read_table(spark, str(tmp_path), "imdb_people", "csv", "ISO-8859-15").collect()
    assert [(r["personid"], r["name"]) for r in people] == [(1, "Müller, Jürgen"), (2, "Œuvre, Zoë")]


def test_bucketed_orders_join_without_shuffle(spark, small, tmp_path):
    from reelmart.sources.sinks import write_bucketed
    db = load_tables(spark, small)
    orders = write_bucketed(db.shop_orders, "bucketed_orders", str(tmp_path / "o"), "orderid", 4)
    lines = write_bucketed(db.orderdetail, "bucketed_lines", str(tmp_path / "l"), "orderid", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lines.join(orders, "orderid")
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            joined.explain()
        assert "SortMergeJoin" in buffer.getvalue() and "Exchange" not in buffer.getvalue()
        assert joined.count() == db.orderdetail.join(db.shop_orders, "orderid").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_profiles_by_username_include_namesakes(spark):
    from helpers import make_db
    db = make_db(spark, customers=[dict(customerid=1, username="sam", balance=None, loyalty=7),
                                   dict(customerid=2, username="sam", balance=500, loyalty=None),
                                   dict(customerid=3, username="kim", balance=1, loyalty=1)])
    out = customers.customer_profiles(db, ["sam", "sam", "nobody"], by="username")
    assert sorted((r["customerid"], r["balance"], r["loyalty"]) for r in out.collect()) == [
        (1, 0, 7), (2, 500, 0)]


def test_documents_written_as_nested_json(spark, small, tmp_path):
    from reelmart.operators import documents
    from reelmart.sources.sinks import write_documents
    db = load_tables(spark, small)
    docs = documents.export_documents(db, jobs.busiest_country(db), 50)
    write_documents(docs, str(tmp_path / "docs"), fmt="json")
    back = spark.read.schema(docs.schema).json(str(tmp_path / "docs"))
    assert back.count() == docs.count()
    assert dict(back.dtypes)["related_movies"] == "array<struct<title:string,year:smallint>>"
    write_documents(docs.limit(3), str(tmp_path / "docs"), fmt="json")
    assert spark.read.schema(docs.schema).json(str(tmp_path / "docs")).count() == 3


def test_json_tables_load(spark, small, tmp_path):
    from reelmart.sources.tables import read_table
    db = load_tables(spark, small)
    db.imdb_movies.write.json(str(tmp_path / "imdb_movies.json"))
    back = read_table(spark, str(tmp_path), "imdb_movies", "json")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, db.imdb_movies.collect()))


def test_settlement_conserves_stock_plus_sales(spark, small):
    from reelmart.operators import ledger
    db = load_tables(spark, small)
    result = ledger.settle(db)
    after = {r["prod_id"]: r for r in ledger.apply_inventory_sales(db, result.accepted_lines).collect()}
    for r in db.inventory.collect():
        a = after[r["prod_id"]]
        if r["stock"] is not None:
            assert a["stock"] >= 0
            assert a["stock"] + a["sales"] == r["stock"] + r["sales"]


def test_backfill_is_idempotent(spark, small):
    from reelmart.operators import migrate
    db = load_tables(spark, small)
    once = migrate.backfill_order_totals(db)
    twice = migrate.backfill_order_totals(db.replace(shop_orders=once))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_promos_do_not_compound(spark, small):
    from reelmart.operators import ledger
    db = load_tables(spark, small)
    first = ledger.repriced_lines(db)
    lines = (db.orderdetail.join(first.select("orderid", "prod_id").distinct(), ["orderid", "prod_id"],
                                 "left_anti")
             .unionByName(first.select("orderid", "prod_id", "price", "quantity")))
    second = ledger.repriced_lines(db.replace(orderdetail=lines))
    cols = ("orderid", "prod_id", "price", "netamount", "totalamount")
    assert sorted(tuple(r[c] for c in cols) for r in first.collect()) == sorted(
        tuple(r[c] for c in cols) for r in second.collect())


def test_migration_writes_every_table(spark, small):
    summary = {r["table"]: r["rows"] for r in jobs.migrate_schema_job(spark, small).collect()}
    db = load_tables(spark, small)
    expected = {"orderdetail_merged", "key_violations", "customers", "imdb_movies", "alerts",
                "imdb_genres", "imdb_genremovies", "imdb_countries", "imdb_countrymovies",
                "imdb_languages", "imdb_languagemovies", "orderdetail", "orders",
                "products", "inventory", "imdb_credits"}
    assert set(summary) == expected
    assert summary["orders"] == db.shop_orders.count()
    assert summary["customers"] == db.customers.count()
    assert summary["orderdetail"] == summary["orderdetail_merged"]
    assert summary["imdb_genres"] == db.imdb_moviegenres.select("genre").distinct().count()
    assert summary["alerts"] == 0
    assert summary["products"] == db.products.count()
    assert summary["imdb_credits"] == db.imdb_credits.select("personid", "movieid", "role").distinct().count()


def test_migrated_tables_hold_clean_values(spark, tmp_path):
    cast = dict(personid=1, movieid=1, role="actor")
    db = make_db(spark, imdb_credits=[cast, cast, cast | {"role": "director"}],
                 imdb_movielanguages=[dict(movieid=1, language="French", extrainformation="dubbed")],
                 products=[dict(prod_id=7, movieid=1)], inventory=[dict(prod_id=7, stock=3)])
    paths = migrate(db, str(tmp_path), 2020)
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    assert sorted(r.role for r in tables["imdb_credits"].collect()) == ["actor", "director"]
    assert [r.extra_information for r in tables["imdb_languagemovies"].collect()] == ["dubbed"]
    assert [(r.prod_id, r.stock) for r in tables["inventory"].collect()] == [(7, 3)]


def test_search_text_may_hold_a_backslash_or_wildcard(spark):
    db = make_db(spark, imdb_movies=[dict(movieid=1, movietitle="A\\b (1998)"), dict(movieid=2, movietitle="Ab (1998)")],
                 imdb_moviegenres=[dict(movieid=1, genre="Drama"), dict(movieid=2, genre="Drama")])
    assert [r.movieid for r in catalog.search_movies(db, "a\\B").collect()] == [1]
    assert catalog.search_movies(db, "a%b").collect() == []


def test_genre_patterns_may_hold_a_backslash(spark):
    db = make_db(spark, imdb_movies=[dict(movieid=1, movietitle="A (1998)"), dict(movieid=2, movietitle="B (1998)")],
                 imdb_moviegenres=[dict(movieid=1, genre="Sci\\Fi"), dict(movieid=2, genre="Sci%Fi")])
    register_sql(spark, db)
    for pattern, expected in (("Sci\\F%", [1]), ("%\\", []), ("Sci\\%Fi", [1]), ("S%i", [1, 2])):
        assert sorted(r.movieid for r in catalog.search_movies(db, "", [pattern]).collect()) == expected
        found = spark.sql("SELECT * FROM search_movies('', array(:pattern))", {"pattern": pattern})
        assert sorted(r.movieid for r in found.collect()) == expected


def test_checkout_charges_the_cart_and_opens_the_next(spark, tmp_path):
    db = make_db(spark,
                 customers=[dict(customerid=1, balance=5000, loyalty=0), dict(customerid=2, balance=1, loyalty=0)],
                 products=[dict(prod_id=7, movieid=1)], inventory=[dict(prod_id=7, stock=3, sales=0)],
                 shop_orders=[order(10, 1, "2023-01-01", net="0", total="0"), order(11, 2, "2023-01-01", net="0", total="0")],
                 orderdetail=[line(10, 7, "20.00", 2), line(11, 7, "20.00", 1)],
                 shop_events=[event(5, "checkout", customerid=1, method="use_balance"),
                              event(6, "checkout", customerid=2, method="use_balance")])
    out = checkout_batch(db, str(tmp_path), dt.datetime(2023, 11, 2)).orderBy("event_id").collect()
    assert [(r.verdict, r.decision, r.debit, r.points) for r in out] == [
        ("approved", "accepted", 2300, 115), ("refused", None, 0, 0)]
    orders = {r.orderid: r for r in spark.read.parquet(str(tmp_path / "shop_orders")).collect()}
    assert (orders[10].status, orders[10].netamount, orders[10].totalamount) == ("Paid", D("20.00"), D("23.00"))
    assert (orders[11].status, orders[11].totalamount) == (None, D("0"))
    assert (orders[12].customerid, orders[12].status, orders[12].orderdate) == (1, None, dt.date(2023, 11, 2))
    assert set(orders) == {10, 11, 12}
