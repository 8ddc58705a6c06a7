"""Hand-worked cases for the operators, including odd rows (NULLs, repeats, ties)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import D, event, line, make_db, order
from reelmart.operators import analytics, carts, documents, ledger, migrate, purge, quality
from reelmart.operators.catalog import movie_genres


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_merge_duplicate_lines_averages_and_sums(spark):
    db = make_db(spark, orderdetail=[line(1, 10, "4.00", 1), line(1, 10, "6.00", 2),
                                     line(1, 11, "3.00", 1), line(2, 10, None, 4), line(2, 10, None, 1)])
    merged = migrate.merge_duplicate_lines(db.orderdetail)
    assert rows(merged, "orderid", "prod_id", "price", "quantity") == [
        (1, 10, D("5.00"), 3), (1, 11, D("3.00"), 1), (2, 10, None, 5)]
    again = migrate.merge_duplicate_lines(merged)
    assert rows(again, "orderid", "prod_id", "price", "quantity") == rows(
        merged, "orderid", "prod_id", "price", "quantity")


def test_split_year_range(spark):
    db = make_db(spark, imdb_movies=[dict(movieid=i, movietitle="t", year=y) for i, y in
                                     enumerate(["1998", "1998-1999", "1998-", None, "abc"])])
    out = migrate.split_year_range(db.imdb_movies)
    assert rows(out, "movieid", "start_year", "end_year") == [
        (0, 1998, 1998), (1, 1998, 1999), (2, 1998, None), (3, None, None), (4, None, None)]


def test_strip_title_tag_keeps_all_but_last_tag(spark):
    titles = ["A, The (1998/I)", "A (1998) (TV)", "Plain", "B (1998-2003)"]
    db = make_db(spark, imdb_movies=[dict(movieid=i, movietitle=t, year="1998") for i, t in enumerate(titles)],
                 imdb_moviecountries=[dict(movieid=i, country="UK") for i in range(4)])
    out = documents.latest_by_country(db, "UK", 10)
    assert dict(rows(out, "movieid", "title")) == {0: "A, The", 1: "A (1998)", 2: None, 3: None}


def test_deflate_rounds_unit_price_before_multiplying(spark):
    db = make_db(spark, products=[dict(prod_id=1, movieid=1, price=D("10.00"), description="d")],
                 shop_orders=[order(7, 1, "2019-05-01", "Paid")],
                 orderdetail=[line(7, 1, "30.00", 3), line(8, 1, "5.00", 1)])
    out = migrate.deflate_line_prices(db, 2021)
    assert rows(out, "orderid", "price") == [(7, D("28.83")), (8, D("5.00"))]


def test_backfill_totals(spark):
    db = make_db(spark, shop_orders=[order(1, 1, "2020-01-01", "Paid"), order(2, 1, "2020-01-01", "Paid"),
                                     order(3, 1, "2020-01-01", "Paid", net="1.00", total="1.15")],
                 orderdetail=[line(1, 1, "20.00", 1), line(1, 2, "8.83", 1), line(1, 3, None, 1),
                              line(3, 1, "9.00", 1)])
    out = migrate.backfill_order_totals(db)
    assert rows(out, "orderid", "netamount", "totalamount") == [
        (1, D("28.83"), D("33.15")), (2, None, None), (3, D("1.00"), D("1.15"))]


def test_top_sales_keeps_ties_and_skips_carts(spark):
    db = make_db(
        spark,
        imdb_movies=[dict(movieid=m, movietitle=f"F{m}", year="2000") for m in (1, 2, 3)],
        products=[dict(prod_id=m, movieid=m, price=D("1.00"), description="d") for m in (1, 2, 3)],
        shop_orders=[order(1, 1, "2020-03-01", "Paid"), order(2, 1, "2020-04-01", "Shipped"),
                     order(3, 2, "2020-05-01", None)],
        orderdetail=[line(1, 1, "1.00", 5), line(2, 2, "1.00", 2), line(2, 2, "1.00", 3),
                     line(3, 3, "1.00", 9)])
    out = analytics.top_sales(db, 2021, 2019)
    assert rows(out, "year", "movieid", "sales") == [(2020, 1, 5), (2020, 2, 5)]


def test_top_actors_needs_a_director_and_five_films(spark):
    people = [dict(personid=p, name=n) for p, n in [(1, "X"), (2, "Y"), (3, "Z"), (90, "D1"), (91, "D2")]]
    films = [dict(movieid=m, movietitle=f"F{m}", year=str(1990 + m)) for m in range(1, 11)]
    genres = [dict(movieid=m, genre="Drama") for m in range(1, 11)]
    credits = ([dict(personid=1, movieid=m, role="actor") for m in range(1, 6)]
               + [dict(personid=2, movieid=m, role="actor") for m in range(1, 5)]
               + [dict(personid=3, movieid=m, role="actor") for m in range(6, 11)]
               + [dict(personid=90, movieid=1, role="director"), dict(personid=91, movieid=1, role="director"),
                  dict(personid=90, movieid=7, role="director")])
    db = make_db(spark, imdb_people=people, imdb_movies=films, imdb_moviegenres=genres, imdb_credits=credits)
    out = analytics.top_actors(db, "Drama")
    assert rows(out, "actor", "num", "debut", "movieid", "director") == [
        ("X", 5, 1991, 1, "D1"), ("X", 5, 1991, 1, "D2")]


def _genre_db(spark, sets):
    films = [dict(movieid=i, movietitle=n, year=str(2000 + i)) for i, n in enumerate(sets)]
    genres = [dict(movieid=i, genre=g) for i, n in enumerate(sets) for g in sets[n]]
    return make_db(spark, imdb_movies=films, imdb_moviegenres=genres)


def test_related_lists_follow_set_rules(spark):
    db = _genre_db(spark, {"A": ["x", "y"], "B": ["x", "y", "z"], "C": ["x"], "D": []})
    most = documents.most_related_movies(db)
    assert rows(most, "movieid", "related_movieid") == [(0, 1), (2, 0), (2, 1)]
    rel = documents.related_movies(db)
    assert rows(rel, "movieid", "related_movieid", "shared") == [(0, 2, 1), (1, 0, 2)]


def test_line_changes_round_per_change(spark):
    db = make_db(spark, shop_orders=[order(1, 1, "2023-01-01", None, net="0.00", total="0.00")],
                 inventory=[dict(prod_id=5, stock=1, sales=0)],
                 shop_events=[event(1, "line_insert", orderid=1, prod_id=9, new_price="0.10", quantity=1),
                              event(2, "line_insert", orderid=1, prod_id=9, new_price="0.10", quantity=1),
                              event(2, "line_insert", orderid=1, prod_id=9, new_price="0.10", quantity=1),
                              event(3, "line_insert", orderid=1, prod_id=5, new_price="9.00", quantity=2)])
    out = ledger.apply_line_changes(db)
    assert rows(out["orders"], "orderid", "netamount", "totalamount") == [(1, D("0.20"), D("0.24"))]
    assert rows(out["rejected"], "event_id") == [(3,)]


def _settle_db(spark, stock, wants):
    orders = [order(i + 1, i + 1, "2023-01-01", None, total="1.00") for i in range(len(wants))]
    lines = [line(i + 1, pid, "1.00", q) for i, w in enumerate(wants) for pid, q in w.items()]
    events = [event(100 + i, "status_change", orderid=i + 1, status="Paid") for i in range(len(wants))]
    inventory = [dict(prod_id=p, stock=s, sales=0) for p, s in stock.items()]
    return make_db(spark, shop_orders=orders, orderdetail=lines, shop_events=events, inventory=inventory,
                   customers=[dict(customerid=i + 1, username=f"u{i}") for i in range(len(wants))])


def sequential(stock, wants):
    stock = dict(stock)
    out = []
    for w in wants:
        ok = all(stock.get(p) is None or q <= stock[p] for p, q in w.items())
        if ok:
            for p, q in w.items():
                if stock.get(p) is not None:
                    stock[p] -= q
        out.append(ok)
    return out, stock


def test_settle_in_sequence(spark):
    db = _settle_db(spark, {1: 5}, [{1: 3}, {1: 3}, {1: 2}])
    result = ledger.settle(db)
    assert rows(result.decisions, "orderid", "decision") == [(1, "accepted"), (2, "rejected"), (3, "accepted")]
    inv = ledger.apply_inventory_sales(db, result.accepted_lines)
    assert rows(inv, "prod_id", "stock", "sales") == [(1, 0, 5)]
    alerts = ledger.raise_stock_alerts(db, result.accepted_lines, inv, dt.datetime(2023, 12, 31))
    assert rows(alerts, "inventoryid") == [(1,)]
    one_round = ledger.settle(db, max_rounds=1).decisions
    assert dict(rows(one_round, "orderid", "decision"))[1] == "accepted"


def test_settle_equals_sequential_loop_on_random_contention(spark):
    import random
    rnd = random.Random(7)
    stock = {p: rnd.randint(0, 6) for p in range(1, 5)}
    wants = [{p: rnd.randint(1, 3) for p in rnd.sample(range(1, 6), rnd.randint(1, 3))} for _ in range(30)]
    db = _settle_db(spark, stock, wants)
    expected, _ = sequential(stock, wants)
    got = dict(rows(ledger.settle(db).decisions, "orderid", "decision"))
    assert [got[i + 1] == "accepted" for i in range(len(wants))] == expected


def test_charge_and_reward_money(spark):
    db = make_db(spark, customers=[dict(customerid=1, username="u", balance=5000, loyalty=None)],
                 shop_orders=[order(1, 1, "2023-01-01", None, net="28.83", total="33.15")],
                 shop_events=[event(1, "checkout", customerid=1, method="use_money")])
    decisions = spark.createDataFrame([(1, 1, 5, "accepted")], "orderid bigint, customerid bigint, seq bigint, decision string")
    out = ledger.charge_and_reward(db, decisions)
    assert rows(out, "customerid", "balance", "loyalty") == [(1, 1685, 166)]


def test_promo_reprices_from_list_price(spark):
    db = make_db(spark, products=[dict(prod_id=1, movieid=1, price=D("10.00"), description="d")],
                 shop_orders=[order(1, 1, "2023-01-01", None)],
                 orderdetail=[line(1, 1, "10.00", 1)],
                 shop_events=[event(1, "promo", customerid=1, promo=50), event(2, "promo", customerid=1, promo=10)])
    out = ledger.apply_promos(db)
    assert rows(out, "orderid", "price", "netamount", "totalamount") == [(1, D("9.00"), D("9.00"), D("10.35"))]


def test_quote_guest_cart(spark):
    db = make_db(spark, products=[dict(prod_id=1, movieid=1, price=D("12.99"), description="d"),
                                  dict(prod_id=2, movieid=1, price=D("5.00"), description="d")],
                 inventory=[dict(prod_id=2, stock=0, sales=0)],
                 shop_events=[event(1, "guest_set", cart_id=9, prod_id=1, quantity=2),
                              event(2, "guest_set", cart_id=9, prod_id=2, quantity=1),
                              event(3, "guest_set", cart_id=8, prod_id=1, quantity=1),
                              event(4, "guest_set", cart_id=8, prod_id=1, quantity=0)])
    out = carts.quote_guest_carts(db)
    assert rows(out, "cart_id", "lines", "amount", "total") == [(9, 2, D("25.98"), D("29.88"))]


def test_cart_commands_refuse_above_stock(spark):
    db = make_db(spark, products=[dict(prod_id=1, movieid=1, price=D("2.00"), description="d")],
                 inventory=[dict(prod_id=1, stock=5, sales=0)],
                 shop_orders=[order(1, 1, "2023-01-01", None)],
                 shop_events=[event(1, "cart_add", cart_id=1, prod_id=1, quantity=1),
                              event(2, "cart_add", cart_id=1, prod_id=1, quantity=1),
                              event(3, "cart_set", cart_id=1, prod_id=1, quantity=9)])
    out = carts.apply_cart_commands(db)
    assert rows(out["lines"], "orderid", "prod_id", "quantity", "price") == [(1, 1, 2, D("4.00"))]
    assert rows(out["refused"], "event_id") == [(3,)]
    assert rows(out["changes"], "op", "new_quantity") == [("insert", 2)]


def test_cart_set_without_quantity_changes_nothing(spark):
    db = make_db(spark, products=[dict(prod_id=p, movieid=1, price=D("2.00"), description="d") for p in (1, 2)],
                 shop_orders=[order(1, 1, "2023-01-01", None)], orderdetail=[line(1, 1, "6.00", 3), line(1, 2, "2.00", 1)],
                 shop_events=[event(1, "cart_add", cart_id=1, prod_id=1, quantity=1),
                              event(2, "cart_set", cart_id=1, prod_id=1), event(3, "cart_set", cart_id=1, prod_id=2)])
    out = carts.apply_cart_commands(db)
    assert rows(out["lines"], "orderid", "prod_id", "quantity") == [(1, 1, 4)]
    assert rows(out["changes"], "prod_id", "op") == [(1, "update")]


def _fold_sequential(initial, stock, commands):
    q, refused = initial, []
    for eid, op, n in commands:
        if op == "add":
            new = 1 if q is None else q + 1
            if stock is not None and new > stock:
                refused.append(eid)
            else:
                q = new
        elif n is None:
            continue
        elif n <= 0:
            q = None
        elif q is not None:
            if stock is not None and n > stock:
                refused.append(eid)
            else:
                q = n
    return q, refused


def test_cart_fold_equals_sequential_loop(spark):
    import random
    rnd = random.Random(3)
    cases, cmd_rows, init_rows, expected, refused_all = [], [], [], {}, []
    eid = 0
    for cart in range(40):
        stock = rnd.choice([None, 0, 1, 2, 3, 5])
        initial = rnd.choice([None, 1, 2, 4, 7])
        cmds = []
        for _ in range(rnd.randint(1, 8)):
            eid += 1
            op = rnd.choice(["add", "add", "set"])
            n = rnd.choice([None, -1, 0, 1, 2, 3, 4, 6]) if op == "set" else 1
            cmds.append((eid, op, n))
            cmd_rows.append((eid, cart, 1, op, n, stock))
        if initial is not None:
            init_rows.append((cart, 1, initial))
        expected[cart], refused = _fold_sequential(initial, stock, cmds)
        refused_all += refused
    commands = spark.createDataFrame(cmd_rows, "event_id bigint, orderid bigint, prod_id bigint, op string, quantity int, stock int")
    initial = spark.createDataFrame(init_rows, "orderid bigint, prod_id bigint, quantity int")
    _check_fold(carts.fold_cart_commands(commands, initial), expected, refused_all)


def _check_fold(folded, expected, refused_all):
    last = (folded.groupBy("orderid").agg(F.max(F.struct("event_id", "present_after", "quantity_after")).alias("s"))
            .select("orderid", "s.present_after", "s.quantity_after"))
    got = {r["orderid"]: (r["quantity_after"] if r["present_after"] else None) for r in last.collect()}
    assert got == expected
    assert sorted(r["event_id"] for r in folded.filter("refused").collect()) == sorted(refused_all)


def test_signup_rules(spark):
    # Made-up sign-up profiles for the test.
    profiles = [
        (1, dict(username="abc12", email="a@x.com", address1="street", creditcard="1" * 16)),
        (2, dict(username="abcdef", email="a.b@x.com", address1="street", creditcard="1" * 16)),
        (3, dict(username="abcdeg", email="a@x.co.uk", address1="street", creditcard="1" * 16)),
        (4, dict(username="abcdeh", email="a@x.com", address1="street", creditcard="1" * 15)),
        (5, dict(username="taken1", email="a@x.com", address1="street", creditcard="1" * 16)),
        (6, dict(username="fresh1", email="a@x.com", address1="street", creditcard="1" * 16)),
        (7, dict(username="fresh1", email="a@x.com", address1="street", creditcard="1" * 16)),
        (8, dict(username="fresh2", email="a@x.com\n", address1="x" * 51, creditcard="1" * 16)),
    ]
    events = [dict(event_id=i, kind="signup", ts=dt.datetime(2023, 11, 1), profile=p) for i, p in profiles]
    db = make_db(spark, shop_events=events, customers=[dict(customerid=1, username="taken1")])
    out = quality.validate_signups(db)
    assert dict(rows(out, "event_id", "reason")) == {
        1: "username", 2: "email", 3: "email", 4: "card", 5: "taken", 6: None, 7: "repeat", 8: "address"}


def test_purge_city_without_customers(spark):
    db = make_db(spark, customers=[dict(customerid=1, username="u", city="Here")],
                 shop_orders=[order(1, 1, "2023-01-01", "Paid")], orderdetail=[line(1, 1, "1.00", 1)])
    result = purge.purge_cities(db, ["Nowhere", "Here"])
    assert rows(result["report"], "city", "customers", "orders", "lines") == [
        ("Here", 1, 1, 1), ("Nowhere", 0, 0, 0)]
    assert result["orderdetail"].count() == 0


def test_seed_balances_are_reproducible_and_in_range(spark):
    db = make_db(spark, customers=[dict(customerid=i, username=f"u{i}") for i in range(500)])
    a = migrate.seed_balances(db.customers.repartition(7), 100, 5)
    b = migrate.seed_balances(db.customers.repartition(2), 100, 5)
    assert rows(a, "customerid", "balance") == rows(b, "customerid", "balance")
    values = [r["balance"] for r in a.collect()]
    assert min(values) >= 0 and max(values) <= 100 and len(set(values)) > 50
    c = migrate.seed_balances(db.customers, 100, 6)
    assert rows(c, "customerid", "balance") != rows(a, "customerid", "balance")


def test_normalize_ids_are_unique_and_join_back(spark):
    raw = spark.createDataFrame([(1, "Drama"), (1, "Drama"), (2, "Drama"), (2, "drama"), (3, "Sci-Fi")],
                                "movieid bigint, genre string")
    dimension, bridge = migrate.normalize_attribute(raw, "genre", "genreid")
    dimension = spark.createDataFrame(dimension.collect(), dimension.schema)
    bridge = migrate.bridge_for(raw, dimension, "genre", "genreid")
    ids = rows(dimension, "genre", "genreid")
    assert len({i for _, i in ids}) == 3 and all(i > 0 for _, i in ids)
    back = bridge.join(dimension, "genreid").select("movieid", "genre")
    assert rows(back, "movieid", "genre") == sorted({(1, "Drama"), (2, "Drama"), (2, "drama"), (3, "Sci-Fi")})


def test_docs_with_all_actors_empty_list_matches_nothing(spark):
    db = make_db(spark, imdb_movies=[dict(movieid=1, movietitle="A", year="2000")],
                 imdb_people=[dict(personid=1, name="X")],
                 imdb_credits=[dict(personid=1, movieid=1, role="actor")])
    assert documents.docs_with_all_actors(db, []).count() == 0
    assert rows(documents.docs_with_all_actors(db, ["X"]), "movieid") == [(1,)]


def test_genre_sets_sorted_distinct(spark):
    db = make_db(spark, imdb_moviegenres=[dict(movieid=1, genre=g) for g in ["b", "a", "b"]])
    assert [r["genres"] for r in movie_genres(db).collect()] == [["a", "b"]]


def test_cascade_from_products_and_blocking_alert(spark):
    db = make_db(spark,
                 imdb_movies=[dict(movieid=1, movietitle="A", year="2000"), dict(movieid=2, movietitle="B", year="2001")],
                 products=[dict(prod_id=10, movieid=1, price=D("1.00"), description="d"),
                           dict(prod_id=20, movieid=2, price=D("1.00"), description="d")],
                 inventory=[dict(prod_id=10, stock=3, sales=0), dict(prod_id=20, stock=0, sales=1)],
                 shop_orders=[order(1, 1, "2023-01-01", "Paid")],
                 orderdetail=[line(1, 10, "1.00", 1), line(1, 20, "1.00", 1), line(1, 10, "1.00", 1)],
                 imdb_moviegenres=[dict(movieid=1, genre="x"), dict(movieid=2, genre="y")],
                 imdb_credits=[dict(personid=5, movieid=1, role="actor")])
    ids = spark.createDataFrame([(1,)], "movieid bigint")
    result = purge.cascade_delete_rows(db, "imdb_movies", ids)
    assert rows(result["products"], "prod_id") == [(20,)]
    assert rows(result["deleted_orderdetail"], "prod_id") == [(10,), (10,)]
    assert rows(result["orderdetail"], "prod_id") == [(20,)]
    assert rows(result["imdb_moviegenres"], "movieid") == [(2,)]
    assert result["deleted_imdb_credits"].count() == 1
    assert "shop_orders" not in result
    with pytest.raises(purge.DeleteBlocked):
        purge.cascade_delete_rows(db, "products", spark.createDataFrame([(20,)], "prod_id bigint"))


def test_written_variants(spark):
    db = make_db(spark, products=[dict(prod_id=1, movieid=1, price=D("12.99"), description="d"),
                                  dict(prod_id=2, movieid=1, price=D("10.00"), description="d")],
                 shop_events=[event(1, "guest_set", cart_id=9, prod_id=1, quantity=2),
                              event(2, "promo", customerid=1, promo=10),
                              event(3, "checkout", customerid=1, method="use_money")],
                 customers=[dict(customerid=1, username="u", balance=5000, loyalty=0)],
                 shop_orders=[order(1, 1, "2023-01-01", None, net="28.83", total="33.15"),
                              order(2, 1, "2022-01-01", "Paid")],
                 orderdetail=[line(1, 2, "10.00", 1), line(2, 2, "10.00", 1)])
    assert rows(carts.quote_guest_carts(db, as_written=True), "total") == [(D("27.60"),)]
    decisions = spark.createDataFrame([(1, 1, 5, "accepted")],
                                      "orderid bigint, customerid bigint, seq bigint, decision string")
    assert rows(ledger.charge_and_reward(db, decisions, as_written=True), "balance") == [(1652,)]
    written = ledger.apply_promos(db, as_written=True)
    assert rows(written, "orderid", "price") == [(1, D("-90.00")), (2, D("-90.00"))]
    assert rows(ledger.apply_promos(db), "orderid", "price") == [(1, D("9.00"))]


def test_column_stats_approximate_distinct(spark):
    df = spark.createDataFrame([(i % 37, None if i % 5 == 0 else "x") for i in range(400)],
                               "a bigint, b string")
    exact = {r["column"]: r["distinct"] for r in analytics.column_stats(df, ["a", "b"], 3).collect()}
    approx = {r["column"]: r["distinct"] for r in analytics.column_stats(df, ["a", "b"], 3, approximate=True).collect()}
    assert exact == {"a": 37, "b": 1}
    assert abs(approx["a"] - 37) <= 2 and approx["b"] == 1


def test_guest_merge_replaces_stored_quantity(spark):
    db = make_db(spark, products=[dict(prod_id=1, movieid=1, price=D("2.50"), description="d"),
                                  dict(prod_id=2, movieid=1, price=D("4.00"), description="d")],
                 inventory=[dict(prod_id=1, stock=5, sales=0), dict(prod_id=2, stock=1, sales=0)],
                 shop_orders=[order(7, 3, "2023-01-01", None), order(9, 3, "2023-01-02", None)],
                 orderdetail=[line(7, 1, "7.50", 3), line(7, 2, "4.00", 1)],
                 shop_events=[event(1, "guest_set", cart_id=500, prod_id=1, quantity=1),
                              event(2, "guest_set", cart_id=500, prod_id=2, quantity=2),
                              event(3, "guest_merge", cart_id=500, customerid=3)])
    out = carts.merge_guest_carts(db)
    assert rows(out, "orderid", "prod_id", "quantity", "price") == [
        (7, 1, 1, D("2.50")), (7, 2, 1, D("4.00"))]


def test_shortfall_boundaries(spark):
    db = make_db(spark, shop_orders=[order(1, 1, "2023-01-01", None), order(2, 1, "2023-01-01", "Paid")],
                 inventory=[dict(prod_id=1, stock=3, sales=0), dict(prod_id=2, stock=3, sales=0)],
                 orderdetail=[line(1, 1, "1.00", 3), line(1, 2, "1.00", 4), line(1, 3, "1.00", 99),
                              line(2, 2, "1.00", 9)])
    assert rows(carts.stock_shortfalls(db), "orderid", "prod_id", "quantity", "stock") == [(1, 2, 4, 3)]


def test_charge_uses_the_stored_total_and_the_method_before_the_payment(spark):
    db = make_db(spark, customers=[dict(customerid=1, username="u", balance=9000, loyalty=8000)],
                 shop_orders=[dict(orderid=1, customerid=1, tax=Decimal(15), netamount=None, totalamount=Decimal(50)),
                              dict(orderid=2, customerid=1, tax=Decimal(15), netamount=Decimal(0), totalamount=Decimal(0))],
                 orderdetail=[dict(orderid=1, prod_id=1, price=Decimal(10), quantity=1), dict(orderid=2, prod_id=1, price=Decimal(10), quantity=1)],
                 shop_events=[dict(event_id=1, kind="checkout", customerid=1, method="use_money"),
                              dict(event_id=3, kind="checkout", customerid=1, method="use_points")])
    decisions = spark.createDataFrame([(1, 1, 2, "accepted"), (2, 1, 4, "accepted")],
                                      "orderid bigint, customerid bigint, seq bigint, decision string")
    # 50.00 in money, then 10.00 with tax in points; both gain 5%.
    assert rows(ledger.charge_and_reward(db, decisions), "balance", "loyalty") == [(4000, 8000 - 1150 + 250 + 58)]
