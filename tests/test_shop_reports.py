"""Baskets, recommendations, account history, distances between actors and the sales mart."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations
from pathlib import Path

from helpers import event, line, make_db, order
from reelmart.operators.baskets import bought_together, count_pairs
from reelmart.operators.costars import costar_distance
from reelmart.operators.history import FIELDS, customer_history
from reelmart.operators.recommend import FilmModel, best_sellers, owned_films, purchases, recommend, recommend_films
from reelmart.plans.sales_mart import build_mart, read_mart, reload_month, sum_sales
from reelmart.session import new_output_dir


def film(movieid):
    return dict(movieid=movieid, movietitle=f"Film {movieid} (1998)", year="1998")


def edition(prod_id, movieid):
    return dict(prod_id=prod_id, movieid=movieid, price=Decimal("5.00"), description="d")


def test_bought_together_equals_brute_force(spark):
    rnd = random.Random(5)
    baskets = {o: [rnd.choice([1, 1, 1, *range(2, 12)]) for _ in range(rnd.randint(0, 6))] for o in range(60)}
    # Each film has two editions; product 99 is missing and product 50 has no film.
    db = make_db(spark, imdb_movies=[film(m) for m in range(1, 12)],
                 products=[edition(m, m) for m in range(1, 12)] + [edition(m + 20, m) for m in range(1, 12)] + [edition(50, 77)],
                 shop_orders=[order(o, 1, "2023-01-01", None if o % 10 == 0 else "Paid") for o in baskets],
                 orderdetail=[line(o, m + rnd.choice([0, 20]), "5.00", 1) for o, ms in baskets.items() for m in ms]
                 + [line(o, p, "5.00", 1) for o in baskets for p in (50, 99)])
    held, together = Counter(), defaultdict(Counter)
    for o, ms in baskets.items():
        if o % 10:
            held.update(set(ms))
            for a, b in permutations(set(ms), 2):
                together[a][b] += 1
    expected = {(a, i + 1, b, n, n / held[a]) for a, others in together.items()
                for i, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:3])}
    assert {tuple(r) for r in bought_together(db, 3).collect()} == expected


def test_pairs_are_counted_without_joining_baskets(spark, capsys):
    baskets = spark.createDataFrame([(1, 3), (1, 2), (1, 9), (2, 9), (2, 3), (3, 3)], "orderid long, movieid long")
    pairs = count_pairs(baskets)
    assert {tuple(r) for r in pairs.collect()} == {(2, 3, 1), (2, 9, 1), (3, 9, 2)}
    pairs.explain()
    assert "Join" not in capsys.readouterr().out


def _taste_db(spark):
    """Made-up shop with eight tastes: customers buy film 1 and films 10t to 10t + 7 of their taste t."""
    rnd = random.Random(8)
    orders, lines = [order(1, 500, "2023-01-01", "Paid")], [line(1, 1, "5.00", 1)]
    for customer in range(400):
        for _ in range(3):
            orders.append(order(len(orders) + 1, customer, f"2023-01-{rnd.randint(1, 28):02d}", "Paid"))
            taste = 10 * (customer % 8 + 1)
            lines += [line(len(orders), m, "5.00", 1) for m in [1, *rnd.sample(range(taste, taste + 8), 3)]]
    films = [1, *[10 * t + i for t in range(1, 9) for i in range(8)]]
    return make_db(spark, imdb_movies=[film(m) for m in films], products=[edition(m, m) for m in films],
                   shop_orders=orders, orderdetail=lines)


def test_recommendations_follow_taste_and_can_be_made_again(spark):
    db = _taste_db(spark)
    out = new_output_dir(spark, "test")
    got = {tuple(r) for r in recommend_films(db, out, k=3, seed=1).collect()}
    quality = spark.read.parquet(f"{out}/quality").first()
    assert quality["customers"] == 400 and quality["hits"] > 2 * quality["best_seller_hits"]
    learned = purchases(db).filter("NOT held_back")
    owned = {(r["customerid"], r["movieid"]) for r in learned.collect()}
    assert not owned & {(c, m) for c, _, m, _ in got}
    assert Counter(c for c, *_ in got) == dict.fromkeys([*range(400), 500], 3)
    ranked = sorted(got)
    assert all(a[3] >= b[3] for a, b in zip(ranked, ranked[1:]) if a[0] == b[0])
    first_choices = [m // 10 == c % 8 + 1 for c, rank, m, _ in got if rank == 1 and c < 400]
    assert sum(first_choices) > 0.95 * len(first_choices)
    again = recommend(FilmModel.load(spark, f"{out}/model"), owned_films(learned), 3)
    assert {tuple(r) for r in again.collect()} == got


def test_only_the_first_best_sellers_that_a_customer_lacks_are_compared(spark):
    films = spark.createDataFrame([(m, 10 - m, 100 - m, m) for m in range(1, 10)], "movieid long, buyers long, chance long, place long")
    customers = spark.createDataFrame([(1, [1, 3, 4]), (2, [9])], "customerid long, owned array<long>")
    got = {tuple(r) for r in best_sellers(FilmModel(films, None), customers, 2).collect()}
    assert got == {(1, 2, 98, 2), (1, 5, 95, 5), (2, 1, 99, 1), (2, 2, 98, 2)}


def test_recommendations_end_with_the_catalogue(spark):
    db = make_db(spark, imdb_movies=[film(1), film(2)], products=[edition(1, 1)],
                 shop_orders=[order(1, 7, "2023-01-01", "Paid")], orderdetail=[line(1, 1, "5.00", 1)])
    got = recommend_films(db, new_output_dir(spark, "test")).collect()
    assert [(r["customerid"], r["rank"], r["movieid"], r["score"]) for r in got] == [(7, 1, 2, 0.0)]
    assert recommend_films(make_db(spark), new_output_dir(spark, "test")).count() == 0


def _replay(customers, events):
    """The history of each account, one change after the other."""
    out = []
    for c in customers:
        versions = [[{f: c.get(f) for f in FIELDS}, None]]
        mine = {e["event_id"]: e for e in events if e["customerid"] == c["customerid"]}
        for e in sorted(mine.values(), key=lambda e: (e["ts"], e["event_id"])):
            new = {"promo": e["promo"]} if e["kind"] == "promo" else {f: e["profile"][f] for f in FIELDS[:4]}
            state = versions[-1][0] | {f: v for f, v in new.items() if v is not None}
            if state != versions[-1][0]:
                versions.append([state, e["ts"]])
        ends = [start for _, start in versions[1:]] + [None]
        out += [(c["customerid"], i + 1, *state.values(), start, end)
                for i, ((state, start), end) in enumerate(zip(versions, ends))]
    return sorted(out, key=lambda r: r[:2])


def test_customer_history_equals_replay(spark):
    rnd = random.Random(2)
    # Made-up accounts; customer 0 has most of the changes, customer 9 is unknown.
    customers = [dict(customerid=c, username=f"user{c}", email=rnd.choice([None, "a"]), promo=rnd.choice([None, 5])) for c in range(6)]
    events = []
    for i in range(150):
        fields = dict(customerid=rnd.choice([0, 0, 0, 1, 2, 3, 4, 9]), ts=f"2023-11-{rnd.randint(1, 9):02d}T00:00:00")
        if rnd.random() < 0.3:
            events.append(event(i, "promo", promo=rnd.choice([None, 5, 10]), **fields))
        else:
            profile = {f: rnd.choice([None, None, "", "a", "b"]) for f in FIELDS[:4]} | dict(balance=None, loyalty=None)
            events.append(event(i, "profile_update", profile=profile, promo=None, **fields))
    events += events[::10]
    db = make_db(spark, customers=customers, shop_events=events)
    got = sorted((tuple(r) for r in customer_history(db).collect()), key=lambda r: r[:2])
    assert got == _replay(customers, events)


def test_customer_history_without_changes(spark):
    got = customer_history(make_db(spark, customers=[dict(customerid=1, username="user1")])).collect()
    assert [tuple(r) for r in got] == [(1, 1, "user1", None, None, None, None, None, None)]


def test_costar_distance_along_a_chain(spark):
    # Person n and n + 1 share film n; 50 and 51 act apart from them, and 60 only directs.
    casts = [(p, f) for f in range(12) for p in (f, f + 1)] + [(50, 90), (51, 90), (0, 91), (0, 91)]
    credits = [dict(personid=p, movieid=f, role="actor") for p, f in casts]
    credits += [dict(personid=p, movieid=0, role="director") for p in (50, 60)]
    db = make_db(spark, imdb_credits=credits)
    films = Counter(p for p, _ in set(casts))
    for start, apart in ((0, lambda p: p), (5, lambda p: abs(p - 5))):
        expected = {(p, apart(p) if p < 50 else None, n) for p, n in films.items()}
        assert {tuple(r) for r in costar_distance(db, start).collect()} == expected
    default = {r["personid"]: r["distance"] for r in costar_distance(db).collect()}
    assert default[0] == 0 and default[12] == 12
    assert costar_distance(make_db(spark)).count() == 0


def _files(mart):
    root = Path(mart.removeprefix("file:"))
    return {p: p.stat().st_mtime_ns for p in root.rglob("*.parquet")}


def test_reloading_a_month_leaves_the_others(spark):
    tables = dict(imdb_movies=[film(1)], products=[edition(1, 1), edition(2, 77)],
                  customers=[dict(customerid=1, username="user1", country="UK"), dict(customerid=2, username="user2")],
                  shop_orders=[order(1, 1, "2023-01-31", "Paid"), order(2, 2, "2023-02-01", "Paid"),
                               order(3, 9, "2023-02-28", "Paid"), order(4, 1, "2023-02-02")])
    lines = [line(1, 1, "5.00", 1), line(1, 1, "5.00", 1), line(2, 1, None, 3), line(2, 2, "1.00", 4),
             line(3, 99, "1.00", 5), line(4, 1, "5.00", 6)]
    mart = new_output_dir(spark, "test")
    build_mart(make_db(spark, orderdetail=lines, **tables), mart)
    sums = {tuple(r) for r in sum_sales(read_mart(spark, mart)).collect()}
    january = ("202301", 1, "UK", 1, 1, 2, Decimal("10.00"))
    assert sums == {january, ("202302", 1, None, 1, 1, 3, Decimal("0.00"))}
    aside = read_mart(spark, mart).filter("set_aside")
    assert {(r["quantity"], *r["lacks"]) for r in aside.collect()} == {(4, "film"), (5, "product", "customer")}

    before = _files(mart)
    changed = make_db(spark, orderdetail=[line(1, 1, "9.00", 9), line(2, 1, "2.00", 7)], **tables)
    reload_month(changed, mart, "202302")
    assert before.items() <= _files(mart).items()
    assert {tuple(r) for r in sum_sales(read_mart(spark, mart)).collect()} == {
        january, ("202302", 1, None, 1, 1, 7, Decimal("2.00"))}
    reload_month(make_db(spark, **tables), mart, "202302")
    assert {tuple(r) for r in sum_sales(read_mart(spark, mart)).collect()} == {january}


def test_empty_mart(spark):
    mart = new_output_dir(spark, "test")
    build_mart(make_db(spark), mart)
    assert sum_sales(read_mart(spark, mart)).count() == 0
