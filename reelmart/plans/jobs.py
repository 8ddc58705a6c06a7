"""Runnable jobs: each takes a session and a folder of raw tables and returns a DataFrame.

These are the entry points a scheduler calls.  Parameters that a user
would normally pass (a genre, a country, a list of cities) are taken from
the data when not given - e.g. "the genre with the most films" - so a job
always has work to do whatever catalogue it runs on.  Jobs whose result is
a new table write it to a fresh folder below ``spark.checkpoint.dir`` and
return it read back from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators import (
    analytics,
    baskets,
    carts,
    catalog,
    costars,
    customers,
    documents,
    history,
    ledger,
    migrate,
    purge,
    quality,
    recommend,
    restock,
    retention,
)
from reelmart.plans import sales_mart
from reelmart.plans.checkout import checkout_batch
from reelmart.plans.migration import migrate as run_migration
from reelmart.plans.migration import migration_summary, normalize_to
from reelmart.session import bound_tasks, new_output_dir
from reelmart.sources.catalogue_json import catalogue_rows, read_catalogue, write_catalogue
from reelmart.sources.sinks import write_clustered, write_documents, write_table
from reelmart.sources.tables import Tables, load_raw_tables, load_tables
from reelmart.plans.sql_functions import register_sql
from reelmart.streaming import ledger as ledger_stream
from reelmart.streaming import upkeep

SEED = 42
SEARCH_TITLE = "the"
SEARCH_GENRES = ("%a%",)


def _db(spark: SparkSession, tables_dir: str) -> Tables:
    db = load_tables(spark, tables_dir)
    bound_tasks(spark, db.orderdetail.count())
    return db


def _saved(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path)


def most_common(df: DataFrame, col: str, n: int = 1) -> list:
    """The ``n`` most frequent non-NULL values of a column (ties by smaller value)."""
    rows = (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col(col)).limit(n).collect())
    return [r[col] for r in rows]


def busiest_genre(db: Tables) -> str:
    return most_common(db.imdb_moviegenres, "genre")[0]


def busiest_country(db: Tables) -> str:
    return most_common(db.imdb_moviecountries, "country")[0]


def busiest_cities(db: Tables, n: int = 3) -> list[str]:
    return most_common(db.customers, "city", n)


def order_year_range(db: Tables) -> tuple[int, int]:
    row = (analytics.closed_orders(db)
           .agg(F.min(F.year("orderdate")).alias("lo"), F.max(F.year("orderdate")).alias("hi"))
           .first())
    return int(row["lo"]), int(row["hi"])


def last_event_time(db: Tables) -> dt.datetime:
    return db.shop_events.agg(F.max("ts").alias("t")).first()["t"]


# ---------------------------------------------------------------- rankings and counts

def top_sales_job(spark, tables_dir):
    """Best-selling film of every year with closed orders."""
    db = _db(spark, tables_dir)
    lo, hi = order_year_range(db)
    return analytics.top_sales(db, lo, hi)


def top_actors_job(spark, tables_dir):
    """Top actors of the genre with the most films."""
    db = _db(spark, tables_dir)
    return analytics.top_actors(db, busiest_genre(db))


def top_actors_page_job(spark, tables_dir):
    """First ten top-actor rows of the genre with the most films."""
    db = _db(spark, tables_dir)
    return analytics.top_actors_page(db, busiest_genre(db), 10)


def distinct_cities_job(spark, tables_dir):
    """Distinct cities of VISA customers who ordered in April 2016."""
    return analytics.distinct_cities(_db(spark, tables_dir), "201604", "VISA")


def approx_distinct_cities_job(spark, tables_dir):
    """Estimated distinct customer cities per order month and card type (HyperLogLog)."""
    return analytics.approx_distinct_cities(_db(spark, tables_dir))


def count_by_status_job(spark, tables_dir):
    """Orders per status: open carts (NULL), Shipped, Paid and Processed."""
    return analytics.count_by_status(_db(spark, tables_dir))


def distinct_usernames_job(spark, tables_dir):
    """Every distinct customer username."""
    return analytics.distinct_usernames(_db(spark, tables_dir))


def max_keys_job(spark, tables_dir):
    """The highest customer and order ids."""
    return analytics.max_keys(_db(spark, tables_dir))


CUSTOMER_PROFILE_COLUMNS = ("city", "creditcardtype", "gender", "promo")
ORDER_PROFILE_COLUMNS = ("status", "tax")


def column_stats_job(spark, tables_dir):
    """Profiles of customer and order columns, top 10 values each."""
    db = _db(spark, tables_dir)
    return analytics.column_stats(db.customers, CUSTOMER_PROFILE_COLUMNS, 10).unionByName(
        analytics.column_stats(db.shop_orders, ORDER_PROFILE_COLUMNS, 10))


def purge_impact_job(spark, tables_dir):
    """What purging the three most populous cities would remove."""
    db = _db(spark, tables_dir)
    return purge.purge_impact(db, busiest_cities(db, 3))


def genre_sales_by_year_job(spark, tables_dir):
    """Units and revenue per genre and order year over closed orders."""
    return analytics.genre_sales_by_year(_db(spark, tables_dir))


def approx_top_products_job(spark, tables_dir):
    """The 100 most sold products by units over closed orders."""
    return analytics.top_products(_db(spark, tables_dir), 100)


# ---------------------------------------------------------------- catalogue

def movies_by_year_job(spark, tables_dir):
    """Films whose year text is exactly '1949'."""
    return catalog.movies_by_year(_db(spark, tables_dir), "1949")


def list_genres_job(spark, tables_dir):
    """The distinct genre names."""
    return catalog.list_genres(_db(spark, tables_dir))


def search_movies_job(spark, tables_dir):
    """Films with 'the' in the title and a genre matching '%a%'."""
    return catalog.search_movies(_db(spark, tables_dir), SEARCH_TITLE, SEARCH_GENRES)


def movie_genres_job(spark, tables_dir):
    """Each film with its sorted genre names."""
    return catalog.movie_genres(_db(spark, tables_dir))


def movie_directors_job(spark, tables_dir):
    """Each film with its sorted director names."""
    return catalog.movie_directors(_db(spark, tables_dir))


def movie_details_job(spark, tables_dir):
    """Every film with a genre, with its genres and directors."""
    return catalog.movie_details(_db(spark, tables_dir))


def catalog_page_job(spark, tables_dir):
    """The first 100 films by id with genre and director lists."""
    return catalog.catalog_page(_db(spark, tables_dir), 100)


def search_page_job(spark, tables_dir):
    """Up to 1000 search hits with genre and director lists."""
    return catalog.search_page(_db(spark, tables_dir), SEARCH_TITLE, SEARCH_GENRES, 1000)


def movie_products_job(spark, tables_dir):
    """Every product with an inventory row, with its stock."""
    return catalog.movie_products(_db(spark, tables_dir))


def product_cards_job(spark, tables_dir):
    """Title, price and description of stocked products."""
    return catalog.product_cards(_db(spark, tables_dir))


def product_price_stock_job(spark, tables_dir):
    """List price and stock of every product."""
    return catalog.product_price_stock(_db(spark, tables_dir))


def sold_out_products_job(spark, tables_dir):
    """Products whose stock is 0, with their alert."""
    return catalog.sold_out_products(_db(spark, tables_dir))


# ---------------------------------------------------------------- documents

def latest_by_country_job(spark, tables_dir):
    """The 400 newest films of the country with the most films."""
    db = _db(spark, tables_dir)
    return documents.latest_by_country(db, busiest_country(db), 400)


def most_related_movies_job(spark, tables_dir):
    """Up to 10 films whose genres include all of each film's genres."""
    return documents.most_related_movies(_db(spark, tables_dir), 10)


def related_movies_job(spark, tables_dir):
    """Up to 10 films sharing at least half but not all of each film's genres."""
    return documents.related_movies(_db(spark, tables_dir), 10)


def export_film_documents_job(spark, tables_dir):
    """Documents of the 400 newest films of the country with the most films, written as one collection."""
    db = _db(spark, tables_dir)
    out = new_output_dir(spark, "film_documents")
    docs = documents.export_documents(db, busiest_country(db), 400)
    write_documents(docs, f"{out}/documents")
    return spark.read.parquet(f"{out}/documents")


def docs_by_genre_years_job(spark, tables_dir):
    """Films of the genre with the most rows whose first year is 1994 to 1998."""
    db = _db(spark, tables_dir)
    return documents.docs_by_genre_years(db, busiest_genre(db), 1994, 1998)


def docs_by_title_pattern_job(spark, tables_dir):
    """Documents of the busiest country's newest films with the busiest genre, that set's most
    common year and a title ending in ', The'."""
    db = _db(spark, tables_dir)
    country, genre = busiest_country(db), busiest_genre(db)
    films = documents.latest_by_country(db, country, 400).join(
        db.imdb_moviegenres.filter(F.col("genre") == genre).select("movieid"), "movieid", "left_semi")
    years = most_common(films, "year")
    year = years[0] if years else 1998
    return documents.docs_by_title_pattern(db, genre, year, ", The$", country, 400)


def docs_with_all_actors_job(spark, tables_dir):
    """Films featuring both of the two most credited actors."""
    db = _db(spark, tables_dir)
    named = catalog.credited_names(db, "actor").select("movieid", "name").distinct()
    return documents.docs_with_all_actors(db, most_common(named, "name", 2))


# ---------------------------------------------------------------- clean-up and quality

def split_year_range_job(spark, tables_dir):
    """Films with numeric start and end years, written as a new table."""
    out = new_output_dir(spark, "imdb_movies")
    return _saved(spark, migrate.split_year_range(_db(spark, tables_dir).imdb_movies), out)


def _normalize_job(spark, tables_dir, raw, value, id_name, carry=()):
    """Normalise one attribute, write dimension and bridge, return them joined."""
    db = _db(spark, tables_dir)
    out = new_output_dir(spark, f"normalized_{value}")
    dimension, bridge = normalize_to(spark, db[raw], value, id_name, out, carry)
    return bridge.join(dimension, id_name)


def normalize_genres_job(spark, tables_dir):
    """Genre dimension and film-genre bridge, written; returned joined."""
    return _normalize_job(spark, tables_dir, "imdb_moviegenres", "genre", "genreid").select(
        "movieid", "genreid", "genre")


def normalize_countries_job(spark, tables_dir):
    """Country dimension and film-country bridge, written; returned joined."""
    return _normalize_job(spark, tables_dir, "imdb_moviecountries", "country", "countryid").select(
        "movieid", "countryid", "country")


def normalize_languages_job(spark, tables_dir):
    """Language dimension and film-language bridge (with notes), written; returned joined."""
    return _normalize_job(spark, tables_dir, "imdb_movielanguages", "language", "languageid",
                          ("extrainformation",)).select(
        "movieid", "languageid", "language",
        F.col("extrainformation").alias("extra_information"))


def migrate_schema_job(spark, tables_dir):
    """Full clean-up; returns the row count of every table written."""
    db = _db(spark, tables_dir)
    out = new_output_dir(spark, "migration")
    paths = run_migration(db, out, as_of_year=order_year_range(db)[1], seed=SEED)
    return migration_summary(spark, paths)


def merge_duplicate_lines_job(spark, tables_dir):
    """Order lines with repeated (order, product) pairs merged, written as a new table."""
    out = new_output_dir(spark, "orderdetail_merged")
    return _saved(spark, migrate.merge_duplicate_lines(_db(spark, tables_dir).orderdetail), out)


def evolve_customers_job(spark, tables_dir):
    """Customers with wallet and promo columns and without personal columns, written."""
    out = new_output_dir(spark, "customers_evolved")
    return _saved(spark, migrate.evolve_customers(_db(spark, tables_dir).customers), out)


def seed_balances_job(spark, tables_dir):
    """A reproducible opening balance of 0 to 100 per customer (seed 42)."""
    return migrate.seed_balances(_db(spark, tables_dir).customers, 100, SEED)


def deflate_line_prices_job(spark, tables_dir):
    """Line prices deflated 2% a year before the last order year."""
    db = _db(spark, tables_dir)
    out = new_output_dir(spark, "orderdetail_deflated")
    return _saved(spark, migrate.deflate_line_prices(db, order_year_range(db)[1]), out)


def backfill_order_totals_job(spark, tables_dir):
    """Orders with missing amounts filled from their lines, written as a new table."""
    out = new_output_dir(spark, "orders_backfilled")
    return _saved(spark, migrate.backfill_order_totals(_db(spark, tables_dir)), out)


def check_keys_job(spark, tables_dir):
    """Key, not-null and length rule violations per table."""
    return quality.check_keys(_db(spark, tables_dir))


def check_foreign_keys_job(spark, tables_dir):
    """Orphan counts per foreign key; the orphan rows are written beside."""
    db = _db(spark, tables_dir)
    out = new_output_dir(spark, "orphans")
    orphans = _saved(spark, quality.orphan_rows(db), out)
    return quality.count_orphans(orphans)


def validate_signups_job(spark, tables_dir):
    """Tags sign-ups; failed rows go to a quarantine table."""
    db = _db(spark, tables_dir)
    out = new_output_dir(spark, "signups")
    tagged = _saved(spark, quality.validate_signups(db), f"{out}/tagged")
    write_table(tagged.filter(F.col("reason").isNotNull()), f"{out}/quarantine")
    return tagged


def load_raw_tables_job(spark, tables_dir):
    """Rows and declared columns of every raw table, read with schema checks."""
    return load_raw_tables(spark, tables_dir)


def write_clustered_orders_job(spark, tables_dir):
    """Orders rewritten in folders per month, clustered by status and customer."""
    db = _db(spark, tables_dir)
    out = new_output_dir(spark, "orders_by_month")
    with_month = db.shop_orders.withColumn("month", F.date_format("orderdate", "yyyyMM"))
    write_clustered(with_month, out, ["month"], ["status", "customerid"])
    return spark.read.parquet(out).select(
        "orderid", "orderdate", "customerid", "netamount", "tax", "totalamount", "status",
        F.col("month").cast("string"))


def read_catalogue_json_job(spark, tables_dir):
    """Writes the catalogue as nested JSON from the tables, then reads it back, one row per film."""
    db = _db(spark, tables_dir)
    out = new_output_dir(spark, "catalogue")
    directors = catalog.credited_names(db, "director").groupBy("movieid").agg(
        F.min("name").alias("director"))
    prices = db.products.groupBy("movieid").agg(F.min("price").alias("precio"))
    cast = (db.imdb_credits.filter(F.col("role") == "actor").select("movieid", "personid", "character")
            .join(db.imdb_people.select("personid", "name"), "personid")
            .groupBy("movieid").agg(F.sort_array(F.collect_set(F.struct(
                F.col("name").alias("nombre"), F.col("character").alias("personaje"),
                F.lit(None).cast("string").alias("foto")))).alias("actores")))
    films = (documents.film_years(db)
             .join(catalog.movie_genres(db), "movieid", "left")
             .join(directors, "movieid", "left").join(prices, "movieid", "left")
             .join(cast, "movieid", "left")
             .select(F.col("movieid").alias("id"), F.col("movietitle").alias("titulo"), "director",
                     F.round("precio").alias("precio"),
                     F.coalesce("genres", catalog.empty_names()).alias("categoria"),
                     F.col("year").alias("anno"), "actores"))
    write_catalogue(catalogue_rows(films), f"{out}/catalogue")
    return read_catalogue(spark, f"{out}/catalogue", multiline=False)


# ---------------------------------------------------------------- customers

def customer_profiles_job(spark, tables_dir):
    """Profiles of the customers who sent a checkout request, looked up by id."""
    db = _db(spark, tables_dir)
    keys = db.shop_events.filter(F.col("kind") == "checkout").select("customerid")
    return customers.customer_profiles(db, keys, by="customerid")


def register_customers_job(spark, tables_dir):
    """Appends valid sign-ups as customers and opens an empty cart for each."""
    db = _db(spark, tables_dir)
    out = new_output_dir(spark, "registration")
    fresh = _saved(spark, customers.new_customers(db, SEED), f"{out}/new_customers")
    cols = ["customerid", "username", "email", "address1", "creditcard", "balance", "loyalty"]
    table = _saved(spark, db.customers.select(*cols).unionByName(fresh.select(*cols)),
                   f"{out}/customers")
    as_of = last_event_time(db).date()
    write_table(ledger.open_new_carts(db, fresh.select(F.col("event_id").alias("seq"), "customerid"),
                                      as_of), f"{out}/new_carts")
    return table


def update_customers_job(spark, tables_dir):
    """Customers after their profile updates."""
    return customers.update_customers(_db(spark, tables_dir))


def top_up_balances_job(spark, tables_dir):
    """Customer balances after wallet top-ups."""
    return customers.top_up_balances(_db(spark, tables_dir))


# ---------------------------------------------------------------- carts and orders

def order_lines_job(spark, tables_dir):
    """Every order line with title, list price and paid amount."""
    return carts.order_lines(_db(spark, tables_dir))


def open_carts_job(spark, tables_dir):
    """Each customer's cart with its visible lines."""
    return carts.open_carts(_db(spark, tables_dir))


def stock_shortfalls_job(spark, tables_dir):
    """Open-cart lines asking for more than the stock."""
    return carts.stock_shortfalls(_db(spark, tables_dir))


def cart_summary_job(spark, tables_dir):
    """Line count, units and amount of every open cart."""
    return carts.cart_summary(_db(spark, tables_dir))


def quote_guest_carts_job(spark, tables_dir):
    """Guest carts priced with tax."""
    return carts.quote_guest_carts(_db(spark, tables_dir))


def order_history_job(spark, tables_dir):
    """Every customer's closed orders, newest first, with nested lines."""
    return carts.order_history(_db(spark, tables_dir))


def apply_cart_commands_job(spark, tables_dir):
    """Cart commands applied; refused commands and the line-change feed are written beside."""
    out = new_output_dir(spark, "cart_commands")
    result = carts.apply_cart_commands(_db(spark, tables_dir))
    write_table(result["refused"], f"{out}/refused")
    write_table(result["changes"], f"{out}/changes")
    return _saved(spark, result["lines"], f"{out}/lines")


def apply_guest_commands_job(spark, tables_dir):
    """Guest carts after their set commands."""
    return carts.apply_guest_commands(_db(spark, tables_dir))


def merge_guest_carts_job(spark, tables_dir):
    """Stored carts after merging the guest carts of customers who logged in."""
    return carts.merge_guest_carts(_db(spark, tables_dir))


def authorize_checkouts_job(spark, tables_dir):
    """Approve or refuse every checkout request against the chosen wallet."""
    return ledger.authorize_checkouts(_db(spark, tables_dir))


def set_order_status_job(spark, tables_dir):
    """Every order with its new status and whether it became Paid."""
    return ledger.set_order_status(_db(spark, tables_dir))


def cascade_delete_customers_job(spark, tables_dir):
    """Deletes the ten customers with the most orders, with their orders and lines."""
    db = _db(spark, tables_dir)
    out = new_output_dir(spark, "cascade_delete")
    heavy = (db.shop_orders.groupBy("customerid").agg(F.count(F.lit(1)).alias("_n"))
             .orderBy(F.col("_n").desc(), F.col("customerid")).limit(10).select("customerid"))
    ids = [r["customerid"] for r in heavy.collect()]
    victims = db.customers.filter(F.col("customerid").isin(ids)).select("customerid")
    result = purge.cascade_delete(db, victims)
    for name in ("customers", "shop_orders", "orderdetail"):
        write_table(result[name], f"{out}/{name}")
    return purge.delete_counts(result)


def purge_cities_job(spark, tables_dir):
    """Purges the two most populous cities; survivors are written as new tables."""
    db = _db(spark, tables_dir)
    out = new_output_dir(spark, "purge")
    result = purge.purge_cities(db, busiest_cities(db, 2))
    for name in ("customers", "shop_orders", "orderdetail"):
        write_table(result[name], f"{out}/{name}")
    return result["report"]


def apply_line_changes_job(spark, tables_dir):
    """Order amounts after the line-change feed; rejected changes are written beside."""
    out = new_output_dir(spark, "line_changes")
    result = ledger.apply_line_changes(_db(spark, tables_dir))
    write_table(result["rejected"], f"{out}/rejected")
    return _saved(spark, result["orders"], f"{out}/orders")


def apply_promos_job(spark, tables_dir):
    """Open-cart lines repriced by the customers' latest promos."""
    return ledger.apply_promos(_db(spark, tables_dir))


# ---------------------------------------------------------------- settlement

def settle_orders_job(spark, tables_dir):
    """Settles the orders that turned Paid and writes stock, alerts, wallets and new carts."""
    db = _db(spark, tables_dir)
    out = new_output_dir(spark, "settlement")
    result = ledger.settle(db)
    decisions = _saved(spark, result.decisions, f"{out}/decisions")
    accepted = db.orderdetail.join(
        decisions.filter(F.col("decision") == "accepted").select("orderid"), "orderid", "left_semi")
    inventory = _saved(spark, ledger.apply_inventory_sales(db, accepted), f"{out}/inventory")
    as_of = last_event_time(db)
    write_table(ledger.raise_stock_alerts(db, accepted, inventory, as_of), f"{out}/alerts")
    write_table(ledger.charge_and_reward(db, decisions), f"{out}/wallets")
    write_table(ledger.open_new_carts(
        db, decisions.filter(F.col("decision") == "accepted").select("seq", "customerid"),
        as_of.date()), f"{out}/new_carts")
    return decisions.select(
        "orderid", "customerid",
        F.when(F.col("decision") == "deferred", F.lit(None).cast("boolean"))
        .otherwise(F.col("decision") == "accepted").alias("accepted"))


def _settled(spark, db):
    out = new_output_dir(spark, "settlement")
    decisions = _saved(spark, ledger.settle(db).decisions, f"{out}/decisions")
    accepted = db.orderdetail.join(
        decisions.filter(F.col("decision") == "accepted").select("orderid"), "orderid", "left_semi")
    return out, decisions, accepted


def apply_inventory_sales_job(spark, tables_dir):
    """Inventory after moving the accepted orders' quantities to sales."""
    db = _db(spark, tables_dir)
    out, _, accepted = _settled(spark, db)
    return _saved(spark, ledger.apply_inventory_sales(db, accepted), f"{out}/inventory")


def raise_stock_alerts_job(spark, tables_dir):
    """Alerts after settlement, stamped with the last event time."""
    db = _db(spark, tables_dir)
    out, _, accepted = _settled(spark, db)
    inventory = _saved(spark, ledger.apply_inventory_sales(db, accepted), f"{out}/inventory")
    return ledger.raise_stock_alerts(db, accepted, inventory, last_event_time(db))


def charge_and_reward_job(spark, tables_dir):
    """Wallets of customers with accepted orders after charges and points."""
    db = _db(spark, tables_dir)
    _, decisions, _ = _settled(spark, db)
    return ledger.charge_and_reward(db, decisions)


def open_new_carts_job(spark, tables_dir):
    """Carts for new customers and for payers of accepted orders, in event order."""
    db = _db(spark, tables_dir)
    _, decisions, _ = _settled(spark, db)
    fresh = customers.new_customers(db, SEED).select(F.col("event_id").alias("seq"), "customerid")
    payers = decisions.filter(F.col("decision") == "accepted").select("seq", "customerid")
    return ledger.open_new_carts(db, fresh.unionByName(payers), last_event_time(db).date())


def checkout_batch_job(spark, tables_dir):
    """Every checkout request processed end to end; new tables are written beside."""
    db = _db(spark, tables_dir)
    out = new_output_dir(spark, "checkout")
    return checkout_batch(db, out, last_event_time(db))


# ---------------------------------------------------------------- streams

def _stream_dirs(spark, name):
    out = new_output_dir(spark, name)
    return out, f"{out}/_checkpoint"


def stream_order_totals_job(spark, tables_dir):
    """Order totals kept current from the line-change stream of the event log."""
    db = _db(spark, tables_dir)
    out, ck = _stream_dirs(spark, "stream_order_totals")
    return upkeep.stream_order_totals(spark, f"{tables_dir}/shop_events.parquet", db.shop_orders, out, ck)


def stream_wallet_topups_job(spark, tables_dir):
    """Balances kept current from the top-up stream of the event log."""
    db = _db(spark, tables_dir)
    out, ck = _stream_dirs(spark, "stream_wallet_topups")
    return upkeep.stream_wallet_topups(spark, f"{tables_dir}/shop_events.parquet", db.customers, out, ck)


def stream_signup_quarantine_job(spark, tables_dir):
    """Sign-ups validated as they stream in; valid and quarantined rows written."""
    db = _db(spark, tables_dir)
    out, ck = _stream_dirs(spark, "stream_signups")
    return upkeep.stream_signup_quarantine(spark, f"{tables_dir}/shop_events.parquet", db.customers,
                                           out, ck)


def stream_stock_alerts_job(spark, tables_dir):
    """Running stock per product from the stream of accepted sales, with alerts."""
    db = _db(spark, tables_dir)
    out, ck = _stream_dirs(spark, "stream_stock_alerts")
    return upkeep.stream_stock_alerts(spark, f"{tables_dir}/accepted_sales.parquet", db.inventory, out, ck)


def stream_cart_lines_job(spark, tables_dir):
    """Stored cart lines kept current from the stream of cart commands."""
    db = _db(spark, tables_dir)
    out, ck = _stream_dirs(spark, "stream_cart_lines")
    return upkeep.stream_cart_lines(spark, f"{tables_dir}/shop_events.parquet", db.shop_orders,
                                    db.orderdetail, db.products, db.inventory, out, ck)


def stream_ledger_job(spark, tables_dir):
    """Sign-ups, checkouts, status changes and promos applied from the event stream per
    micro-batch; one summary row per batch."""
    db = _db(spark, tables_dir)
    out, ck = _stream_dirs(spark, "stream_ledger")
    return ledger_stream.stream_ledger(spark, f"{tables_dir}/shop_events.parquet", db, out, ck, SEED)


# ---------------------------------------------------------------- SQL

SQL_CALLS = """
SELECT 'top_sales' AS function, CAST(year AS STRING) AS label, movieid, film, sales AS n
FROM top_sales(:first_year, :last_year)
UNION ALL
SELECT 'top_actors', actor, movieid, film, num FROM top_actors(:genre, 5)
UNION ALL
SELECT 'search_movies', :title, movieid, movietitle, NULL FROM search_movies(:title, :patterns)
UNION ALL
SELECT 'month_text', month_text(orderdate), NULL, NULL, count(*) FROM shop_orders GROUP BY month_text(orderdate)
"""


def sql_entry_points_job(spark, tables_dir):
    """Registers the four SQL functions and calls each from SQL over the whole tables.

    ``label`` is the year, actor, search text or month, and ``n`` the units
    sold, the actor's films or the month's orders.
    """
    db = _db(spark, tables_dir)
    first, last = order_year_range(db)
    register_sql(spark, db)
    return spark.sql(SQL_CALLS, {"first_year": first, "last_year": last, "genre": busiest_genre(db),
                                 "title": SEARCH_TITLE, "patterns": F.array(*map(F.lit, SEARCH_GENRES))})


# ---------------------------------------------------------------- further reports

def orders_by_month_status_job(spark, tables_dir):
    """Orders and totals per month and status."""
    return analytics.orders_by_month_status(_db(spark, tables_dir))


def cart_demand_by_product_job(spark, tables_dir):
    """Open-cart demand per product against stock."""
    return carts.cart_demand_by_product(_db(spark, tables_dir))


def bought_together_job(spark, tables_dir):
    """For each film, the ten films that most orders hold beside it."""
    return baskets.bought_together(_db(spark, tables_dir))


def build_sales_mart_job(spark, tables_dir):
    """Sales by month, film and country; the joined sales are written by month, incomplete ones apart."""
    out = new_output_dir(spark, "sales_mart")
    sales_mart.build_mart(_db(spark, tables_dir), out)
    return sales_mart.sum_sales(sales_mart.read_mart(spark, out))


# ---------------------------------------------------------------- customers and cast

def recommend_films_job(spark, tables_dir):
    """Ten films for every customer; the model and its hit share on orders held back are written beside."""
    return recommend.recommend_films(_db(spark, tables_dir), new_output_dir(spark, "recommend_films"), seed=SEED)


def customer_history_job(spark, tables_dir):
    """Every version of each customer's account, with the time it held."""
    return history.customer_history(_db(spark, tables_dir))


def costar_distance_job(spark, tables_dir):
    """How many shared films link each actor to the one with most films."""
    return costars.costar_distance(_db(spark, tables_dir))


# ---------------------------------------------------------------- retention and restocking

def cohort_retention_job(spark, tables_dir):
    """Who orders again, and for how much, by month of first order and months since."""
    return retention.cohort_retention(_db(spark, tables_dir))


def guest_funnel_job(spark, tables_dir):
    """Guest carts started, claimed and checked out, by week."""
    return retention.guest_funnel(_db(spark, tables_dir))


def plan_restocking_job(spark, tables_dir):
    """Forecast and reorder quantity per product; the errors on the last period are written beside."""
    result = restock.plan_restocking(_db(spark, tables_dir))
    write_table(result.report, f"{new_output_dir(spark, 'plan_restocking')}/report")
    return result.plan
