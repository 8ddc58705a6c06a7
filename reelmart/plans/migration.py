"""The full schema clean-up, in its fixed order.

1. merge duplicate order lines;
2. count key violations (the constraints the clean schema declares);
3. evolve customers (wallet and promo columns, personal columns dropped);
4. split film year ranges into start and end years, drop repeated credits, and
   carry products and inventory over;
5. start an empty alert table;
6. seed opening balances;
7. normalise genres, countries and languages into dimensions and bridges;
8. deflate order-line prices;
9. backfill order totals from the deflated lines.

Each table is written once to a new folder and read back, which both
materialises surrogate ids and cuts the lineage between steps.  The order
above is the order of dependencies; independent steps run concurrently.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.migrate import (
    backfill_order_totals,
    bridge_for,
    deflate_line_prices,
    evolve_customers,
    merge_duplicate_lines,
    normalize_attribute,
    seed_balances,
    split_year_range,
    unique_credits,
)
from reelmart.operators.quality import check_keys
from reelmart.sources.sinks import write_table
from reelmart.sources.tables import Tables

#: Attributes that become dimensions:
#: (raw table, value column, id, new dimension, bridge, carried columns).
NORMALISED = (
    ("imdb_moviegenres", "genre", "genreid", "imdb_genres", "imdb_genremovies", ()),
    ("imdb_moviecountries", "country", "countryid", "imdb_countries", "imdb_countrymovies", ()),
    ("imdb_movielanguages", "language", "languageid", "imdb_languages", "imdb_languagemovies",
     ("extra_information",)),
)

#: Columns that the clean schema names differently.
RENAMED = {"extrainformation": "extra_information"}


def normalize_to(spark: SparkSession, raw: DataFrame, value: str, id_name: str, out: str,
                 carry=()) -> tuple[DataFrame, DataFrame]:
    """Normalise one attribute and write ``out/dimension`` and ``out/bridge``; return both, re-read."""
    dimension, _ = normalize_attribute(raw, value, id_name, carry)
    write_table(dimension, f"{out}/dimension")
    dimension = spark.read.parquet(f"{out}/dimension")
    write_table(bridge_for(raw, dimension, value, id_name, carry), f"{out}/bridge")
    return dimension, spark.read.parquet(f"{out}/bridge")


def migrate(db: Tables, out: str, as_of_year: int, seed: int = 0,
            max_balance: int = 100, parallel_writes: int = 8) -> dict[str, str]:
    """Run the clean-up and write every new table under ``out``; returns table name -> path.

    Steps that do not depend on each other are submitted as concurrent Spark
    jobs (up to ``parallel_writes`` at a time), so small tables do not
    leave the cluster idle while they are written one after another.
    """
    spark = db.shop_orders.sparkSession
    paths: dict[str, str] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        paths[name] = write_table(df, f"{out}/{name}")
        return spark.read.parquet(paths[name])

    lines = save("orderdetail_merged", merge_duplicate_lines(db.orderdetail))
    balances = seed_balances(db.customers, max_balance, seed).withColumnRenamed("balance", "_seed")
    customers = (evolve_customers(db.customers).join(balances, "customerid", "left")
                 .withColumn("balance", F.coalesce("_seed", F.col("balance"))).drop("_seed"))

    def normalise(raw, value, id_name, dim_name, bridge_name, carry):
        normalize_to(spark, db[raw].withColumnsRenamed(RENAMED), value, id_name, f"{out}/{dim_name}", carry)
        paths[dim_name] = f"{out}/{dim_name}/dimension"
        paths[bridge_name] = f"{out}/{dim_name}/bridge"

    def backfill():
        deflated = save("orderdetail", deflate_line_prices(db, as_of_year, lines=lines))
        save("orders", backfill_order_totals(db, lines=deflated))

    steps = [
        lambda: save("key_violations", check_keys(db.replace(orderdetail=lines))),
        lambda: save("customers", customers),
        lambda: save("imdb_movies", split_year_range(db.imdb_movies)),
        lambda: save("imdb_credits", unique_credits(db.imdb_credits)),
        lambda: save("products", db.products),
        lambda: save("inventory", db.inventory),
        lambda: save("alerts", spark.createDataFrame([], "empty_date timestamp, inventoryid bigint")),
        backfill,
    ] + [lambda spec=spec: normalise(*spec) for spec in NORMALISED]
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()
    return paths


def migration_summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``table, rows`` for each table a migration wrote."""
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table"), F.col("rows").cast("bigint"))
             for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
