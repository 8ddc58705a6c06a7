"""Upkeep jobs over the event log read as a stream.

Each job reads the log with Structured Streaming and hands every micro-batch
to ``foreachBatch``.  A batch writes into a folder named after its batch id
with ``overwrite``, so a batch that is replayed after a failure replaces its
own output instead of adding to it.  An event counts however late it arrives:
nothing is dropped by its time.  Events delivered again are recognised by their
id, either among the stored events or, where a batch's work depends on earlier
ones, by the ids the stream has seen.  Order totals, balances, stock and
sign-ups do not depend on how the stream was cut into batches; cart commands
apply in order of arrival across batches, so cart lines may.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.expressions import MONEY_TYPE, with_tax
from reelmart.operators.carts import fold_cart_commands
from reelmart.operators.events import LINE_CHANGE_KINDS, has_effect
from reelmart.operators.ledger import line_delta
from reelmart.operators.quality import validate_signup_rows
from reelmart.sources.schemas import schema_of


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      schema=None) -> DataFrame:
    """The event log, or a table of another ``schema``, as a stream.

    ``path`` is a folder of Parquet files, or a single ``.parquet`` file
    (read through a glob on its folder).
    """
    reader = spark.readStream.schema(schema or schema_of("shop_events"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        base = path.rsplit("/", 1)[0]
        return reader.option("basePath", base).parquet(path[:-len(".parquet")] + "*.parquet")
    return reader.parquet(path)


def events_of_kinds(stream: DataFrame, kinds) -> DataFrame:
    """Events of some kinds, with those delivered again."""
    return stream.filter(F.col("kind").isin(*kinds))


def distinct_events(stream: DataFrame, kinds) -> DataFrame:
    """Events of some kinds, each once; the stream keeps the ids it has seen."""
    return events_of_kinds(stream, kinds).dropDuplicates(["event_id"])


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, output_mode: str = "append"):
    """Run ``handle(batch_df, batch_id)`` per micro-batch; with ``available_now`` wait for the end."""
    writer = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", out).parquet(f"{out}/batch=*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _keep_current(spark: SparkSession, events: str, schema: str, key: str, results: str,
                  result: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A batch handler that stores the batch's events and brings the rows of the keys in it up to date.

    ``result`` computes these rows from all events of their keys so far, each
    once (by the first column of ``schema``).  A batch that runs again
    therefore writes the same rows as before.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{events}/batch={batch_id}")
        seen = _read_batches(spark, events, f"{schema}, batch bigint").filter(F.col("batch") <= batch_id)
        touched = seen.filter(F.col("batch") == batch_id).select(key).distinct()
        known = seen.drop("batch").join(touched, key, "left_semi").dropDuplicates([schema.split()[0]])
        result(known).write.mode("overwrite").parquet(f"{results}/batch={batch_id}")
    return handle


def current_rows(spark: SparkSession, results: str, schema: str) -> DataFrame:
    """The latest row of every key (the first column of ``schema``); readable after each batch."""
    rows = _read_batches(spark, results, f"{schema}, batch bigint")
    key, *_ = columns = [c for c in rows.columns if c != "batch"]
    return rows.groupBy(key).agg(F.max_by(F.struct(*columns), "batch").alias("row")).select("row.*")


# ---------------------------------------------------------------- order totals

DELTA_SCHEMA = "event_id bigint, orderid bigint, d_net decimal(19,2), d_total decimal(29,2)"
TOTALS_SCHEMA = "orderid bigint, netamount decimal(18,2), totalamount decimal(18,2)"

def order_total_deltas(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per line-change event: ``event_id, orderid, d_net, d_total`` (total delta rounded per event)."""
    return (events.withColumn("op", F.regexp_replace("kind", "^line_", ""))
            .join(orders.select("orderid", "tax"), "orderid")
            .select("event_id", "orderid", line_delta().cast("decimal(19,2)").alias("d_net"),
                    with_tax(line_delta(), F.col("tax")).cast("decimal(29,2)").alias("d_total")))


def stream_order_totals(spark: SparkSession, events_path: str, orders: DataFrame, out: str,
                        checkpoint: str) -> DataFrame:
    """Keep order amounts current from the line-change stream; returns the totals of changed orders.

    Every batch writes the new amounts of the orders it touches (the stored
    ones plus all deltas so far) under ``out/totals``, where
    :func:`current_rows` finds them while the stream runs.  Unknown orders are dropped.
    """
    def totals(deltas: DataFrame) -> DataFrame:
        per_order = deltas.groupBy("orderid").agg(F.sum("d_net").alias("_n"), F.sum("d_total").alias("_t"))
        return (orders.select("orderid", "netamount", "totalamount").join(per_order, "orderid")
                .select("orderid", (F.col("netamount") + F.col("_n")).cast(MONEY_TYPE).alias("netamount"),
                        (F.col("totalamount") + F.col("_t")).cast(MONEY_TYPE).alias("totalamount")))

    events = events_of_kinds(read_event_stream(spark, events_path), LINE_CHANGE_KINDS)
    run_batches(order_total_deltas(events, orders),
                _keep_current(spark, f"{out}/deltas", DELTA_SCHEMA, "orderid", f"{out}/totals", totals), checkpoint)
    return current_rows(spark, f"{out}/totals", TOTALS_SCHEMA)


# ---------------------------------------------------------------- wallet top-ups

TOPUP_SCHEMA = "event_id bigint, customerid bigint, amount bigint"
BALANCE_SCHEMA = "customerid bigint, balance bigint"

def stream_wallet_topups(spark: SparkSession, events_path: str, customers: DataFrame, out: str,
                         checkpoint: str) -> DataFrame:
    """Keep balances current from the top-up stream (negative or NULL amounts count as 0).

    Every batch writes the new balances of the customers in it under
    ``out/balances``, where :func:`current_rows` finds them while the stream
    runs.  Returns ``customerid, balance`` for customers with at least one top-up.
    """
    def balances(topups: DataFrame) -> DataFrame:
        added = topups.groupBy("customerid").agg(F.sum("amount").alias("_a"))
        return (customers.select("customerid", "balance").join(added, "customerid")
                .select("customerid", (F.coalesce("balance", F.lit(0)) + F.col("_a")).cast("bigint").alias("balance")))

    events = events_of_kinds(read_event_stream(spark, events_path), ("topup",))
    counted = events.select("event_id", "customerid",
                            F.greatest(F.coalesce("amount", F.lit(0)), F.lit(0)).cast("bigint")
                            .alias("amount"))
    run_batches(counted, _keep_current(spark, f"{out}/topups", TOPUP_SCHEMA, "customerid", f"{out}/balances", balances), checkpoint)
    return current_rows(spark, f"{out}/balances", BALANCE_SCHEMA)


# ---------------------------------------------------------------- sign-up quarantine

def stream_signup_quarantine(spark: SparkSession, events_path: str, customers: DataFrame, out: str,
                             checkpoint: str) -> DataFrame:
    """Validate sign-ups as they arrive; valid rows and a quarantine with reasons are written.

    Each batch is checked against the stored usernames and written with
    its first failed rule.  The ``repeat`` rule (an earlier valid sign-up,
    by event id, with the same username) is settled over everything seen
    so far, so a late sign-up with a smaller event id is handled the same
    as in a batch run.  Returns ``event_id, username, reason``.
    """
    events = events_of_kinds(read_event_stream(spark, events_path), ("signup",))
    requests = events.select(
        "event_id", F.col("profile.username").alias("username"), F.col("profile.email").alias("email"),
        F.col("profile.address1").alias("address1"),
        F.col("profile.creditcard").alias("creditcard"))

    def handle(df: DataFrame, batch_id: int) -> None:
        tagged = validate_signup_rows(df, customers).select("event_id", "username", "reason")
        tagged.write.mode("overwrite").parquet(f"{out}/tagged/batch={batch_id}")

    run_batches(requests, handle, checkpoint)
    tagged = _read_batches(spark, f"{out}/tagged", "event_id bigint, username string, reason string") \
        .dropDuplicates(["event_id"])
    first_valid = (tagged.filter(F.col("reason").isNull()).groupBy("username")
                   .agg(F.min("event_id").alias("_first")))
    final = (tagged.join(first_valid, "username", "left")
             .select("event_id", "username",
                     F.when(F.col("reason").isNull() & (F.col("event_id") > F.col("_first")), "repeat")
                     .otherwise(F.col("reason")).alias("reason")))
    final.write.mode("overwrite").parquet(f"{out}/signups")
    result = spark.read.parquet(f"{out}/signups")
    result.filter(F.col("reason").isNull()).write.mode("overwrite").parquet(f"{out}/valid")
    result.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return result


# ---------------------------------------------------------------- running stock and alerts

SALES_SCHEMA = "sale_id bigint, ts timestamp, prod_id bigint, quantity int"
STOCK_SCHEMA = "prod_id bigint, sale_id bigint, ts timestamp, stock bigint"


def stream_stock_alerts(spark: SparkSession, sales_path: str, inventory: DataFrame, out: str,
                        checkpoint: str) -> DataFrame:
    """Running stock per product from the stream of accepted sales; one alert when it reaches 0.

    Every sale passed the stock check when it was accepted, so a product is
    sold out by its last sale once its sales add up to the stock it had.
    Products without a stock figure are not tracked.  Every batch writes what
    is left of the products it sells, with their last sale, under
    ``out/stock``, where :func:`current_rows` finds it while the stream runs; a
    product with nothing left is an alert.  Sales may arrive in any order.
    Returns the alerts ``prod_id, sale_id, ts, stock``.
    """
    def left(sales: DataFrame) -> DataFrame:
        sold = (sales.filter("quantity > 0").groupBy("prod_id")
                .agg(F.sum("quantity").alias("_sold"), F.max(F.struct("sale_id", "ts")).alias("_last")))
        return (sold.join(inventory.filter("stock > 0").select("prod_id", "stock"), "prod_id")
                .select("prod_id", "_last.sale_id", "_last.ts",
                        F.greatest(F.col("stock") - F.col("_sold"), F.lit(0)).cast("bigint").alias("stock")))

    run_batches(read_event_stream(spark, sales_path, schema=SALES_SCHEMA),
                _keep_current(spark, f"{out}/sales", SALES_SCHEMA, "prod_id", f"{out}/stock", left), checkpoint)
    return current_rows(spark, f"{out}/stock", STOCK_SCHEMA).filter("stock = 0")


# ---------------------------------------------------------------- stored cart lines

LINE_CHANGE_SCHEMA = "orderid bigint, prod_id bigint, quantity int, refused bigint"


def _latest_lines(spark: SparkSession, folder: str, before_batch: int | None = None) -> DataFrame:
    """The latest written version of every touched cart line (``quantity`` NULL = removed)."""
    changes = _read_batches(spark, folder, LINE_CHANGE_SCHEMA + ", batch bigint")
    if before_batch is not None:
        changes = changes.filter(F.col("batch") < before_batch)
    latest = changes.groupBy("orderid", "prod_id").agg(F.max("batch").alias("_latest"))
    return (changes.join(latest, ["orderid", "prod_id"]).filter(F.col("batch") == F.col("_latest"))
            .select("orderid", "prod_id", "quantity"))


def stream_cart_lines(spark: SparkSession, events_path: str, orders: DataFrame, lines: DataFrame,
                      products: DataFrame, inventory: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Maintain stored cart lines from the add/set command stream, refusing quantities above stock.

    Commands for carts that are not open orders or for products without a
    price are ignored.  Each micro-batch is folded with the same vectorised
    operator as the batch job (``carts.fold_cart_commands``), starting from
    the current version of the lines it touches: the stored lines overlaid
    with the latest version written by earlier batches.  A batch writes the
    new version of each line it touched (NULL quantity for a removed line)
    under its own batch folder.  Within a batch commands apply in event-id
    order, across batches in arrival order.  Returns ``orderid, prod_id,
    quantity`` of the touched lines that are present.
    """
    events = distinct_events(read_event_stream(spark, events_path), ("cart_add", "cart_set"))
    folder = f"{out}/lines"
    open_ids = orders.filter(F.col("status").isNull()).select("orderid")
    priced = products.filter(F.col("price").isNotNull()).select("prod_id")
    stored = lines.groupBy("orderid", "prod_id").agg(F.sum("quantity").cast("int").alias("quantity"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        cmds = (batch.filter(has_effect()).select(F.col("cart_id").alias("orderid"), "prod_id", "event_id",
                             F.regexp_replace("kind", "^cart_", "").alias("op"), "quantity")
                .join(open_ids, "orderid", "left_semi").join(priced, "prod_id", "left_semi")
                .join(inventory.select("prod_id", "stock"), "prod_id", "left"))
        cmds = cmds.persist()
        if cmds.isEmpty():
            cmds.unpersist()
            return
        touched = cmds.select("orderid", "prod_id").distinct()
        earlier = _latest_lines(spark, folder, before_batch=batch_id)
        current = (stored.join(touched, ["orderid", "prod_id"], "left_semi")
                   .join(earlier.select("orderid", "prod_id"), ["orderid", "prod_id"], "left_anti")
                   .unionByName(earlier.join(touched, ["orderid", "prod_id"], "left_semi"))
                   .filter(F.col("quantity").isNotNull()))
        folded = fold_cart_commands(cmds, current)
        last = (folded.groupBy("orderid", "prod_id")
                .agg(F.max(F.struct("event_id", "present_after", "quantity_after")).alias("_s"),
                     F.count_if("refused").alias("refused"))
                .select("orderid", "prod_id",
                        F.when(F.col("_s.present_after"), F.col("_s.quantity_after"))
                        .cast("int").alias("quantity"),
                        F.col("refused").cast("bigint")))
        last.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
        cmds.unpersist()

    run_batches(events, handle, checkpoint)
    return _latest_lines(spark, folder).filter(F.col("quantity").isNotNull())
