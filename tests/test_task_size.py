"""Tasks stay small on large tables of order lines."""

from __future__ import annotations

from helpers import line, make_db
from reelmart.operators.migrate import merge_duplicate_lines
from reelmart.plans.sales_mart import SALES_SCHEMA, joined_sales, sum_sales
from reelmart.plans.sql_functions import register_sql
from reelmart.session import bound_tasks

KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_tasks_read_little_unless_another_size_is_set(spark):
    before = spark.conf.get(KEY)
    try:
        spark.conf.unset(KEY)
        bound_tasks(spark)
        assert spark.conf.get(KEY) == "4m"
        spark.conf.set(KEY, "32m")
        bound_tasks(spark)
        assert spark.conf.get(KEY) == "32m"
    finally:
        spark.conf.set(KEY, before)


def test_tasks_read_small_parts_of_tables_unless_another_size_is_set(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.unset(key)
        bound_tasks(spark)
        assert spark.conf.get(key) == "16m"
        spark.conf.set(key, "64m")
        bound_tasks(spark)
        assert spark.conf.get(key) == "64m"
    finally:
        spark.conf.set(key, before)


def test_tasks_of_a_best_seller_are_split_unless_another_size_is_set(spark):
    key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.unset(key)
        bound_tasks(spark)
        assert spark.conf.get(key) == "16m"
        spark.conf.set(key, "64m")
        bound_tasks(spark)
        assert spark.conf.get(key) == "64m"
    finally:
        spark.conf.set(key, before)


def test_shuffles_start_with_more_partitions_for_more_lines(spark):
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        bound_tasks(spark, 1_000_000)
        assert spark.conf.get(key, None) is None  # the session's own partitions are enough
        bound_tasks(spark, 86_000_001)
        assert spark.conf.get(key) == "173"
        bound_tasks(spark, 1_000_000)
        assert spark.conf.get(key) == "173"
    finally:
        spark.conf.unset(key)
        if before is not None:
            spark.conf.set(key, before)


def test_sql_sales_are_summed_before_they_meet_products(spark, capsys):
    register_sql(spark, make_db(spark, orderdetail=[line(1, 1, "5.00", 1)]))
    spark.sql("SELECT * FROM top_sales(2016, 2023)").explain()
    plan = capsys.readouterr().out.splitlines()
    joins = [i for i, row in enumerate(plan) if "Join" in row and "prod_id" in row]
    sums = [i for i, row in enumerate(plan) if "partial_sum(quantity" in row]
    assert joins and sums and joins[0] < sums[0]


def test_lines_are_brought_together_before_they_are_merged(spark, capsys):
    merge_duplicate_lines(make_db(spark, orderdetail=[line(1, 1, "5.00", 1)]).orderdetail).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_lines_move_only_to_their_orders_and_products(spark, capsys):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "-1")
        joined_sales(make_db(spark, orderdetail=[line(1, 1, "5.00", 1)])).explain()
    finally:
        spark.conf.set(key, before)
    moved = [row for row in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in row]
    # Customers and films reach orders and products in two moves each, and these the lines in one each.
    assert len(moved) == 8 and sum("prod_id" in row for row in moved) == 2


def test_sales_move_once_to_be_summed(spark, capsys):
    sales = spark.createDataFrame([], SALES_SCHEMA)
    sum_sales(sales).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
