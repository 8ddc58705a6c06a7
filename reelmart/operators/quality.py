"""Data-quality jobs: key rules, foreign keys and sign-up validation.

The database constraints of a row store become counting jobs here: each
rule is one aggregate, and all rules of a run are unioned into one result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.expressions import (
    ADDRESS_PATTERN,
    CARD_PATTERN,
    EMAIL_PATTERN,
    USERNAME_PATTERN,
)
from reelmart.operators.events import signups
from reelmart.sources.tables import Tables

#: Primary keys of the shop and catalogue tables.
PRIMARY_KEYS = (
    ("imdb_movies", ("movieid",)),
    ("imdb_people", ("personid",)),
    ("products", ("prod_id",)),
    ("inventory", ("prod_id",)),
    ("customers", ("customerid",)),
    ("shop_orders", ("orderid",)),
    ("orderdetail", ("orderid", "prod_id")),
    ("imdb_credits", ("personid", "movieid", "role")),
)

#: Text columns limited to 32 characters by the normalised schema.
LENGTH_LIMITS = (
    ("imdb_moviegenres", "genre", 32),
    ("imdb_moviecountries", "country", 32),
    ("imdb_movielanguages", "language", 32),
)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str


#: Declared foreign keys (all cascade on delete in the shop schema).
FOREIGN_KEYS = (
    ForeignKey("shop_orders", "customerid", "customers", "customerid"),
    ForeignKey("orderdetail", "orderid", "shop_orders", "orderid"),
    ForeignKey("orderdetail", "prod_id", "products", "prod_id"),
    ForeignKey("inventory", "prod_id", "products", "prod_id"),
    ForeignKey("products", "movieid", "imdb_movies", "movieid"),
    ForeignKey("imdb_credits", "personid", "imdb_people", "personid"),
    ForeignKey("imdb_credits", "movieid", "imdb_movies", "movieid"),
    ForeignKey("imdb_moviegenres", "movieid", "imdb_movies", "movieid"),
    ForeignKey("imdb_moviecountries", "movieid", "imdb_movies", "movieid"),
    ForeignKey("imdb_movielanguages", "movieid", "imdb_movies", "movieid"),
)


def check_keys(db: Tables, keys=PRIMARY_KEYS, lengths=LENGTH_LIMITS) -> DataFrame:
    """Count primary-key, not-null and length violations.

    For a key: rows beyond the first of each repeated value plus rows with
    a NULL key part, i.e. ``rows - distinct complete keys``.  Returns
    ``table, rule, columns, violations``.
    """
    parts = []
    for table in dict.fromkeys(name for name, *_ in (*keys, *lengths)):
        found = []
        for cols in (c for name, c in keys if name == table):
            found.append(("primary_key", ",".join(cols), F.count(F.lit(1)) - F.count_distinct(*cols)))
            found += [("not_null", c, F.count_if(F.col(c).isNull())) for c in cols]
        found += [("length", c, F.count_if(F.char_length(c) > limit)) for name, c, limit in lengths if name == table]
        stats = db[table].agg(*(v.cast("bigint").alias(f"v{i}") for i, (_, _, v) in enumerate(found)))
        parts.append(stats.select(F.inline(F.array(*(
            F.struct(F.lit(table).alias("table"), F.lit(rule).alias("rule"), F.lit(cols).alias("columns"),
                     F.coalesce(f"v{i}", F.lit(0)).alias("violations"))
            for i, (rule, cols, _) in enumerate(found))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(db: Tables, fks: Sequence[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    """Child rows whose non-NULL key has no parent, for every foreign key.

    Returns ``child, column, parent, key bigint, row string`` (the child row as JSON).
    """
    parts = []
    for fk in fks:
        child = db[fk.child].filter(F.col(fk.column).isNotNull())
        parent = db[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
        orphans = child.join(parent, fk.column, "left_anti")
        parts.append(orphans.select(
            F.lit(fk.child).alias("child"), F.lit(fk.column).alias("column"),
            F.lit(fk.parent).alias("parent"), F.col(fk.column).cast("bigint").alias("key"),
            F.to_json(F.struct(*[F.col(c) for c in db[fk.child].columns])).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_orphans(orphans: DataFrame, fks: Sequence[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    """``child, column, parent, orphans``: one row per foreign key, 0 when clean."""
    spark = orphans.sparkSession
    declared = spark.createDataFrame([(fk.child, fk.column, fk.parent) for fk in fks],
                                     "child string, column string, parent string")
    counts = orphans.groupBy("child", "column").agg(F.count(F.lit(1)).alias("orphans"))
    return (declared.join(counts, ["child", "column"], "left")
            .select("child", "column", "parent",
                    F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans")))


def check_foreign_keys(db: Tables, fks: Sequence[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    """Orphan counts per declared foreign key (NULL keys pass)."""
    return count_orphans(orphan_rows(db, fks), fks)


def _fails(c: str, pattern: str):
    return F.col(c).isNull() | ~F.col(c).rlike(pattern)


def validate_signup_rows(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Tag sign-up requests with the first rule they fail (``reason``; NULL when valid).

    Rules, in order: ``username`` (6+ ASCII letters or digits), ``taken``
    (an existing username), ``email``, ``address`` (1 to 50 characters),
    ``card`` (16 digits) and ``repeat`` (an earlier otherwise valid request,
    by ``event_id``, has the same username).  ``requests`` has
    ``event_id, username, email, address1, creditcard``.
    """
    asked = requests.select(F.col("username").alias("_taken")).distinct()
    taken = (customers.select(F.col("username").alias("_taken"))
             .join(asked, "_taken", "left_semi").distinct())
    tagged = requests.join(taken, requests["username"] == taken["_taken"], "left")
    reason = (F.when(_fails("username", USERNAME_PATTERN), "username")
              .when(F.col("_taken").isNotNull(), "taken")
              .when(_fails("email", EMAIL_PATTERN), "email")
              .when(_fails("address1", ADDRESS_PATTERN), "address")
              .when(_fails("creditcard", CARD_PATTERN), "card"))
    tagged = tagged.withColumn("reason", reason).drop("_taken")
    first_valid = (tagged.filter(F.col("reason").isNull())
                   .groupBy("username").agg(F.min("event_id").alias("_first")))
    return (tagged.join(first_valid, "username", "left")
            .withColumn("reason", F.when(
                F.col("reason").isNull() & (F.col("event_id") > F.col("_first")), "repeat")
                .otherwise(F.col("reason")))
            .drop("_first"))


def validate_signups(db: Tables) -> DataFrame:
    """Sign-up events tagged with their first failed rule: ``event_id, username, reason``."""
    return validate_signup_rows(signups(db.shop_events), db.customers).select(
        "event_id", "username", "reason")
