"""How far actors are from each other, counted in shared films."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import materialize, new_output_dir
from reelmart.sources.tables import Tables


def costar_distance(db: Tables, personid: int | None = None) -> DataFrame:
    """The smallest number of shared films that link each actor to ``personid``.

    Without ``personid``, distances start from the actor with most films (ties:
    the smaller id).  The search goes out from there step by step: from the
    people reached last to their films, and on to everyone else in these.
    Pairs of actors are never listed, and each film is followed once.  Every
    step is written, so plans stay short however long a chain is.

    Returns ``personid, distance int, films``; ``distance`` is NULL for those
    whom no chain reaches.
    """
    acting = materialize(db.imdb_credits.filter(F.col("role") == "actor").select("personid", "movieid").distinct(), "acting")
    spark = acting.sparkSession
    films = acting.groupBy("personid").agg(F.count("movieid").alias("films"))
    if personid is None:
        top = films.orderBy(F.col("films").desc(), "personid").first()
        personid = top["personid"] if top else None

    out = new_output_dir(spark, "costars")
    people, seen_films = f"{out}/people", f"{out}/films"
    films.filter(F.col("personid") == F.lit(personid)).select("personid").write.parquet(f"{people}/distance=0")
    distance = 0
    while True:
        latest = spark.read.schema("personid bigint").parquet(f"{people}/distance={distance}")
        if latest.isEmpty():
            break
        opened = acting.join(latest, "personid", "left_semi").select("movieid").distinct()
        if distance:
            opened = opened.join(spark.read.schema("movieid bigint").parquet(seen_films), "movieid", "left_anti")
        opened.write.parquet(f"{seen_films}/step={distance}")
        opened = spark.read.schema("movieid bigint").parquet(f"{seen_films}/step={distance}")
        reached = spark.read.schema("personid bigint").parquet(people)
        distance += 1
        (acting.join(opened, "movieid", "left_semi").select("personid").distinct()
         .join(reached, "personid", "left_anti").write.parquet(f"{people}/distance={distance}"))
    found = spark.read.schema("personid bigint, distance int").parquet(people)
    return films.join(found, "personid", "left").select("personid", "distance", "films")
