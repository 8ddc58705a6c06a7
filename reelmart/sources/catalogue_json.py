"""The shop's nested JSON film catalogue.

A catalogue file holds one object with a ``peliculas`` array; each film has
an id, title, poster, director, price, categories, running time, year, two
descriptions and a cast of ``(nombre, personaje, foto)``.  Files may be
pretty-printed (one object per file) or JSON lines (one object per line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Field names and types of the catalogue file format.
CATALOGUE_DDL = (
    "peliculas array<struct<id:bigint, titulo:string, poster:string, director:string, "
    "precio:bigint, categoria:array<string>, duracion:string, anno:int, "
    "descripcion_resumen:string, descripcion_extra:string, "
    "actores:array<struct<nombre:string, personaje:string, foto:string>>>>")


def read_catalogue(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """One row per film of the catalogue file(s), with ``categoria`` and ``actores`` arrays.

    The schema is declared (no inference pass over the files); malformed
    files fail the read.
    """
    raw = (spark.read.schema(CATALOGUE_DDL).option("multiLine", multiline)
           .option("mode", "FAILFAST").json(path))
    return raw.select(F.inline("peliculas"))


def catalogue_rows(films: DataFrame) -> DataFrame:
    """Shape per-film rows into catalogue entries (the struct of one ``peliculas`` element).

    ``films`` needs ``id, titulo, director, precio, categoria, anno, actores``;
    missing optional fields are written as NULL.
    """
    cols = {
        "id": F.col("id").cast("bigint"),
        "titulo": F.col("titulo"),
        "poster": F.lit(None).cast("string"),
        "director": F.col("director"),
        "precio": F.col("precio").cast("bigint"),
        "categoria": F.col("categoria"),
        "duracion": F.lit(None).cast("string"),
        "anno": F.col("anno").cast("int"),
        "descripcion_resumen": F.lit(None).cast("string"),
        "descripcion_extra": F.lit(None).cast("string"),
        "actores": F.col("actores"),
    }
    return films.select(F.struct(*[c.alias(n) for n, c in cols.items()]).alias("pelicula"))


def write_catalogue(entries: DataFrame, path: str, films_per_file: int = 1000) -> str:
    """Write catalogue entries (column ``pelicula``) as JSON-lines catalogue objects.

    Films are grouped ``films_per_file`` at a time by id, so no catalogue
    object grows with the whole table.
    """
    bucketed = entries.withColumn(
        "_bucket", F.floor(F.col("pelicula.id") / F.lit(int(films_per_file))))
    docs = bucketed.groupBy("_bucket").agg(
        F.sort_array(F.collect_list(F.struct(F.col("pelicula.id").alias("_k"), "pelicula")))
        .alias("_items"))
    (docs.select(F.transform("_items", lambda x: x["pelicula"]).alias("peliculas"))
     .write.mode("errorifexists").json(path))
    return path
