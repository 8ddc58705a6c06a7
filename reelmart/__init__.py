"""Film-shop analytics and upkeep jobs on Spark.

The library turns a film catalogue (films, genres, countries, languages,
people and credits) and a shop (products, stock, customers, orders, order
lines and a request log) into reports, cleaned tables, nested film
documents and up-to-date ledgers.  Everything is expressed with the
DataFrame / SQL / Structured Streaming APIs so that Spark plans, partitions
and shuffles the work.

Packages:

* ``sources``   - declared schemas, readers and writers.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - the DataFrame operators, grouped by area.
* ``plans``     - multi-step jobs built from operators and runnable jobs
  over a folder of tables.
* ``streaming`` - the same upkeep logic over the event log as a stream.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
