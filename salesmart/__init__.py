"""salesmart: a Spark-native sales warehouse and mart engine.

Flat pet-shop sales exports are typed once, normalised into a snowflake of nine
dimensions and one fact table with repeatable surrogate keys, validated, and
published as six analytical marts.  Every step is a DataFrame-in,
DataFrame-out function; storage is Parquet by default and JDBC is optional.

Subpackages:

* ``functions`` -- column expressions: trimming, lenient typing, dates, money.
* ``operators`` -- reusable DataFrame operators: first row per key, distributed
  numbering and ranking, size-checked lookups, constraint checks, statistics.
* ``sources``   -- staging readers, CSV ingest, JDBC, versioned Parquet tables.
* ``plans``     -- the warehouse, the sales view, marts, checks and reports.
* ``streaming`` -- Structured Streaming jobs over arriving export files.
"""

__version__ = "0.1.0"
