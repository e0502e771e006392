"""warpscore: find which city datasets move together over time, on Spark.

The library reads raw city feeds (trip lines, agency extracts, JSON exports),
cleans and profiles them, reduces them to hourly, daily, monthly or yearly
series and scores pairs of series with a normalised dynamic time warping
similarity.  Every step is a DataFrame transformation; only the warping
kernel leaves the JVM, as one Arrow-batched pandas UDF.

Subpackages:

- ``functions``: column expressions (timestamp and number parsing, keyword
  rules, code lookups, exact rounding).
- ``sources``: readers and writers for tables, raw lines, JSON envelopes and
  the text series format.
- ``operators``: reusable relational steps (bucketed aggregation, null
  profiles, series standardisation and packing, pairing, warping distances,
  panels, keyed merges).
- ``plans``: the dataset jobs, one function per query, each taking a
  SparkSession and the folder that holds the input tables.
- ``streaming``: incremental versions of the hourly counters.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
