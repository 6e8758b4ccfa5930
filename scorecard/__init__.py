"""Patient-survey scorecards on Spark.

The package turns long-format hospital patient-survey results (one row per
hospital, measure, reporting period and delivery, every value delivered as
text) into a star schema, score reports, a correlation matrix and a linear
model that labels hospitals as over- or under-performing.

Layout:

* ``functions``  column expressions: number and date parsing, exact rounding,
  ASCII case-insensitive matching, residual labels.
* ``sources``    parquet tables and headed CSV files in and out.
* ``operators``  DataFrame-to-DataFrame building blocks: dense keys, the star
  schema, join-based updates, profiles, reports, statistics, merges.
* ``streaming``  Structured Streaming jobs over arriving survey rows.
* ``plans``      the named jobs, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
