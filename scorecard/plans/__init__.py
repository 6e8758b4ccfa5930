"""The scorecard's named jobs.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame, where
``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(``survey_rows``, ``provider_registry``, ``measure_catalog``). Jobs that
store tables also take an output folder; without one they use a fresh
folder under the session's checkpoint directory.

Next to most jobs sits a SQL text (``*_SQL``) stating the same result in
plain SQL over the input tables, used by the tests as an independent check.
"""
