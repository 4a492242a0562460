"""Jobs over the shop's tables: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding ``purchase_events.parquet``,
``purchase_records.parquet``, ``prior_ledger.parquet`` and
``price_bands.parquet``. Jobs that write (reports, landed tables, ledgers,
stream sinks) write under the session's ``spark.checkpoint.dir``.
"""
