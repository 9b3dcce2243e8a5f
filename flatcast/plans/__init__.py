"""Named analyses over a data folder.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds
the raw batch tables ``resale_early.parquet`` and ``resale_recent.parquet``
and the message table ``resale_topic.parquet``, and returns a DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over views of
those tables; the test suite compares the two.
"""
