"""Jobs: read the tables of a data folder, run the operators, return the result DataFrame.

Each job takes ``(spark, base_dir)`` where ``base_dir`` holds one Parquet file per
table (``event_log.parquet``, ``feed_messages.parquet``, ...). Constants ending in
``_SQL`` state a job's result in plain DuckDB SQL over the same tables; the tests
compare the two.
"""
