"""tremor: earthquake-notification analytics on Apache Spark.

Batch and Structured Streaming jobs that validate and flatten raw
notifications, keep them as keyed records on an event log, and compute
counts, centres and epicenters over tumbling and sliding event-time windows.
Every operator takes and returns DataFrames; the jobs in ``tremor.jobs`` read
tables from a folder and wire the operators together.
"""

__version__ = "0.1.0"
