"""dockflow: bike-share station analytics on Apache Spark.

Feed documents become raw, staging and curated zones; loads maintain a
station dimension, a status history and a load ledger; the indicator views,
alerts, chat replies, data-quality checks and models read those tables.
Every operator is a function from DataFrames to a DataFrame, so batch jobs,
incremental jobs and Structured Streaming share one implementation.
"""

__version__ = "0.1.0"
