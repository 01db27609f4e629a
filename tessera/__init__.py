"""tessera: batch and streaming analytics on Spark DataFrames.

The package answers questions about hotel bookings, payroll, films, flights and text, keeps a
wide-column cell table, and runs topic streams, all as Spark DataFrame plans:

- ``sources``   readers for Parquet tables, delimited text, nested JSON, plain text and file listings
- ``sinks``     writers for delimited text, write-once datasets, partitioned and bucketed tables
- ``functions`` column expressions shared by the plans (tokenizers, ratios, bag rendering)
- ``operators`` reusable DataFrame operators (top-k, shortest legs, the cell table)
- ``plans``     the analyses, each a function from DataFrames to a DataFrame, lazy and action-free
- ``streaming`` topics kept as folders, and the Structured Streaming jobs over them
- ``jobs``      entry points taking ``(spark, folder)``: read the tables, run a plan, return rows
"""

__version__ = "0.1.0"
