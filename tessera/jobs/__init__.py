"""Job entry points. Each takes ``(spark, folder)``: it reads the tables kept as
``folder/NAME.parquet``, runs one analysis and returns its rows as a DataFrame. Jobs that must
store something first (catalog tables, text folders, topics, stream checkpoints) write it under
the session's checkpoint folder, in a fresh place per call."""
