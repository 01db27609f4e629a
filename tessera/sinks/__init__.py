"""Writers: delimited text (with nested bags), write-once datasets and catalog tables."""

from tessera.sinks.compaction import compact_table, partition_files
from tessera.sinks.text import write_delimited, write_if_absent, write_lines
from tessera.sinks.tables import (load_table, load_table_from_file, reset_tables, table_row_counts,
                                  write_bucketed, write_partitioned)

__all__ = ["compact_table", "load_table", "load_table_from_file", "partition_files", "reset_tables", "table_row_counts",
           "write_bucketed", "write_delimited", "write_if_absent", "write_lines", "write_partitioned"]
