"""shardwise: validated ingestion, retail, event-time and source-corpus analytics on Spark.

Every job is a composition of DataFrame transformations planned by Catalyst.
Inputs are tables of raw text lines (``file_name, line_no, line``), message
tables and source-file tables; outputs are DataFrames, files and tables.
"""

__all__ = ["session", "sources", "functions", "operators", "sinks", "plans", "streaming"]
