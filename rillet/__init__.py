"""rillet: change-data, event-time and keyed-table jobs as Spark DataFrame programs.

Modules:
    sources    readers for topic records, text/CSV files and JDBC tables
    functions  Column-level helpers (time, hashing, JSON, maps)
    operators  DataFrame -> DataFrame building blocks (changelogs, windows,
               running state, ranking, keyed tables, messaging)
    plans      end-to-end jobs over a folder of Parquet tables
    streaming  Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
