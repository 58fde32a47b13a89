"""starloom: dimensional ETL and listening/welfare analytics on Apache Spark.

The library turns raw listening logs, a song catalog and monthly welfare feeds
into conformed staging tables, star schemas, lookup-shaped tables, quality
reports and analytical summaries. Every step is a DataFrame transformation;
I/O lives only in ``sources``, ``sinks``, ``streaming`` and ``jobs``.
"""

__version__ = "0.1.0"
