"""clickflow: clickstream, ad-click and text-stream analytics on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions they share (``functions``), readers and writers at the edges
(``sources``, ``sinks``), whole queries and task-driven jobs over a folder of
tables (``plans``), and Structured Streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
