"""tickerlake: daily stock price changes and forum sentiment as Spark jobs.

The package turns landed market and forum data into daily quotes, ticker
mentions and mention-weighted sentiment, and loads JSON message streams into
Parquet and SQL tables with Structured Streaming.

Layout:

* ``sources``   -- readers for the landed tables, the ticker dictionary and
  message streams;
* ``functions`` -- column expressions (rounding, UTC days, mention patterns,
  tokenising, JSON parsing);
* ``operators`` -- DataFrame -> DataFrame building blocks;
* ``plans``     -- whole jobs that read a data folder and return a result;
* ``streaming`` -- streaming loaders, sinks and stateful operators.
"""

__version__ = "0.1.0"
