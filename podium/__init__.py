"""podium: Spark-native analytics for Games results and the posts around them.

The package is a set of DataFrame -> DataFrame functions:

* ``podium.sources``   readers and writers (parquet, CSV, text logs, saved search pages)
* ``podium.functions`` column expressions (medal tests, body-mass index, word splitting)
* ``podium.operators`` general operators: filters, tallies, top-k, exact and approximate
  quantiles, group imputation, profiling statistics, lexicon sentiment, topic search
* ``podium.plans``     the domain layer that composes operators into cleaning, integration,
  feature and question-answering plans
* ``podium.streaming`` Structured Streaming ingest and running sentiment
* ``podium.jobs``      one ``(spark, data_dir) -> DataFrame`` entry point per named query
"""

__version__ = "0.1.0"
