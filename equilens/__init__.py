"""equilens: equity fundamentals, news tone and forecasting samples on Spark.

``equilens.operators`` holds DataFrame-to-DataFrame building blocks,
``equilens.plans`` the end-to-end jobs and queries over landed tables,
``equilens.streaming`` the incremental versions of the refresh jobs,
``equilens.sources`` the schemas, readers and stored-table sink, and
``equilens.functions`` the column expressions they share.
"""

__version__ = "0.1.0"
