"""tidemark: Spark-native data preparation, drift monitoring and model refresh
for a tabular churn model.

The package is organised by layer:

* ``tidemark.functions`` - Column expressions (codebook encoding, lenient casts,
  hashed random draws, equal-width binning).
* ``tidemark.operators`` - DataFrame -> DataFrame operators (cleaning, PSI,
  exact hash split, profiling, synthesis, forest training and scoring).
* ``tidemark.sources`` - reading and writing tables, the partitioned history
  store, the metrics log and the model store.
* ``tidemark.plans`` - end-to-end jobs taking ``(spark, data_dir)``; each reads
  the subscriber tables from ``data_dir`` and returns a DataFrame.
* ``tidemark.streaming`` - Structured Streaming forms of the append, cleaning,
  counting and drift jobs.
"""

__version__ = "0.1.0"
