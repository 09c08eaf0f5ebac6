"""quarry: Spark-native data preparation, classification studies and forecasting.

Every operator takes DataFrames and returns DataFrames.  Statistics are computed
with Spark aggregates, fitted state that is model-sized (means, dictionaries of
category codes, class priors) is collected to the driver and applied as column
expressions, and anything row-sized stays distributed.

Sub-packages:

* ``quarry.sources``   -- table readers, writers and fitted-step persistence
* ``quarry.functions`` -- column expressions (token parsing, clocks, calendars)
* ``quarry.operators`` -- profiling, encoding, imputation, outliers, scaling,
  sampling, feature selection, neighbours, classifiers, metrics, time series
* ``quarry.plans``     -- end-to-end jobs over the flights, crashes and traffic
  tables, each a function of ``(spark, data_dir)``
* ``quarry.streaming`` -- streaming versions of the stateless encoders
"""

__version__ = "0.1.0"
