"""slowship: a Spark-native pipeline for predicting slow marketplace deliveries.

The library turns raw marketplace tables into one labelled row per delivered
order, consumes that dataset as a feed of fixed-size batches (profile, check,
clean, measure drift, accumulate), trains and validates classifiers in time
order, keeps a model registry and scores new orders.  Every step is a Spark
DataFrame job: column-parameterised operators live in ``slowship.operators``,
the end-to-end jobs in ``slowship.plans``, the streaming consumer in
``slowship.streaming`` and model code in ``slowship.ml``.
"""

__version__ = "0.1.0"
