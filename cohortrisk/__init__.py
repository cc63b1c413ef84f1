"""Cohort analysis and risk classification of coronavirus test records on Spark.

Operators (``cohortrisk.operators``) map DataFrames to DataFrames; queries and
jobs (``cohortrisk.plans``) compose them over the record tables; streaming
jobs (``cohortrisk.streaming``) run the same plans on arriving files.
"""

__version__ = "0.1.0"
