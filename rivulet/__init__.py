"""rivulet: batch and streaming warehouse jobs written as Spark DataFrame plans.

Three domains are covered: a short-term rental listings warehouse (type-2
histories, point-in-time fact, monthly marts, analyses and data tests), taxi
trip cleaning, and trending-video ingestion, plus file landing utilities.
Every public function maps DataFrames (or paths) to DataFrames so that
Catalyst plans the work end to end.
"""

__version__ = "0.1.0"
