"""Spark-native analytics for patient event logs, clinical records and study forms.

The library turns raw clinical tables into cohort statistics, rule-based
phenotypes and sparse feature tables, and trains, tunes and evaluates
classifiers and clusterings on them. Every stage is a function from
DataFrames to DataFrames so Catalyst plans the whole job; whole jobs live in
``cohortspark.plans`` and take the folder holding the input tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
