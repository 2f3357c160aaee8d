"""fieldmark: Spark DataFrame jobs for seabird colony monitoring data.

The package turns field logs (banding handlings, laboratory sex results,
logger deployments, wide nest-check sheets and chick weighings) into tidy
tables: a bird registry with sample flags and open loggers, nest milestones,
stage durations and a rule-based breeding outcome per nest and season.

Every job is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst plans it and the work runs on the executors.
Key columns, code sets, aliases and thresholds are parameters (see
:mod:`fieldmark.config`).
"""

__version__ = "0.1.0"
