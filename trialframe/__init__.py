"""trialframe: experiment analysis as Spark DataFrame jobs.

Turns raw event logs into session and user tables, checks traffic splits and
covariate balance, estimates treatment effects (propensity matching,
difference-in-differences, robust regression), runs significance tests and
plans sample sizes. Every operator takes and returns Spark DataFrames and
accepts grouping keys, so one job covers many experiments, metrics and
segments at once.
"""

__version__ = "0.1.0"
