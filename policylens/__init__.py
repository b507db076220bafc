"""policylens: event studies and time-series statistics over many daily series on Spark.

The library turns raw end-of-day prices, benchmark index levels and policy-rate
observations into curated tables, daily returns, monthly roll-ups and event
studies around rate cuts, and runs correlation, least squares, ANOVA and report
summaries on them.  Every operator is a function from DataFrames to DataFrames;
``plans`` holds the named jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
