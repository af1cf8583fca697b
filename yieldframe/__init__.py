"""yieldframe: commodity production statistics on Apache Spark.

Loads and cleans raw commodity production tables, consolidates them into one
state x year x commodity table and answers questions about totals, averages,
thresholds, missing producers, trends, rankings and data quality, all as
DataFrame functions built on Spark's own operators.
"""

__version__ = "0.1.0"
