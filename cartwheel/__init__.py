"""cartwheel: commerce analytics on Spark.

Loads raw shop exports (users, products, orders, order lines, payments and
uploaded CSV files), checks and types them, and computes the shop's quality
report, customer and cohort metrics, as DataFrame and Spark SQL jobs.
"""

__version__ = "0.3.0"
