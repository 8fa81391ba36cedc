"""carekpi: health-plan portfolio indicators on Spark.

Cleans landed monthly movement rows (covered lives, premium revenue, cost of
care, usage) into a monthly fact, computes per-life revenue and cost, loss
ratio, margin and utilisation at any grain, flags loss-making, low-volume,
rising-cost and growing high-loss plans, and publishes the results as tables,
views, CSV, JSON or over JDBC.  Every operator is a DataFrame transformation.
"""

__version__ = "0.1.0"
