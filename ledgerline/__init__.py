"""Subscription revenue analytics on Spark.

Raw billing objects and change events (JSON Lines) become typed staging
tables, slowly changing subscription history, a monthly recurring revenue
fact, marts, a metric layer, report queries and data-quality checks.  Every
step is a DataFrame function, so Catalyst plans it and executors run it.
"""

from ledgerline.plans.warehouse import Warehouse

__all__ = ["Warehouse"]
