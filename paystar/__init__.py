"""Card-payment warehouse on Spark.

Raw extracts of transactions, cardholders, cards and merchant category codes are
cleaned, keyed into a star schema of five dimensions and one fact table, and
summarised into finance, customer, merchant and risk marts. Every step is a
DataFrame plan; the package never moves table data through the driver.
"""

__all__ = ["Warehouse"]

from paystar.plans.warehouse import Warehouse
