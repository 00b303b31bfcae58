"""routehouse: a food-delivery warehouse and its reports, written for Apache Spark.

The package turns raw inputs (paged REST snapshots of couriers, restaurants and
deliveries; Extended-JSON order, user and restaurant documents; and the tables of
a relational bonus system) into a staged, deduplicated envelope layer, a detail
layer with type-2 histories and facts, and marts such as the monthly courier
payout ledger.  Every job is a DataFrame plan; Spark partitions and shuffles the
work.
"""

__all__ = ["session", "schemas"]
