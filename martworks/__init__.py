"""martworks: a Spark-native commerce warehouse.

Raw landing feeds (customers, orders, two product feeds, a profile change log and
current-state profile extracts) are cleaned into staging views, shaped into fact and
dimension tables with exact decimal money, loaded incrementally in batch or as files
arrive, kept as type-2 history, and checked for quality and freshness.

Every step is a DataFrame function that Spark plans and runs; I/O sits at the edges
(``martworks.sources`` and ``martworks.plans.warehouse``).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
