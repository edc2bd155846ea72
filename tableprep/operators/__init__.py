"""DataFrame operators for cleaning, auditing and normalizing tables, independent of the shop's schema.

All operators assume that keys may be heavily skewed. Aggregations use partial aggregation before the shuffle,
joins go through ``joins.join_lookup``, and order-dependent operations go through ``ordering``.
"""
