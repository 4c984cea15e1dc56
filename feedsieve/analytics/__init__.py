"""Feed analytics beyond the daily metrics.

Each function takes tables at some stage of ingestion, from ``Deliveries`` or from a ``Store``.
"""
