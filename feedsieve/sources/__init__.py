"""Readers for feed deliveries, and storage for tables overwritten by date partition."""
