"""Column names shared by all pipeline stages."""

INGEST_DATE_COL = "ingest_date"
"""Date the row was delivered. Scopes deduplication, customer lookups and reruns."""

CLAIMED_DATE_COL = "claimed_date"
"""Ingest date reported in the source row, as a string."""

ARRIVAL_NO_COL = "arrival_no"
"""Position of the row within its daily delivery; later rows have higher values."""

REJECT_REASON_COL = "reject_reason"
"""Names of the failed validation rules, joined with ``|``; null for a clean row."""

EXTRAS_COL = "extras"
"""Map of non-null values from source columns outside the feed's schema, or null."""

FEED_COL = "feed"
CUSTOMER_ID_COL = "customer_id"
