"""Data quality for messy daily feeds, on Spark.

``run`` executes the full daily job. Its individual stages can also be called on any DataFrame.
"""

from feedsieve.feeds import CUSTOMERS, EVENTS, FEEDS, ORDERS, Feed
from feedsieve.functions.categories import Vocabulary
from feedsieve.metrics.alerts import AlertLimits
from feedsieve.operators.rules import split_quarantine
from feedsieve.plans.daily import RunResult, run, run_days
from feedsieve.plans.erasure import erase
from feedsieve.plans.ingest import (
    Deliveries,
    clean_feed,
    dedupe,
    delivered_on,
    standardize,
    validate,
)
from feedsieve.plans.store import Store
from feedsieve.policy import Policy
from feedsieve.session import build_session
from feedsieve.sources.landing import Landing, UnreadableDay

__all__ = [
    "CUSTOMERS",
    "EVENTS",
    "FEEDS",
    "ORDERS",
    "AlertLimits",
    "Deliveries",
    "Feed",
    "Landing",
    "Policy",
    "RunResult",
    "Store",
    "UnreadableDay",
    "Vocabulary",
    "build_session",
    "clean_feed",
    "dedupe",
    "delivered_on",
    "erase",
    "run",
    "run_days",
    "split_quarantine",
    "standardize",
    "validate",
]
