"""Funnel and event-sequence analytics for nested clickstream exports, on Spark.

Every analysis is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst prunes columns, pushes shard filters into the scan and plans
the shuffles. Jobs in :mod:`seqfunnel.plans` read the export tables from a folder and
run one analysis end to end.
"""

from seqfunnel.schema import COUNTRY_ZONES_SCHEMA, ITEM_CATALOG_SCHEMA, SHOP_EVENTS_SCHEMA
from seqfunnel.session import build_session, checkpoint_dir

__all__ = [
    "SHOP_EVENTS_SCHEMA",
    "ITEM_CATALOG_SCHEMA",
    "COUNTRY_ZONES_SCHEMA",
    "build_session",
    "checkpoint_dir",
]
