"""Reads from the repeated ``event_params`` key/value bag.

The bag is an array of structs rather than a map because keys may repeat; a map would
fail on the repeat. These helpers take the first entry with the key and never fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SESSION_KEY = "ga_session_id"
SESSION_NUMBER_KEY = "ga_session_number"


def event_param(key: str, slot: str = "int_value", params: str = "event_params") -> Column:
    """The ``slot`` value of the first entry whose key is exactly ``key``, else NULL."""
    first = F.get(F.filter(F.col(params), lambda p: p["key"] == F.lit(key)), 0)
    return first["value"][slot]


def session_id(params: str = "event_params") -> Column:
    """Reported session id: int_value of the first ``ga_session_id`` entry; NULL when the
    key is absent or its first entry holds the id only as text."""
    return event_param(SESSION_KEY, "int_value", params)


def session_number(params: str = "event_params") -> Column:
    """Reported session number, read like :func:`session_id`."""
    return event_param(SESSION_NUMBER_KEY, "int_value", params)
