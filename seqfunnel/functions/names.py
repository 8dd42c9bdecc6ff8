"""Funnel step names and product-name clean-up."""

from __future__ import annotations

import html
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The closed funnel's steps, in order.
STEPS = ("select_item", "view_item", "add_to_cart", "purchase")


def check_steps(steps: Sequence[str]) -> tuple[str, ...]:
    """Validate a step list: distinct, non-empty names with no equal neighbours, since
    collapsed runs can never match a step repeated twice in a row."""
    steps = tuple(steps)
    if not steps or len(set(steps)) != len(steps) or any(not s for s in steps):
        raise ValueError(f"steps must be distinct non-empty names, got {steps!r}")
    return steps


def step_index(name: str | Column, steps: Sequence[str] = STEPS) -> Column:
    """0-based position of a name in the step list, NULL for other names."""
    col = F.col(name) if isinstance(name, str) else name
    expr = None
    for i, step in enumerate(steps):
        expr = (F.when(col == step, F.lit(i)) if expr is None
                else expr.when(col == step, F.lit(i)))
    return expr


def step_rank(name: str | Column, steps: Sequence[str] = STEPS) -> Column:
    """1-based position of a name in the step list, NULL for other names."""
    return (step_index(name, steps) + F.lit(1)).cast("int")


_SPACE_RUN = re.compile(r"\s+")


def clean_name_text(raw: str | None) -> str | None:
    """Decode HTML character references until none is left, then trim and collapse white space.
    A clean name stays as it is."""
    if raw is None:
        return None
    decoded = html.unescape(raw)
    while decoded != raw:
        raw, decoded = decoded, html.unescape(decoded)
    return _SPACE_RUN.sub(" ", decoded).strip()


@pandas_udf(StringType())
def clean_item_name(names: pd.Series) -> pd.Series:
    """Arrow-batched clean-up of product names (see :func:`clean_name_text`).

    Applied to distinct names only, so the Python work is bounded by the catalogue
    size, not by the number of events.
    """
    return names.map(clean_name_text, na_action="ignore")
