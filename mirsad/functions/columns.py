"""Shared helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(text: Column | str) -> Column:
    """Coalesce null to an empty string."""
    return F.coalesce(text, F.lit(""))


def or_zero(number: Column | str) -> Column:
    """Coalesce null to 0."""
    return F.coalesce(number, F.lit(0))


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream operators do not recompute it.

    Spark inlines projected expressions into downstream filters and aggregates, but a generator acts
    as an optimization barrier.
    """
    return F.explode(F.array(value))


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a single array or map literal. ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)
