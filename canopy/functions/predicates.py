"""Conjunctive row predicates built from a dictionary of conditions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z0-9_]+$")


def condition_predicate(df: DataFrame, conditions: Mapping[str, object]) -> Column:
    """AND of one predicate per condition.

    ``None`` means IS NULL, a list or tuple means IN, any other value means
    equality.  A NULL column value never satisfies IN or equality.  Column
    names must be letters, digits and underscores and exist in ``df``.
    """
    if not conditions:
        return F.lit(True)
    parts = []
    for name, wanted in conditions.items():
        if not _NAME.match(name):
            raise ValueError(f"invalid column name: {name!r}")
        if name not in df.columns:
            raise ValueError(f"unknown column: {name!r}")
        column = F.col(name)
        if wanted is None:
            parts.append(column.isNull())
        elif isinstance(wanted, (list, tuple, set, frozenset)):
            values = sorted(wanted) if isinstance(wanted, (set, frozenset)) else list(wanted)
            parts.append(column.isin(values))
        else:
            parts.append(column == F.lit(wanted))
    return reduce(lambda a, b: a & b, parts)


def filter_conditions(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Rows of ``df`` meeting every condition (pushed to the scan where possible)."""
    return df.filter(condition_predicate(df, conditions))
