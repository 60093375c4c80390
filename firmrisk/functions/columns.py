"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, inline, isnotnull, lit, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier so Spark treats dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Make names unique by adding a numeric suffix to case-insensitive duplicates of an earlier name."""
    reserved = {name.lower() for name in names}
    seen = set()
    unique_names = []
    for name in names:
        if name.lower() in seen:
            name = next(
                candidate
                for n in count(2)
                if (candidate := f"{name}_{n}").lower() not in reserved
            )
        reserved.add(name.lower())
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(lambda a, b: a & b, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(lambda a, b: a | b, conditions, lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all the given columns are non-null."""
    return all_of(map(isnotnull, columns))


def nulls_last(value: ColumnOrName) -> list[Column]:
    """Return sort keys that order nulls last, including in struct comparisons."""
    return [as_column(value).isNull(), as_column(value)]


def sort_key(columns: Iterable[ColumnOrName]) -> Column:
    """Build a composite sort key as a struct that compares columns left to right, nulls first."""
    return struct(
        *[as_column(column).alias(f"k{index}") for index, column in enumerate(columns)]
    )


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map of any size that the optimizer constant-folds into a single literal."""
    return from_json(lit(json.dumps(value)), data_type)


def stack(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per mapping of output names to columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))
