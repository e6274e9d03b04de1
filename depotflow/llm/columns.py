"""Keep the columns of a table apart from those that an operator adds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_apart(docs: DataFrame, used: list[str]) -> tuple[DataFrame, list[Column]]:
    """`docs` with neutral names for all columns but `used`, and the expressions that give back its own columns."""
    names = {name: name if name in used else f"own_{place}" for place, name in enumerate(docs.columns)}
    renamed = docs.select(*[F.col(f"`{name}`").alias(new) for name, new in names.items()])
    return renamed, [F.col(new).alias(name) for name, new in names.items()]


def keep_where(docs: DataFrame, used: list[str], judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of `docs` for which `condition` holds after `judge`, which reads `used`; columns stay as they are."""
    renamed, own = set_apart(docs, used)
    return judge(renamed).where(condition).select(*own)
