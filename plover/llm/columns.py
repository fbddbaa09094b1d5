"""Names for working columns that no column of the input already has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def column(name: str) -> str:
    """A column's name as Spark's expressions take it, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def unused(rows: DataFrame, name: str) -> str:
    """``name``, or it followed by as many underscores as make it new to ``rows``."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
