"""Helpers for building expressions from columns or column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def explode_rows(*rows: dict[str, ColumnOrName]) -> Column:
    """Expand each input row into the given rows, which must all have the same column names."""
    names = list(rows[0])
    return F.stack(
        F.lit(len(rows)), *(row[name] for row in rows for name in names)
    ).alias(*names)
