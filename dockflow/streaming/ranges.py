"""Builds time-range filters from a micro-batch so that table scans can skip unaffected files."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.wallclock import floor_hour, wall_clock_literal
from dockflow.storage.table import StoredTable

# More range predicates would cost more than they save, so ranges are merged across the smallest gaps.
_MAX_RANGES = 16


@dataclass(frozen=True)
class TouchedTimes:
    """The min and max ``dt`` per hour. Its size is bounded by the time span, not the row count."""

    hours: list[tuple[datetime, datetime]]

    @classmethod
    def of(cls, df: DataFrame) -> "TouchedTimes":
        """Collect the min and max ``dt`` for each hour in ``df``."""
        bounds_df = (
            df.groupBy(floor_hour("dt").alias("hour"))
            .agg(F.min("dt"), F.max("dt"))
            .dropna()
        )
        return cls(
            sorted((min_dt, max_dt) for _, min_dt, max_dt in bounds_df.collect())
        )

    @property
    def days(self) -> list[str]:
        """The daily partitions that cover these time ranges."""
        return sorted({min_dt.date().isoformat() for min_dt, _ in self.hours})

    def read(self, table: StoredTable) -> DataFrame:
        """Read these time ranges from a day-partitioned table, possibly with some rows in between."""
        hours = self.hours
        gaps = {
            i: curr[0] - prev[1] for i, (prev, curr) in enumerate(pairwise(hours), 1)
        }
        split_indices = sorted(gaps, key=gaps.get, reverse=True)[: _MAX_RANGES - 1]
        range_filters = (
            F.col("dt").between(
                wall_clock_literal(hours[start][0]),
                wall_clock_literal(hours[end - 1][1]),
            )
            for start, end in pairwise(sorted({0, *split_indices, len(hours)}))
        )
        return table.read(self.days).where(reduce(or_, range_filters, F.lit(False)))
