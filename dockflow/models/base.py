"""Base class and shared helpers for per-station model sets."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from dockflow.storage.table import overwrite_table


@dataclass(frozen=True)
class ModelSet(ABC):
    """Fitted models, one per combination of ``keys``, or a single model if ``keys`` is empty."""

    table: DataFrame
    features: Sequence[str]
    keys: Sequence[str] = ("uid",)

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add predictions as ``output_col``. Rows without a matching model are dropped."""
        require_columns(rows, [*self.keys, *self.features])
        return self._predict(rows.drop(output_col), output_col)

    def stored_at(self, path: str) -> Self:
        """Write the model table to ``path`` and return a copy backed by the stored table."""
        return replace(self, table=overwrite_table(self.table, path))

    @abstractmethod
    def _predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Score rows that have already been checked for the key and feature columns."""


def apply_model_sets(df: DataFrame, model_sets: Mapping[str, ModelSet]) -> DataFrame:
    """Add one prediction column per model set, keeping only rows with a model in every set."""
    for output_col, models in model_sets.items():
        df = models.predict(df, output_col)
    return df


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail fast with a ValueError that lists any missing columns."""
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(f"the rows lack the columns {missing}")


def select_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and drop rows with a null or NaN in any of them."""
    require_columns(df, columns)
    return df.select(*columns).dropna()
