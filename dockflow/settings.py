"""Job configuration classes and their default values."""

from dataclasses import dataclass
from datetime import datetime

from dockflow.schemas import PLACE_FIELDS


@dataclass(frozen=True)
class FeedConfig:
    """Configuration for extracting station data from a crawled page.

    Attributes:
        variable: The script variable that holds the JSON payload.
        region: The name of the bike-share system to select from those listed on the page.
        repairs: Literal ``(broken, fixed)`` replacements that make the payload valid JSON.
        fields: The fields to extract from each place. An empty tuple extracts all fields.
    """

    variable: str = "PLACES_DB"
    region: str = "Test City"
    repairs: tuple[tuple[str, str], ...] = (("Ombrelle\\'a", "Ombrellea"),)
    fields: tuple[str, ...] = PLACE_FIELDS


@dataclass(frozen=True)
class SplitDates:
    """Train/test split: train on ``dt < train_end``, test on ``test_start < dt < test_end``."""

    train_end: datetime = datetime(2020, 1, 1)
    test_start: datetime = datetime(2020, 6, 15)
    test_end: datetime = datetime(2021, 1, 1)

    def __post_init__(self) -> None:
        if not self.train_end <= self.test_start < self.test_end:
            raise ValueError(
                "split dates must satisfy train_end <= test_start < test_end"
            )


@dataclass(frozen=True)
class Thresholds:
    """Unmet demand thresholds. A station-day is flagged as needing bikes if it exceeds both.

    Attributes:
        count: Number of missed rentals per day.
        pct: Missed rentals as a fraction of the seasonal demand.
    """

    count: float = 25
    pct: float = 0.3
