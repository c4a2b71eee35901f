"""Default job settings. Each can be overridden through a job argument."""

from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class Period:
    """An inclusive event-time range. A bound of ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __str__(self) -> str:
        return f"{self.start or 'the first event'} to {self.end or 'the last event'}"


ALL_TIME = Period()

# Input files and date range for the reporting period.
MONTHLY_FILES = (
    "data_2022_oct.csv",
    "data_2022_nov.csv",
    "data_2022_dec.csv",
    "data_2023_jan.csv",
    "data_2023_feb.csv",
)
CATALOG_FILES = ("item.csv",)
REPORTING_PERIOD = Period(datetime(2022, 10, 1), datetime(2023, 2, 28, 23, 59, 59))

# Reference timestamps for recency: the end of the reporting period, and one month later.
AS_OF = datetime(2023, 3, 1, 12)
NEXT_AS_OF = datetime(2023, 4, 1, 12)
SNAPSHOT_DATES = (
    date(2022, 11, 1),
    date(2022, 12, 1),
    date(2023, 1, 1),
    date(2023, 2, 1),
    date(2023, 3, 1),
)

# Histogram bin edges for purchase count and total spend per buyer.
FREQUENCY_BIN_EDGES = (0, 10, 20, 30, 40)
SPEND_BIN_EDGES = (0, 50, 100, 150, 200, 250)

# Seed for all random operations, and the number of clusters for each model.
SEED = 42
NUM_ACTIVITY_CLUSTERS = 6
NUM_SEGMENTS = 4

# Segment names in descending order of loyalty score.
SEGMENT_NAMES = (
    "Gold customers",
    "Silver customers",
    "New customers",
    "Inactive customers",
)

# Fixed segment centroids as (recency, frequency, monetary) z-scores, and names by cluster ID.
FIXED_CENTROIDS = (
    (1.0, 0.0, 0.0),
    (-1.0, 0.0, 0.0),
    (-1.0, 5.0, 5.0),
    (-1.0, 2.0, 2.0),
)
FIXED_SEGMENT_NAMES = {
    0: "Inactive customers",
    2: "Gold customers",
    3: "Silver customers",
}
