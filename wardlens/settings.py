"""Study parameters and defaults."""

from dataclasses import dataclass
from datetime import date, datetime, time

# The standard extract starts on 1 January and ends on 31 December at this time of day.
EXTRACT_TIME_OF_DAY = time(9, 42, 31)

# When the raw table was extracted from the portal; open requests are evaluated as of this timestamp.
SNAPSHOT_TIME = datetime(2025, 4, 1)


@dataclass(frozen=True)
class Study:
    """The complaint type, period and area under study.

    Attributes:
        kind: The complaint type, matched as a case-insensitive literal.
        year: The calendar year in which the requests were created.
        area: The borough in which to locate the headquarters.
        radius_miles: The radius of the headquarters' service area.
        sort_year: The historical year used to rank nearby complaint types.
        cell_decimals: The number of decimal places used to round coordinates into grid cells.
    """

    kind: str = "elevator"
    year: int = 2024
    area: str = "MANHATTAN"
    radius_miles: float = 1.0
    sort_year: int = 2022
    cell_decimals: int = 3

    @property
    def extract_window(self) -> tuple[datetime, datetime]:
        """The inclusive ``created_date`` bounds of the study's extract."""
        return (
            datetime.combine(date(self.year, 1, 1), EXTRACT_TIME_OF_DAY),
            datetime.combine(date(self.year, 12, 31), EXTRACT_TIME_OF_DAY),
        )


@dataclass(frozen=True)
class CityMap:
    """The bounding box for valid coordinates and the scale factors of its planar projection."""

    south: float = 40.0
    north: float = 41.5
    west: float = -75.0
    east: float = -73.0
    miles_per_lat_degree: float = 69.0
    miles_per_lon_degree: float = 52.3
