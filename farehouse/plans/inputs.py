"""Input tables and constants shared by most jobs."""

from datetime import date

from pyspark.sql import DataFrame

from farehouse.sources.tables import TableReader
from farehouse.warehouse.trips import clean_trips
from farehouse.warehouse.zones import clean_locations, zones

# The year covered by raw_trips, and the start date of the holdout set used to evaluate models.
LOAD_YEAR = 2020
TEST_START_DATE = date(LOAD_YEAR, 11, 1)

# Maps each role in the stored star schema to its input table name.
STORED_TABLE_NAMES = {
    "payments": "prior_payments",
    "trips": "prior_trips",
    "admin": "prior_admin",
    "locations": "raw_locations",
}


class Inputs(TableReader):
    """Reader for the tables in a data directory and their cleaned versions."""

    @property
    def trips(self) -> DataFrame:
        """The clean trips."""
        return clean_trips(self["raw_trips"])

    @property
    def locations(self) -> DataFrame:
        """The zone lookup rows with no missing values, including duplicates."""
        return clean_locations(self["raw_locations"])

    @property
    def zones(self) -> DataFrame:
        """The zone lookup, deduplicated to one row per known location id."""
        return zones(self["raw_locations"])

    def stored(self, *roles: str) -> dict[str, DataFrame]:
        """Return the stored star schema tables keyed by role, defaulting to all four."""
        return {
            role: self[STORED_TABLE_NAMES[role]] for role in roles or STORED_TABLE_NAMES
        }
