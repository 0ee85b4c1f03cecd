"""Default job parameters that are specific to one data extract rather than business rules."""

from datetime import UTC, datetime

# Extraction time of the sample tables. Library calls default to it so that their results are
# reproducible; the CLI passes the current time instead.
PULL_TIME = datetime(2025, 3, 1, 7, tzinfo=UTC)
# End of the two-week change feed that follows the extract.
FEED_END = datetime(2025, 3, 15, 7, tzinfo=UTC)

# Holdout period: the last full month before the extract. Models are trained on earlier data and evaluated on it.
HOLDOUT_START = datetime(2025, 2, 1, tzinfo=UTC)
HOLDOUT_DAYS = 28

# Default selections for the map's two multi-select filters.
DEFAULT_CITIES = ("Torvelán", "Brunesca", "Almirueña")
DEFAULT_SPECIALIZATIONS = ("Urgencias", "Pediatría")
