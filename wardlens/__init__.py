"""Analytics for municipal service requests, on Apache Spark."""

from wardlens.errors import MissingColumnsError, NotEnoughDataError, StageError
from wardlens.settings import Study

__all__ = ["MissingColumnsError", "NotEnoughDataError", "StageError", "Study"]
