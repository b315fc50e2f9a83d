"""Exceptions raised by jobs."""


class MissingColumnsError(ValueError):
    """An input is missing required columns."""


class NotEnoughDataError(RuntimeError):
    """An input has too few rows to produce a meaningful result."""


class StageError(RuntimeError):
    """A stage of the end-to-end run failed; later stages were not started."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage
