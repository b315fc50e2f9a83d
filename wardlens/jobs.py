"""Registry for looking up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlens.plans import (
    checks,
    end_to_end,
    exports,
    loading,
    maintenance,
    maps,
    markets,
    onboarding,
    predictions,
    reports,
    selections,
    service_levels,
    site_study,
    siting,
    trends,
)
from wardlens.streaming import ingest, monitors, operations

JOB_MODULES = (
    end_to_end,
    selections,
    loading,
    onboarding,
    exports,
    checks,
    maintenance,
    reports,
    site_study,
    maps,
    siting,
    service_levels,
    markets,
    trends,
    predictions,
    ingest,
    monitors,
    operations,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
