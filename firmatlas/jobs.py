"""Job discovery. A job is a public function whose first parameters are ``(spark, source_dir)``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from firmatlas.models import city_markets, classifiers, lookalikes
from firmatlas.plans import (
    cleansing,
    consolidation,
    contacts,
    dashboard,
    downloads,
    estimates,
    extracts,
    identities,
    ingest,
    leads,
    load_reports,
    markets,
    ownership,
    prospects,
    quality,
    refresh,
    releases,
    saved_forms,
    search,
    search_index,
    serving,
)
from firmatlas.streaming import arrivals, monitors

# Listed in data flow order.
MODULES = (
    downloads,
    ingest,
    load_reports,
    releases,
    quality,
    consolidation,
    serving,
    extracts,
    dashboard,
    search,
    search_index,
    prospects,
    saved_forms,
    refresh,
    leads,
    contacts,
    cleansing,
    ownership,
    identities,
    markets,
    estimates,
    classifiers,
    city_markets,
    lookalikes,
    arrivals,
    monitors,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }


JOBS = discover_jobs(*MODULES)
