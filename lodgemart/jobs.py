"""Registry of all jobs and queries by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lodgemart.plans.cleaning import jobs as cleaning
from lodgemart.plans.dashboard import filters, panels, refresh
from lodgemart.plans.dashboard import reports as market
from lodgemart.plans.incremental import master_refresh, merges
from lodgemart.plans.ingestion import jobs as ingestion
from lodgemart.plans.marts import jobs as marts
from lodgemart.plans.marts import served, serving
from lodgemart.plans.profiling import jobs as profiling
from lodgemart.plans.quality import jobs as quality
from lodgemart.plans.sentiment import reports as sentiment
from lodgemart.plans.sentiment import scoring
from lodgemart.plans.statistics import estimates, hypotheses
from lodgemart.streaming import jobs as streams

AREAS = {
    "Loading": (ingestion,),
    "Profiling": (profiling,),
    "Quality": (quality,),
    "Cleaning": (cleaning,),
    "Marts": (marts, serving, served),
    "Dashboard": (filters, panels, refresh, market),
    "Statistics": (hypotheses, estimates),
    "Sentiment": (scoring, sentiment),
    "Incremental": (merges, master_refresh),
    "Streaming": (streams,),
}


def discover_jobs(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return an area's jobs: the public functions whose first parameter is ``spark``."""
    return {
        name: function
        for module in AREAS[area]
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


JOBS = {name: job for area in AREAS for name, job in discover_jobs(area).items()}
