"""Registry of the library's queries, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from effortbook.analytics import queries as analytics
from effortbook.core import queries as core
from effortbook.loads import queries as loads
from effortbook.marts import queries as marts
from effortbook.monitoring import queries as monitoring
from effortbook.plans import queries as plans
from effortbook.quality import queries as quality
from effortbook.reports import queries as reports
from effortbook.staging import queries as staging
from effortbook.uploads import queries as uploads

_MODULES = (
    plans,
    loads,
    uploads,
    staging,
    core,
    marts,
    quality,
    reports,
    analytics,
    monitoring,
)

# Each query takes a SparkSession and a data directory, plus optional keyword arguments.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: value
    for module in _MODULES
    for name, value in vars(module).items()
    if isfunction(value)
    and value.__module__ == module.__name__
    and not name.startswith("_")
}
