"""Registry of all named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cradlewatch.plans.features import queries as features
from cradlewatch.plans.growth import queries as growth
from cradlewatch.plans.intake import queries as intake
from cradlewatch.plans.models import queries as models
from cradlewatch.plans.neighbours import queries as neighbours
from cradlewatch.plans.quality import queries as quality
from cradlewatch.plans.screening import queries as screening
from cradlewatch.plans.streams import queries as streams
from cradlewatch.plans.surveillance import queries as surveillance
from cradlewatch.plans.upkeep import queries as upkeep
from cradlewatch.plans.vaccination import queries as vaccination

TOPICS = (
    intake,
    quality,
    vaccination,
    growth,
    surveillance,
    features,
    neighbours,
    models,
    screening,
    upkeep,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in TOPICS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
