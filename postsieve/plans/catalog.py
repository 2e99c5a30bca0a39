"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postsieve.plans import (
    abuse,
    ingestion,
    learning,
    live,
    messaging,
    moderation,
    operations,
    scoring,
    steps,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingestion,
    moderation,
    messaging,
    scoring,
    abuse,
    operations,
    live,
    learning,
    steps,
)

PLANS: dict[str, Plan] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
