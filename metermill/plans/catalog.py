"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from metermill.plans import (
    charts,
    consumption,
    enriched,
    executive,
    findings,
    meters,
    models,
    raw_data,
    stations,
    streams,
)
from metermill.plans.estate import DataInput

Plan = Callable[[SparkSession, DataInput], DataFrame]

_PLAN_MODULES = (
    raw_data,
    meters,
    stations,
    enriched,
    consumption,
    models,
    findings,
    charts,
    executive,
    streams,
)

PLANS: dict[str, Plan] = {
    name: member
    for module in _PLAN_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
