"""Registry of all queries, jobs and streams, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tenderloom.plans import (
    analyst,
    chains,
    chat,
    collection,
    dumping,
    maintenance,
    monitoring,
    niches,
    predictions,
    statistics,
    suppliers,
)
from tenderloom.streaming import chat as chat_streams
from tenderloom.streaming import contracts as contract_streams
from tenderloom.streaming import notices as notice_streams

Plan = Callable[..., DataFrame]

_MODULES = (
    collection,
    statistics,
    niches,
    dumping,
    suppliers,
    monitoring,
    chains,
    analyst,
    chat,
    predictions,
    contract_streams,
    notice_streams,
    chat_streams,
    maintenance,
)

# An entry point is a function whose first two parameters are `spark` and `data_dir`.
PLANS: dict[str, Plan] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
