"""Reuse of built plans within a session.

Building a wide plan (a dozen joins and a few hundred expressions) costs
seconds of driver time.  Jobs over the same files in the same session share
the lazy DataFrames built here instead of rebuilding them; a DataFrame is an
immutable plan, so sharing it is safe.  A plan keeps the file listing of its
tables, so it is found again only while that listing stays the same: a job that
starts after a file arrived reads that file.
"""

from __future__ import annotations

import threading
from collections import OrderedDict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.tables import empty_table, input_version, load_catalog

_PLANS: OrderedDict = OrderedDict()
_LIMIT = 64
_building = threading.local()  # folder and version of the plan this thread is building


def shared(spark: SparkSession, root: str, name: str, build: Callable[[], object]):
    """The plan ``name`` over the present files of ``root`` in this session, built once by ``build``.

    Plans that ``build`` asks for belong to the same listing.
    """
    root = root.rstrip("/")
    outer = getattr(_building, "now", None)
    version = outer[1] if outer and outer[0] == root else input_version(spark, root)
    key = (id(spark), spark.sparkContext.applicationId, root, version, name)
    if key in _PLANS:
        _PLANS.move_to_end(key)
        return _PLANS[key]
    _building.now = (root, version)
    try:
        value = build()
    finally:
        _building.now = outer
    _PLANS[key] = value
    while len(_PLANS) > _LIMIT:
        _PLANS.popitem(last=False)
    return value


def tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame | None]:
    """The retail tables of ``root``, a missing one ``None``; of those asked for by name, a missing one is empty."""
    found = shared(spark, root, "catalog", lambda: load_catalog(spark, root))
    if not names:
        return dict(found)
    return {n: empty_table(spark, n, with_order=True) if found[n] is None else found[n] for n in names}


def clear() -> None:
    """Forget every shared plan."""
    _PLANS.clear()
