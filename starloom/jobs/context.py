"""Builds the silver and gold layers for a folder of bronze extracts, once per session.

The dimensions are numbered and checkpointed when built, so reports that run in the same session
against the same folder and as-of time share them instead of renumbering.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading

from pyspark.sql import SparkSession

from ..plans.gold import Star
from ..plans.silver import Silver
from ..session import job_dir, parse_as_of
from ..sources.tables import Bronze
from ..sources.warehouse import Warehouse

_LOCK = threading.Lock()
_STARS: dict[tuple, Star] = {}


def warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse that jobs over input folder ``root`` publish into.

    It lives under the shared folder at ``starloom/warehouse/<tag>``, the tag derived from the
    input folder, so repeated runs replace that warehouse's tables instead of piling up copies.
    """
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return Warehouse(spark, job_dir(spark, "warehouse", tag))


def bronze(spark: SparkSession, root: str) -> Bronze:
    """The six bronze extracts under ``root``."""
    return Bronze.read(spark, root)


def silver(spark: SparkSession, root: str, as_of: str | dt.datetime | None = None) -> Silver:
    """The six silver tables cleaned from ``root`` with one as-of time."""
    return Silver.build(bronze(spark, root), parse_as_of(as_of))


def star(spark: SparkSession, root: str, as_of: str | dt.datetime | None = None) -> Star:
    """The gold star for ``root``; built once per session, folder and as-of time."""
    when = parse_as_of(as_of)
    key = (id(spark), root.rstrip("/"), when)
    with _LOCK:
        built = _STARS.get(key)
        if built is None:
            built = Star.build(silver(spark, root, when))
            _STARS[key] = built
        return built


def forget(spark: SparkSession | None = None) -> None:
    """Drop remembered stars (all, or those of one session)."""
    with _LOCK:
        for key in list(_STARS):
            if spark is None or key[0] == id(spark):
                del _STARS[key]
