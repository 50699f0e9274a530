"""Bounded pages and lookups served from the stored statistics tables.

These are the read endpoints of a traffic dashboard, as DataFrame functions.
Pages are bounded (1 to 500 rows, 20 by default) and follow a total order,
so the same table always gives the same page; a sort with a limit plans as a
distributed top-k rather than a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.functions.columns import ordered_asc
from linkflow.operators.changelog import latest_view

DEFAULT_LIMIT = 20
MAX_LIMIT = 500

_STEP_ORDER = ("t", "link", "vcount", "batch_id", "vspeed", "min_speed", "max_speed")
_WINDOW_ORDER = ("window_start",) + _STEP_ORDER[1:]
_STEP_COLUMNS = ("t", "link", "vcount", "vspeed", "min_speed", "max_speed")
_WINDOW_COLUMNS = ("window_start",) + _STEP_COLUMNS[1:]


class NotFoundError(LookupError):
    """A lookup matched no stored rows."""


def check_limit(limit: int) -> int:
    """Reject a page size outside 1 to 500 instead of clamping it."""
    if isinstance(limit, bool) or not isinstance(limit, int) or not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be an integer from 1 to {MAX_LIMIT}, got {limit!r}")
    return limit


def stats_page(step_log: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """First ``limit`` stored timestep rows, superseded and repeated rows included."""
    check_limit(limit)
    return step_log.orderBy(*ordered_asc(*_STEP_ORDER)).limit(limit).select(*_STEP_COLUMNS)


def link_stats_lookup(step_log: DataFrame, link: str,
                      limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Stored timestep rows of one link; no match raises :class:`NotFoundError`.

    The link is matched exactly (case, white space and Unicode count); a null
    link never matches.
    """
    check_limit(limit)
    matched = step_log.where(F.col("link") == F.lit(link))
    if matched.isEmpty():
        raise NotFoundError(f"the timestep log holds no row of link {link!r}")
    return matched.orderBy(*ordered_asc(*_STEP_ORDER)).limit(limit).select(*_STEP_COLUMNS)


def missing_links(step_log: DataFrame, links: Sequence[str], limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Look up each of ``links`` on its own; one row per link tells how that ended.

    ``rows`` is the number of rows the lookup returned, 0 if it failed with
    :class:`NotFoundError`; a failed lookup doesn't stop the ones after it.
    """
    found = []
    for link in links:
        try:
            found.append((link, False, link_stats_lookup(step_log, link, limit).count()))
        except NotFoundError:
            found.append((link, True, 0))
    return step_log.sparkSession.createDataFrame(found, "link string, not_found boolean, rows bigint")


def window_stats_page(window_log: DataFrame, link: str | None = None,
                      limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Stored window rows, optionally of one link; an unknown link gives no rows.

    ``link=None`` means no filter; any string, even an empty one, filters.
    """
    check_limit(limit)
    rows = window_log if link is None else window_log.where(F.col("link") == F.lit(link))
    return rows.orderBy(*ordered_asc(*_WINDOW_ORDER)).limit(limit).select(*_WINDOW_COLUMNS)


def stats_page_current(step_log: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The statistics page served from the changelog's current view."""
    check_limit(limit)
    current = latest_view(step_log)
    return current.orderBy(*ordered_asc("t", "link")).limit(limit).select(*_STEP_COLUMNS)


# Expected-result SQL (DuckDB dialect) over views named after the input tables.

STATS_PAGE_SQL = """
SELECT t, link, vcount, vspeed, min_speed, max_speed
FROM step_stats_log
ORDER BY t NULLS FIRST, link NULLS FIRST, vcount NULLS FIRST, batch_id NULLS FIRST,
         vspeed NULLS FIRST, min_speed NULLS FIRST, max_speed NULLS FIRST
LIMIT 20
"""

LINK_STATS_LOOKUP_SQL = """
SELECT t, link, vcount, vspeed, min_speed, max_speed
FROM step_stats_log
WHERE link = 'H1H2'
ORDER BY t NULLS FIRST, link NULLS FIRST, vcount NULLS FIRST, batch_id NULLS FIRST,
         vspeed NULLS FIRST, min_speed NULLS FIRST, max_speed NULLS FIRST
LIMIT 20
"""

WINDOW_STATS_PAGE_SQL = """
SELECT window_start, link, vcount, vspeed, min_speed, max_speed
FROM window_stats_log
ORDER BY window_start NULLS FIRST, link NULLS FIRST, vcount NULLS FIRST, batch_id NULLS FIRST,
         vspeed NULLS FIRST, min_speed NULLS FIRST, max_speed NULLS FIRST
LIMIT 20
"""

WINDOW_STATS_PAGE_FOR_LINK_SQL = """
SELECT window_start, link, vcount, vspeed, min_speed, max_speed
FROM window_stats_log
WHERE link = 'H1H2'
ORDER BY window_start NULLS FIRST, link NULLS FIRST, vcount NULLS FIRST, batch_id NULLS FIRST,
         vspeed NULLS FIRST, min_speed NULLS FIRST, max_speed NULLS FIRST
LIMIT 20
"""

STATS_PAGE_CURRENT_SQL = """
SELECT t, link, vcount, vspeed, min_speed, max_speed
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY t, link
    ORDER BY batch_id DESC, vcount DESC, vspeed DESC NULLS LAST,
             min_speed DESC NULLS LAST, max_speed DESC NULLS LAST) AS rn
  FROM step_stats_log)
WHERE rn = 1
ORDER BY t NULLS FIRST, link NULLS FIRST
LIMIT 20
"""
