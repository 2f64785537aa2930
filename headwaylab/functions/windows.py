"""Parsing of treatment windows typed as ``9-1`` or ``10am-2pm``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headwaylab.functions.numbers import read_whole_number
from headwaylab.functions.text import na_to_null

# Hours at or below this value are read as afternoon hours (``1`` -> 13).
PM_CUTOFF = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _to_24_hour(h: Column, pm_cutoff: int) -> Column:
    return F.when(h <= pm_cutoff, h + 12).otherwise(h)


def parse_window(
    window: Column | str, strip_ampm: bool = False, pm_cutoff: int = PM_CUTOFF
) -> dict[str, Column]:
    """Start and end of a window: its first two pieces between hyphens.

    With ``strip_ampm`` the end is all that follows the first hyphen.

    Returns ``window_start``/``window_end`` (the text parts, with every ``am``
    and ``pm`` removed when ``strip_ampm``) and ``tstart``/``tend`` (those
    parts trimmed and read as whole hours, plus 12 at or below
    ``pm_cutoff``).  The text ``NA`` counts as a missing window, and a part
    that is absent or not a whole number gives null.  The marks are ignored,
    as in the study, so ``3pm-7pm`` gives 15 and 7.
    """
    parts = F.split(na_to_null(_col(window)), "-", 2 if strip_ampm else -1)
    start, end = F.get(parts, 0), F.get(parts, 1)
    if strip_ampm:
        start = F.regexp_replace(start, "am|pm", "")
        end = F.regexp_replace(end, "am|pm", "")
    return {
        "window_start": start,
        "window_end": end,
        "tstart": _to_24_hour(read_whole_number(start), pm_cutoff),
        "tend": _to_24_hour(read_whole_number(end), pm_cutoff),
    }
