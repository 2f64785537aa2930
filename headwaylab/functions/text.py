"""Text cleaning expressions for stage labels, route codes and names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stage label reads "<code>: <name>"; the code is digits with optional
# leading minus signs ("12: Entebbe", "-19: Mukono").
BRANCH_CODE_PATTERN = r"^(-*\d+):"
# The prefix removed from stage labels on payment letters: digits (possibly
# none), a colon and one space.  Negative codes keep their prefix.
STAGE_PREFIX_PATTERN = r"^\d*: "
# The sentinel typed into spreadsheet cells for a missing value.
MISSING_SENTINEL = "NA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def branch_code(stage: Column | str, empty_as_null: bool = False) -> Column:
    """Stage code at the start of a ``code: name`` label.

    Returns the empty string when the label has no code (or null when
    ``empty_as_null``); a null label gives null.
    """
    code = F.regexp_extract(_col(stage), BRANCH_CODE_PATTERN, 1)
    return F.nullif(code, F.lit("")) if empty_as_null else code


def strip_stage_prefix(stage: Column | str) -> Column:
    """Stage label without its leading non-negative numeric code."""
    return F.regexp_replace(_col(stage), STAGE_PREFIX_PATTERN, "")


def normalise_route_code(code: Column | str, trim: bool = False) -> Column:
    """Lower snake form of a route code: lower case, hyphens to underscores."""
    c = _col(code)
    if trim:
        c = F.trim(c)
    return F.replace(F.lower(c), F.lit("-"), F.lit("_"))


def na_to_null(c: Column | str, sentinel: str = MISSING_SENTINEL) -> Column:
    """Null where the cell holds exactly the missing-value sentinel."""
    return F.nullif(_col(c), F.lit(sentinel))


def title_case(c: Column | str) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter.

    Every other letter is lower-cased and non-letters are kept, so
    ``kalumbe-rotewa (merged)`` becomes ``Kalumbe-Rotewa (Merged)``.  Built
    from higher-order array functions so it runs in the JVM.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"\p{L}+|\P{L}+"), 0)
    titled = F.transform(runs, lambda run: F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substr(run, F.lit(2)))))
    return F.array_join(titled, "")


def clean_column_names(headers: list[str]) -> list[str]:
    """Unique lower snake case names for spreadsheet headers.

    Lower-cases each header, turns each run of characters other than letters
    and digits (in any script) into one underscore, trims underscores at
    both ends, and suffixes repeats with ``_2``, ``_3`` in order of
    appearance, skipping suffixes already taken.
    """
    out: list[str] = []
    taken: set[str] = set()
    repeats: dict[str, int] = {}
    for header in headers:
        base = re.sub(r"[\W_]+", "_", header.lower()).strip("_")
        name = base
        while name in taken:
            repeats[base] = repeats.get(base, 1) + 1
            name = f"{base}_{repeats[base]}"
        taken.add(name)
        out.append(name)
    return out
