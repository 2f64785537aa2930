"""Column expressions for cleaning roster and field-sheet text.

Each helper takes and returns a :class:`pyspark.sql.Column`, so it composes
inside ``select``/``withColumns`` and stays inside whole-stage code generation.
"""

from headwaylab.functions.numbers import (
    hour_label,
    max_listed_fare,
    read_number,
    read_whole_number,
    round_half_even_multiple,
)
from headwaylab.functions.text import (
    branch_code,
    clean_column_names,
    na_to_null,
    normalise_route_code,
    strip_stage_prefix,
    title_case,
)
from headwaylab.functions.windows import parse_window

__all__ = [
    "branch_code",
    "hour_label",
    "max_listed_fare",
    "na_to_null",
    "normalise_route_code",
    "parse_window",
    "read_number",
    "read_whole_number",
    "strip_stage_prefix",
    "title_case",
]
