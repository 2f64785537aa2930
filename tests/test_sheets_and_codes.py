"""Sheets with damaged lines, jobs on imported sheets, the two-sheet round, and repair of route codes.

All damaged lines and mistyped codes are made up for these tests.
"""

import glob
import os
import random
import tempfile

import pytest

from headwaylab.operators.route_codes import repair_route_codes
from headwaylab.sources import SCHEMAS, read_sheet


def test_damaged_lines_are_set_aside_with_a_reason(spark):
    folder = tempfile.mkdtemp(prefix="sheet-")
    with open(f"{folder}/target_overrides.csv", "w", encoding="utf-8") as f:
        f.write('﻿note,route_code,target_freq_route,more\n"two\nlines, one ""field""",a,20,x\nNA, b ,NA,x\n,c,soon,x\nshort,d\nlong,e,5,x,y\n')
    rows = {r["route_code"]: r for r in read_sheet(spark, folder, SCHEMAS["target_overrides"]).collect()}
    assert rows["a"][:4] == ("a", 20.0, 'two\nlines, one "field"', None)
    assert rows[" b "][:3] == (" b ", None, None) and rows[" b "]["reason"] is None
    assert rows["c"]["reason"] == "target_freq_route is no double" and "soon" in rows["c"]["line"]
    assert rows["d"]["reason"] == rows["e"]["reason"] == "wrong number of fields" and rows["e"]["line"] == "long,e,5,x,y"
    with pytest.raises(ValueError, match="has no column"):
        read_sheet(spark, folder, SCHEMAS["enrolled_stages"])


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("largest", [0, 1, 2])
def test_repaired_codes_equal_a_comparison_with_all(spark, largest):
    draw = random.Random(largest)
    known = ["".join(draw.choices("ab_é1", k=draw.randrange(1, 7))) for _ in range(40)] + ["ndej_zant", None, ""]
    typed = ["".join(draw.choices("ab_é1", k=draw.randrange(0, 8))) for _ in range(150)] + ["ndej_zanta", "ndej_zanta", None, "far away"]
    codes = {k for k in known if k}
    expected = set()
    for t in {t for t in typed if t} - codes:
        near = sorted((distance(t, k), k) for k in codes if distance(t, k) <= largest)
        best = [k for d, k in near if d == near[0][0]]
        expected.add((t, best[0] if len(best) == 1 else None, near[0][0] if near else None, len(best), typed.count(t)))
    out = repair_route_codes(*(spark.createDataFrame([(x,) for x in codes], "route_code string") for codes in (typed, known)), largest)
    assert {tuple(r) for r in out.collect()} == expected


def test_forms_of_codes_are_not_sent_to_every_task(spark, capsys):
    """A small table of codes has hundreds of times as many shortened forms."""
    codes = spark.createDataFrame([("ndej_zant",), ("kol",)], "route_code string")
    repair_route_codes(codes, codes).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [form#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
