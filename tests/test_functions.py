"""Column expressions on small made-up values, including odd ones."""

import pytest

from headwaylab import functions as fn


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_branch_code(spark):
    df = one_col(spark, ["12: Name", "-19: Name", "Name", "137_and_-7: Name", "--3: X", "12 : X", None])
    got = [r[0] for r in df.select(fn.branch_code("x")).collect()]
    assert got == ["12", "-19", "", "", "--3", "", None]
    got = [r[0] for r in df.select(fn.branch_code("x", empty_as_null=True)).collect()]
    assert got == ["12", "-19", None, None, "--3", None, None]


def test_strip_stage_prefix(spark):
    df = one_col(spark, ["12: X", "-12: X", "12:X", ": X", "X: Y: Z", None])
    assert [r[0] for r in df.select(fn.strip_stage_prefix("x")).collect()] == [
        "X", "-12: X", "12:X", "X", "X: Y: Z", None
    ]


def test_normalise_route_code(spark):
    df = one_col(spark, ["KALU-ROTE-NKUM", "ab-c d", " X-Y ", None])
    assert [r[0] for r in df.select(fn.normalise_route_code("x")).collect()] == [
        "kalu_rote_nkum", "ab_c d", " x_y ", None
    ]
    assert df.select(fn.normalise_route_code("x", trim=True)).collect()[2][0] == "x_y"


def test_title_case(spark):
    df = one_col(spark, ["kalumbe-rotewa (merged)", "SOGORA EXPRESS", "o'neil x2y", "ébc-déf", "", None])
    assert [r[0] for r in df.select(fn.title_case("x")).collect()] == [
        "Kalumbe-Rotewa (Merged)", "Sogora Express", "O'Neil X2Y", "Ébc-Déf", "", None
    ]


@pytest.mark.parametrize(
    "text,ampm,expected",
    [
        ("9-1", False, ("9", "1", 9, 13)),
        ("8-12", False, ("8", "12", 8, 12)),
        ("4-6", False, ("4", "6", 16, 18)),
        ("9", False, ("9", None, 9, None)),
        ("x-y", False, ("x", "y", None, None)),
        (" 9-1", False, (" 9", "1", 9, 13)),
        ("NA", False, (None, None, None, None)),
        (None, False, (None, None, None, None)),
        ("9-1-3", False, ("9", "1", 9, 13)),
        ("10am-2pm", True, ("10", "2", 10, 14)),
        ("3pm-7pm", True, ("3", "7", 15, 7)),
        ("9am", True, ("9", None, 9, None)),
        ("tbc", True, ("tbc", None, None, None)),
    ],
)
def test_parse_window(spark, text, ampm, expected):
    parsed = fn.parse_window("x", strip_ampm=ampm)
    row = one_col(spark, [text]).select(*[v.alias(k) for k, v in parsed.items()]).collect()[0]
    assert tuple(row) == expected


def test_read_number(spark):
    df = one_col(spark, ["5000", "5000.0", " 4000 ", "5,000", "NA", "", "1e3", "5000d", None])
    assert [r[0] for r in df.select(fn.read_number("x")).collect()] == [
        5000.0, 5000.0, 4000.0, None, None, None, 1000.0, None, None
    ]


def test_max_listed_fare(spark):
    df = one_col(spark, ["4000-5000-6000", "9000-10000", "4000.0", "NA", "3000-x", None, "5000- 6000"])
    numeric = [r[0] for r in df.select(fn.max_listed_fare("x")).collect()]
    text = [r[0] for r in df.select(fn.max_listed_fare("x", compare="text")).collect()]
    assert numeric == [6000.0, 10000.0, 4000.0, None, 3000.0, None, 6000.0]
    assert text == [6000.0, 9000.0, 4000.0, None, None, None, 5000.0]


def test_round_half_even_multiple(spark):
    df = one_col(spark, [32.5, 37.5, 12.5, 65 / 2, 75 / 2, 2.5, 3.5, 33.0, None], "double")
    five = [r[0] for r in df.select(fn.round_half_even_multiple("x", 5)).collect()]
    one = [r[0] for r in df.select(fn.round_half_even_multiple("x", 1)).collect()]
    assert five == [30.0, 40.0, 10.0, 30.0, 40.0, 0.0, 5.0, 35.0, None]
    assert one == [32.0, 38.0, 12.0, 32.0, 38.0, 2.0, 4.0, 33.0, None]


def test_round_guards_against_summation_noise(spark):
    df = one_col(spark, [12.500000000000002, 12.499999999999998], "double")
    assert [r[0] for r in df.select(fn.round_half_even_multiple("x", 5)).collect()] == [10.0, 10.0]


def test_hour_label(spark):
    df = one_col(spark, [9, 13, 0, None], "int")
    assert [r[0] for r in df.select(fn.hour_label("x")).collect()] == ["9:00", "13:00", "0:00", None]


def test_clean_column_names_keeps_letters_of_any_script_and_stays_unique():
    assert fn.clean_column_names(["Début (km)", "a", "a", "a_2", "A"]) == ["début_km", "a", "a_2", "a_2_2", "a_3"]


def test_clean_column_names():
    headers = ["Taxi park", "Final-ish decision (for stage meetings)", "Route code", "route_code",
               "Route  code!", "__x__", "Census route ID"]
    assert fn.clean_column_names(headers) == [
        "taxi_park", "final_ish_decision_for_stage_meetings", "route_code", "route_code_2",
        "route_code_3", "x", "census_route_id",
    ]


def test_na_to_null(spark):
    df = one_col(spark, ["NA", "na", " NA", "x", None])
    assert [r[0] for r in df.select(fn.na_to_null("x")).collect()] == [None, "na", " NA", "x", None]


def test_expressions_stay_in_the_jvm(spark):
    df = one_col(spark, ["a-b"]).select(fn.title_case("x"), fn.max_listed_fare("x"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
