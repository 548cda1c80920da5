import random
from collections import namedtuple
from datetime import date
from itertools import count, takewhile

import pytest

from shiftledger.operators.timecards import list_labels, parse_timecards, rejected_days
from shiftledger.rules import HeaderLabels, TimecardRules
from tests.support.frames import make_input_df, collect_sorted
from tests.support.sheets import DAY_TEAM, NIGHT_TEAM, make_time, make_timecard_rows

# The employees on this sheet are fictional.
SHEET = [
    ["Cartão Ponto"],
    ["Nome: Ana Lima", "Identificador: 101"],
    ["Função", "Técnica", "Departamento", DAY_TEAM],
    ["Data", "Ent. 1", "Saí. 1"],
    [
        "01/03/2024 - Sex",
        make_time(7),
        make_time(12),
        make_time(13),
        make_time(19),
        None,
        None,
        None,
        make_time(0, 30),
        make_time(0, 15),
    ],
    ["02/03/2024", " folga\xa0"],
    ["03/03/2024", "FALTA"],
    ["31/02/2024", make_time(7), make_time(19)],
    [
        "04/03/2024",
        make_time(19),
        make_time(31),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        make_time(1),
    ],
    ["\t05/03/2024", make_time(0), make_time(6)],
    ["06/03/2024", make_time(18)],
    ["07/03/2024", "08:00", make_time(17)],
    ["08/03/2024", make_time(-1), make_time(17)],
    ["Totais"],
    ["Nome: Bruno Reis"],
    ["Departamento: Administrativo"],
    ["01/03/2024", make_time(8), make_time(17)],
    None,
    ["02/03/2024", make_time(8), make_time(17)],
    ["Nome: Carla Dias", "Matrícula", 303],
    [f"Departamento: {NIGHT_TEAM}"],
    ["01/03/2024", "Férias"],
    ["02/03/2024", "INSS"],
    [
        "03/03/2024",
        make_time(7),
        make_time(10),
        None,
        make_time(15),
        None,
        make_time(20),
        None,
        make_time(0, 0, 59),
        make_time(0, 0, 59),
        make_time(0, -10),
    ],
]


def make_timecard_df(spark, *sheets):
    rows = [
        row
        for report_id, sheet in enumerate(sheets)
        for row in make_timecard_rows(report_id, sheet)
    ]
    return make_input_df(spark, "timecard_rows", rows[::-1] + rows[::3])


def test_parses_sheet_into_day_rows(spark):
    ana = ("Ana Lima", "101", "Técnica", DAY_TEAM)
    carla = ("Carla Dias", "303", None, NIGHT_TEAM)
    assert [
        row[1:]
        for row in collect_sorted(parse_timecards(make_timecard_df(spark, SHEET)))
    ] == [
        (5, *ana, date(2024, 3, 1), "presente", "07:00", "19:00", 660, 45, "dia"),
        (6, *ana, date(2024, 3, 2), "folga", None, None, None, None, "dia"),
        (7, *ana, date(2024, 3, 3), "falta", None, None, None, None, "dia"),
        (9, *ana, date(2024, 3, 4), "presente", "19:00", "07:00", 0, 60, "noite"),
        (10, *ana, date(2024, 3, 5), "presente", "00:00", "06:00", 300, None, "dia"),
        (11, *ana, date(2024, 3, 6), "presente", "18:00", None, None, None, "noite"),
        (12, *ana, date(2024, 3, 7), "ausente", None, "17:00", None, None, "dia"),
        (13, *ana, date(2024, 3, 8), "presente", None, "17:00", None, None, "dia"),
        (22, *carla, date(2024, 3, 1), "ferias", None, None, None, None, "noite"),
        (23, *carla, date(2024, 3, 2), "afastado", None, None, None, None, "noite"),
        (
            24,
            *carla,
            date(2024, 3, 3),
            "presente",
            "07:00",
            "20:00",
            720,
            None,
            "noite",
        ),
    ]


def test_rejected_day_rows_include_reject_reason(spark):
    rejected_df = rejected_days(make_timecard_df(spark, SHEET))
    assert collect_sorted(rejected_df, "row_no", "reject_reason") == [
        (8, "bad_date"),
        (17, "department"),
        (19, "no_name"),
    ]


def test_timecard_rules_are_configurable(spark):
    labels = HeaderLabels(nome=("Name (full)",), departamento=("Unit",))
    rules = TimecardRules(
        departments=("St Mary's",), labels=labels, break_min=30, wrap_overnight=True
    )
    sheet = [
        ["Name (full): Ana", "Unit", "St Mary's"],
        ["01/03/2024", make_time(19), make_time(7)],
    ]
    assert collect_sorted(
        parse_timecards(make_timecard_df(spark, sheet), rules),
        "nome",
        "horas_trabalhadas_min",
    ) == [("Ana", 690)]


def test_extracts_header_label_values(spark):
    cases = [
        (["Nome:\xa0Ana: B "], "Ana: B"),
        (["Nome:", "Ana"], ""),
        ([None, "Nome", " Ana", "Nome: Bia"], "Ana"),
        (["Nome", " "], ""),
        (["Nome", "0"], "0"),
        (["Nome", True], "True"),
        *((["Nome", value], None) for value in (None, "", 0, False, make_time(1))),
        (["Nome"], None),
    ]
    labels_df = list_labels(
        make_timecard_df(spark, [row for row, _ in cases] + [["NOME: Ana"]])
    )
    assert collect_sorted(labels_df, "row_no", "field_value") == [
        (n, value) for n, (_, value) in enumerate(cases, start=1)
    ]


# A row's cells and expected parse results: whether it is a day row, the name found by a header search,
# the name read when it is the legacy parser's current row, and any departments.
Line = namedtuple(
    "Line",
    "cells is_day name inline_name departments",
    defaults=(False, None, None, ()),
)
BLANK_LINE = Line(None)


def generate_random_lines(seed):
    rng = random.Random(seed)
    lines = []
    for n in range(60):
        day_line = Line(["01/03/2024"], is_day=True)
        lines += rng.choice(
            [
                [day_line] * rng.choice([1, 2, 3, 25]),
                [day_line],
                [BLANK_LINE] * rng.choice([1, 2, 7, 9, 10, 40]),
                [Line(["Totais"])],
                [Line([f"Nome: P{n}"], name=f"P{n}", inline_name=f"P{n}")],
                [
                    Line(["Nome", f"P{n}"], name=f"P{n}"),
                    Line(["Departamento", DAY_TEAM], departments=(DAY_TEAM,)),
                ],
                [Line(["Nome:", f" Nome social: Q{n}"], name="", inline_name=f"Q{n}")],
                [
                    Line(
                        ["01/03/2024", f"Nome: D{n}"],
                        is_day=True,
                        name=f"D{n}",
                        inline_name=f"D{n}",
                    )
                ],
                [Line([f"Departamento: {NIGHT_TEAM}"], departments=(NIGHT_TEAM,))],
                [
                    Line(
                        ["01/03/2024", f"Departamento: {DAY_TEAM}"],
                        is_day=True,
                        departments=(DAY_TEAM,),
                    )
                ],
                [Line(["Departamento"], departments=(None,))],
            ]
        )
    return dict(enumerate(lines, start=1))


def get_expected_day_rows(lines, header_rows, first_row, inline_name=None):
    """Return consecutive day rows from `first_row` with their name and department, or None if the header is invalid."""
    header = [lines.get(row_no, BLANK_LINE) for row_no in header_rows]
    names = [
        name
        for name in [inline_name, *(line.name for line in header)]
        if name is not None
    ]
    departments = [department for line in header for department in line.departments]
    if not (names and names[0] and departments and departments[-1]):
        return None
    day_rows = takewhile(
        lambda row_no: lines.get(row_no, BLANK_LINE).is_day, count(first_row)
    )
    return [(row_no, names[0], departments[-1]) for row_no in day_rows]


def by_looking_up(lines):
    day_rows = {row_no for row_no, line in lines.items() if line.is_day}
    for first_row in sorted(
        row_no for row_no in day_rows if row_no - 1 not in day_rows
    ):
        header_rows = takewhile(
            lambda row_no: row_no not in day_rows,
            range(first_row - 1, first_row - 11, -1),
        )
        yield from get_expected_day_rows(lines, sorted(header_rows), first_row) or []


def by_walking_down(lines, place=1):
    if place > len(lines):
        return []
    lookahead = range(place + 1, place + 10)
    header_end = min(
        (row_no for row_no in lookahead if lines.get(row_no, BLANK_LINE).is_day),
        default=lookahead.stop,
    )
    parsed_rows = get_expected_day_rows(
        lines, lookahead[: header_end - place], header_end, lines[place].inline_name
    )
    return (
        by_walking_down(lines, header_end + 1)
        if parsed_rows is None
        else parsed_rows + by_walking_down(lines, header_end + len(parsed_rows))
    )


@pytest.mark.parametrize("rows_per_slice", [13, 2048])
@pytest.mark.parametrize(
    "legacy, plain_parser", [(False, by_looking_up), (True, by_walking_down)]
)
def test_matches_reference_parser_on_randomized_sheets(
    spark, legacy, plain_parser, rows_per_slice
):
    reports = [generate_random_lines(seed) for seed in range(25)]
    expected = [
        (report_id, *row)
        for report_id, lines in enumerate(reports)
        for row in plain_parser(lines)
    ]
    timecards_df = make_timecard_df(
        spark, *([line.cells for line in lines.values()] for lines in reports)
    )
    parsed_df = parse_timecards(
        timecards_df,
        TimecardRules(legacy_headers=legacy),
        rows_per_slice=rows_per_slice,
    )
    assert len(expected) > 200
    assert (
        collect_sorted(parsed_df, "report_id", "row_no", "nome", "departamento")
        == expected
    )
