from shiftledger.sources.workbooks import (
    ROWS_PER_BATCH,
    decode_workbooks,
    get_failed_workbooks,
    land_workbooks,
    scan_workbooks,
    explode_sheet_cells,
    get_sheet_rows,
)
from tests.support.frames import make_df, make_input_df, collect_sorted
from tests.support.sheets import (
    make_time,
    make_download_row,
    make_timecard_rows,
    build_workbook,
)


def decode_contents(spark, *contents):
    return decode_workbooks(
        make_df(spark, enumerate(contents), file_id="BIGINT", workbook="BINARY")
    )


def make_text_row_xml(text):
    return f"<row><c t='inlineStr'><is><t>{text}</t></is></c></row>"


def test_landed_workbook_round_trips_all_cells(spark, tmp_path):
    sheet = [
        ["Cartão <Ponto>", None, 7, True],
        [],
        [" padded ", 2.5, False],
        *([make_time(0, n)] for n in range(-5, 1500)),
    ]
    landing_dir = tmp_path / "time clock"
    files_df = make_input_df(
        spark,
        "timecard_files",
        [make_download_row(1, 0, sheet), make_download_row(2, 0, None)],
    )
    land_workbooks(files_df, str(landing_dir))
    assert [path.name for path in landing_dir.iterdir()] == ["1.xlsx"]
    rows_df = get_sheet_rows(
        decode_workbooks(scan_workbooks(str(landing_dir), files_df))
    )
    assert rows_df.orderBy("row_no").toArrow().to_pylist() == [
        row for row in make_timecard_rows(1, sheet) if row["cells"]
    ]


def test_numeric_cell_type_is_inferred_from_number_format(spark):
    cases = [
        ("[h]:mm", "1.5", ("duration", None, 129_600)),
        ("[Red][mm]:ss", "0.5", ("duration", None, 43_200)),
        (20, "0.290277777777778", ("time", "06:58:00", None)),
        ("hh:mm AM/PM", "0.75", ("time", "18:00:00", None)),
        (14, "45356", ("datetime", "2024-03-05 00:00:00", None)),
        (
            "[$-416]dd/mm/yyyy hh:mm",
            "45356.35416666666",
            ("datetime", "2024-03-05 08:30:00", None),
        ),
        (14, "1e12", ("number", "1000000000000", None)),
        ('0.0 "days";[Red]0', "2.50", ("number", "2.5", None)),
        ("General", "303.0", ("number", "303", None)),
        (0, "1E-7", ("number", "0.0000001", None)),
    ]
    cells_xml = "".join(
        f"<c s='{style}'><v>{value}</v></c>"
        for style, (_, value, _) in enumerate(cases)
    )
    content = build_workbook(
        f"<row>{cells_xml}</row>", formats=tuple(code for code, _, _ in cases)
    )
    assert [
        row[3:]
        for row in collect_sorted(explode_sheet_cells(decode_contents(spark, content)))
    ] == [cell for _, _, cell in cases]


def test_decodes_shared_rich_text_and_formula_strings_at_correct_positions(spark):
    shared_strings_xml = "<si><t>plain</t></si><si><r><t>No</t></r><r><t>me </t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = """<row r='3'><c r='B3' t='s'><v>1</v></c><c t='s'><v>0</v></c><c r='D3' s='1'/></row>
        <row r='9'><c r='AA9' t='str'><f>B3</f><v>cached</v></c><c r='AB9'><f>1+1</f></c></row>"""
    cells_df = explode_sheet_cells(
        decode_contents(spark, build_workbook(rows_xml, strings=shared_strings_xml))
    )
    assert collect_sorted(cells_df, "row_no", "col_no", "cell_text") == [
        (3, 1, "Nome "),
        (3, 2, "plain"),
        (9, 26, "cached"),
    ]


def test_uses_active_sheet_and_date_system_from_workbook(spark):
    active_tab_xml = "<bookViews><workbookView activeTab='1'/></bookViews>"
    contents = [
        build_workbook(make_text_row_xml("first"), make_text_row_xml("second")),
        build_workbook(
            make_text_row_xml("first"),
            make_text_row_xml("second"),
            settings=active_tab_xml,
        ),
        build_workbook(
            "<row><c><v>1</v></c></row>",
            settings="<workbookPr date1904='1'/>",
            formats=(14,),
        ),
    ]
    cells_df = explode_sheet_cells(decode_contents(spark, *contents))
    assert collect_sorted(cells_df, "file_id", "cell_text") == [
        (0, "first"),
        (1, "second"),
        (2, "1904-01-02 00:00:00"),
    ]


def test_corrupt_file_yields_failure_reason_and_no_rows(spark, tmp_path):
    # All but the first of these files are corrupted on purpose.
    valid_workbook = build_workbook(make_text_row_xml("sound"))
    missing_string_workbook = build_workbook("<row><c t='s'><v>4</v></c></row>")
    corrupt_workbooks = [
        b"",
        b"<html>",
        valid_workbook[:-40],
        build_workbook(make_text_row_xml("cut") + "<row>"),
        missing_string_workbook,
    ]
    for file_id, content in enumerate([valid_workbook, *corrupt_workbooks]):
        (tmp_path / f"{file_id}.xlsx").write_bytes(content)
    file_ids_df = spark.range(1 + len(corrupt_workbooks)).toDF("file_id")
    decoded_df = decode_workbooks(
        scan_workbooks(str(tmp_path), file_ids_df, if_absent="X''")
    )
    assert collect_sorted(explode_sheet_cells(decoded_df), "file_id", "cell_text") == [
        (0, "sound")
    ]
    failures = collect_sorted(
        get_failed_workbooks(decoded_df), "file_id", "problem", "length(detail) > 0"
    )
    assert failures == [
        (file_id + 1, "unreadable", True) for file_id in range(len(corrupt_workbooks))
    ]


def test_multi_batch_sheet_is_fully_decoded_or_rejected_if_truncated(spark):
    # The second file is truncated on purpose.
    rows_xml = make_text_row_xml("sound") * (2 * ROWS_PER_BATCH + 1)
    decoded_df = decode_contents(
        spark, build_workbook(rows_xml), build_workbook(rows_xml + "<row>")
    )
    counts = collect_sorted(decoded_df.groupBy("file_id", "problem").count())
    assert counts == [(0, None, 2 * ROWS_PER_BATCH + 1), (1, "unreadable", 1)]
