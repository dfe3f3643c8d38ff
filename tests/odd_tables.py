"""Small synthetic test tables covering edge cases: ties, nulls, blanks and malformed values."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from random import Random

from cropledger.layouts import LAYOUTS, Sheet
from cropledger.tables import (
    ARCHIVE_ROWS,
    FARM_SNAPSHOTS,
    FORECAST,
    HARVEST,
    LANDING_FILES,
    MOVEMENTS,
    QUANTITY_TYPE,
    REPORT_REQUESTS,
    SHEET_ROWS,
    UPLOADS,
    Table,
)
from tests.builders import (
    CATALOGUE_ROWS,
    make_landing_file_row,
    make_report_filename,
    make_workbook,
)

FARMS = ["北京"] * 4 + [
    "上海",
    "上海",
    "广州",
    "成都",
    "云南",
    " 广州",
    "广州农场",
    "",
    "Ab",
]
DAYS = [
    "20160327",
    "20160330",
    "20160331",
    "20160401",
    "20160402",
    "20160414",
    "20160415",
]
HOURS = ["00", "08", "21", "21", "23", "24"]
INVALID_STAMPS = [
    "201604151",
    "2016041512x",
    "20160415",
    "",
    "2016023012",
    "2016041525",
    "2016041512\n",
]
PRODUCT_CODES = ["1001"] * 5 + [
    "1002",
    "1002",
    "1003",
    "1005",
    "1006",
    "1007",
    "1008",
    "2001",
    "9999",
]
STORED_PRODUCT_CODES = [*PRODUCT_CODES, "1001 ", " 1002", "1002\t"]
WEIGHTS = [0, 0, 1, 1, 2.5, 5, 5, 7.125, 12, 40, -0.25, -5, 9000]
LABELS = ["", " ", "a1", "A1", "A1", " A1\t", "b2", "　B2", "x,y", "it's", "长" * 300]
PICKERS = ["", "Li", "Li,Wu", " Li　，Wu、 Li", "li、,", "　", "Wu\n"]
PARTNERS = [
    "北京",
    "北京农场",
    " 上海 ",
    "广州",
    "成都农场 ",
    "云南",
    "远山",
    "农场",
    "",
]
CODE_CELLS = [f"{code}.0" for code in PRODUCT_CODES]
CODE_CELLS += [
    "10010203",
    " 1001",
    "100",
    "+100",
    "12 ",
    "品名代码",
    "1品",
    "合计",
    "",
    None,
    "１００１",
]
QUANTITY_CELLS = [
    "5.0",
    "5.0",
    "8.25",
    "0.0",
    "",
    "",
    None,
    "-5.0",
    "12.9999",
    "1234",
    " 1.2345",
]
QUANTITY_CELLS += ["1.5e2", ".5", "+3.", "1,200", "123kg", "１２", "nan", "1e15"]
QUANTITY_CELLS += ["1.42108547152e-14", "\t7\n"]
NUMBER_CELLS = [2.9999999999999996, 5, 1e-05, 1e15, 123456789012.4, -0.5]
MALFORMED_CONTENT = [
    b"",
    b"\xff\xfe\x00",
    b'{"sheets": [{"name": "a", "rows": [["x"]]}, {"name": "b", "ro',
    b'{"error": "upload interrupted"}',
    b'{"sheets": [{"name": "a", "rows": [[true]]}]}',
    b'{"sheets": [{"name": "a", "rows": [[["x"]]]}]}',
    b'{"sheets": [{"name": "a", "rows": ["xy"]}]}',
    b'{"sheets": [{"name": 1, "rows": []}]}',
    b'{"sheets": [{"name": "a", "rows": []}, {"name": "a", "rows": [[1]]}]}',
    b'{"sheets": {}}',
    b"[]",
]
# Transfer graph edge cases: a farm whose normalized name is empty, a self-loop and an isolated pair.
UNMATCHED_RECEIPTS = [
    {
        "row_id": origin,
        "upload_id": "u0",
        "stamp": "",
        "product_code": "1001",
        "sheet": 5,
    }
    | {"farm": farm, "premium_origin": origin}
    for farm, origin in [("农场", "无名"), ("孤岛", "孤岛农场"), ("东屿", "西屿")]
]


def _generate_stamp(rng: Random) -> str:
    if rng.random() < 0.1:
        return rng.choice(INVALID_STAMPS)
    return rng.choice(DAYS) + rng.choice(HOURS)


def _generate_cells(rng: Random, sheet: Sheet, quantities: list) -> list:
    cells = [
        rng.choice(["", "", "", "1.0", "名称"]) for _ in range(max(sheet.cells) + 2)
    ]
    cells[sheet.code_cell] = rng.choice(CODE_CELLS)
    for position, column in sheet.cells.items():
        choices = quantities if column in sheet.quantities else [*LABELS, None]
        cells[position] = rng.choice(choices)
    return cells[: rng.randrange(len(cells))] if rng.random() < 0.15 else cells


def _generate_sheets(
    rng: Random, layout: str, quantities: list
) -> dict[str, list[list]]:
    return {
        sheet.name
        + rng.choices(["", " "], [20, 1])[0]: [
            _generate_cells(rng, sheet, quantities) for _ in range(rng.randrange(6))
        ]
        for sheet in LAYOUTS[layout]
    }


def _generate_filename(rng: Random) -> str:
    name = make_report_filename(rng.choice(FARMS), _generate_stamp(rng))
    malformed_names = [
        name.upper(),
        "副本" + name,
        name + "x",
        name * 2,
        "每" + name,
        name[:-4] + " (1).xls",
    ]
    return rng.choice(
        [name] * 12 + malformed_names + [name.replace("采收", "考勤"), name.lower()]
    )


def _generate_landing_files(rng: Random, uploads: list[dict]) -> list[tuple]:
    names = [_generate_filename(rng) for _ in range(50)]
    names += (
        rng.choices(names, k=25)
        + [upload["filename"].lower() for upload in uploads[:8]] * 2
    )
    contents = [
        make_workbook(_generate_sheets(rng, "v3", QUANTITY_CELLS + NUMBER_CELLS))
        for _ in names
    ]
    for content in [*MALFORMED_CONTENT, make_workbook({})]:
        contents[rng.randrange(len(names))] = content
    return [
        make_landing_file_row(
            f"in {index}/{name}", content, rng.choice([-6e5, -0.01, 0, 0, 21600, 3e4])
        )
        for index, (name, content) in enumerate(zip(names, contents))
    ]


def _generate_sheet_rows(rng: Random) -> list[tuple]:
    rows = []
    for index, layout in enumerate(["v3"] * 20 + ["v2"] * 10 + ["v1"] * 10):
        upload = (
            f"w{index}",
            _generate_stamp(rng),
            rng.choice(FARMS),
            _generate_filename(rng),
            layout,
        )
        sheets = _generate_sheets(
            rng, rng.choice([layout] * 5 + ["v3"]), QUANTITY_CELLS
        )
        for sheet_name, sheet_rows in sheets.items():
            rows += [
                (*upload, sheet_name, row_no, cells)
                for row_no, cells in enumerate(sheet_rows)
            ]
    return rows


def _get_text_choices(column: str) -> list[str]:
    if column.endswith(("_origin", "_destination")):
        return PARTNERS
    return {
        "picker": PICKERS,
        "harvest_date": [
            "42475.0",
            "42475.375",
            "61",
            "60",
            "0042475",
            "2957003",
            "2957004",
            "4.",
        ]
        + ["2016/03/31", "", " 42475", "9" * 30],
        "product_name": ["carrot", "old name"],
        "category_name": ["根茎类", "叶菜"],
    }.get(column, LABELS)


def _generate_facts(
    rng: Random,
    table: Table,
    uploads: list[dict],
    row_count: int,
    required_columns: tuple[str, ...],
) -> list[dict]:
    """Generate random fact rows, populating even columns that the row's sheet does not define."""
    rows = []
    for index in range(row_count):
        row = {
            column: rng.choice(
                WEIGHTS if data_type == QUANTITY_TYPE else _get_text_choices(column)
            )
            for column, data_type in table.columns.items()
            if data_type != "int" and (column in required_columns or rng.random() < 0.8)
        }
        if table is MOVEMENTS:
            row["sheet"] = rng.randint(2, 13)
        row_key = {"row_id": f"{rng.random():.6f}-{table.name}-{index}"}
        rows.append(row | rng.choice(uploads) | row_key)
        rows[-1]["product_code"] = rng.choice(STORED_PRODUCT_CODES)
    return rows


def _generate_snapshots(rng: Random) -> list[tuple]:
    rows = [
        (
            rng.choice([*FARMS, None]),
            rng.choice([*STORED_PRODUCT_CODES, None]),
            None if rng.random() < 0.02 else _generate_stamp(rng),
            *(rng.choice([*WEIGHTS, None]) for _ in range(7)),
        )
        for _ in range(900)
    ]
    return rows + rows[:40]


def _generate_requests(rng: Random) -> list[tuple]:
    midnight = datetime(2016, 4, 15, tzinfo=timezone.utc)
    rows = [
        (
            request_id,
            midnight + timedelta(seconds=rng.choice([-1, 0, 86399])),
            rng.choice([None, "", "1", "1", "2", "3", "8", "01", " 1", "9"]),
            rng.choice(
                [None, "", "2016-04-15", "20160401", "-2016-0331", "2016-4-1", "-", " "]
            ),
            rng.choice([None, "", "1", "2", "3", "7", "x"]),
            rng.choice(
                [None, "", "1", "1", "001", "0", "00", "2", "-1", "+2", "2\n", "9" * 20]
            ),
        )
        for request_id in range(300)
    ]
    return rows + rows[:20]


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list]:
    """Generate all input tables, with skewed farm and product keys.

    About a third of the rows share one farm, and about a third share one product.
    """
    rng = Random(seed)
    all_uploads = [
        {
            "upload_id": f"u{index}",
            "stamp": _generate_stamp(rng),
            "farm": rng.choice(FARMS),
            "filename": _generate_filename(rng),
        }
        for index in range(110)
    ]
    ledger_uploads = all_uploads[:-5]
    fact_uploads = all_uploads[10:]
    harvest_columns = (
        "sheet",
        "plot",
        "harvest_date",
        "picker",
        "harvest_kg",
        "residue_kg",
    )
    return {
        **CATALOGUE_ROWS,
        UPLOADS: ledger_uploads,
        LANDING_FILES: _generate_landing_files(rng, ledger_uploads),
        SHEET_ROWS: _generate_sheet_rows(rng),
        HARVEST: _generate_facts(rng, HARVEST, fact_uploads, 900, harvest_columns),
        MOVEMENTS: [
            *_generate_facts(rng, MOVEMENTS, fact_uploads, 3000, ()),
            *UNMATCHED_RECEIPTS,
        ],
        FORECAST: _generate_facts(
            rng, FORECAST, fact_uploads, 500, ("sheet", "day_1", "month_1")
        ),
        FARM_SNAPSHOTS: _generate_snapshots(rng),
        REPORT_REQUESTS: _generate_requests(rng),
        ARCHIVE_ROWS: _generate_sheet_rows(rng),
    }
