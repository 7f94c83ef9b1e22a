"""Generate a small edge-case dataset. All names, documents and phone numbers are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from furrow.schema import EXPORT_LAYOUT
from tests.support.xlsx_writer import workbook

FILES = ["20230105_a.xlsx", "20231230_b.xlsx", "20240301_c d.xlsx"]
BLANKS = [None, "", " \t", "\N{NO-BREAK SPACE}"]
DOCUMENTS = [
    str(1000000001 + offset) for offset in (0, 1, 2, 10, 20, 21, 300, 4000)
] + ["123456"]
RAW_DOCUMENTS = 3 * DOCUMENTS + [
    *[
        "1.000.000.001",
        "1000000002.0",
        " 1000000003\n",
        "1.000000011E9",
        "1000000009",
        "123457",
    ],
    *["12345", "nan", "NA", "-0.0", "\N{ARABIC-INDIC DIGIT ONE}234567", None, ""],
]
NAMES = [
    *3 * ["Ana Ruiz", "Ñato  Peña Gil", "Luz", "Éva Soto"],
    *[
        "E\N{COMBINING ACUTE ACCENT}va Soto",
        "\N{COMBINING ACUTE ACCENT}x",
        "???",
        "9 Lives",
        None,
        "",
    ],
]
PHONES = [
    *3 * ["3000000001", "300-000-0002", "3000000003"],
    *["3000000004", "3000000005", "(300) 000 0006", "0000000000", "12", None],
]
TOWNS = [*3 * ["Alto", "Bajo", "Twin", "Nuevo"], " Alto ", "ALTO", None, ""]
STATES = [*3 * ["North", "South", "East"], "north", None, ""]
COUNTRIES = [*3 * ["Land", "Isle"], " LAND", None, ""]
FARM_CODES = [*3 * [f"F00000000{n}" for n in range(1, 5)], "f000000001", "F1", None, ""]
NUMBERS = [
    *4 * ["1", "2.5", "40", "12.25", " 7\N{IDEOGRAPHIC SPACE}"],
    *[
        "1e3",
        "+3",
        "-99",
        "0",
        "1,5",
        ".5",
        "5.",
        "NaN",
        "1e999",
        "1e18",
        "?",
        "-",
        "n/a",
        *BLANKS,
    ],
]
DATE_SERIALS = [
    *3 * ["44990", "45000.75", "45100.999999999"],
    *["44995.104166667", "-1.25", "20230312", "1e300", "soon", "...", *BLANKS],
]
NOTES = [
    'say "hi", then\r\nleave\\',
    "a,b",
    "\\N",
    "null",
    "#x",
    '"',
    "🌽 " * 3000,
    "-",
    *BLANKS,
]
WEIGHT_UNITS = [*3 * ["kg", "t", "bag"], " kg ", "KG", "lb", "g", *BLANKS]
YES_NO = [*3 * ["0", "1"], " 1", "yes", None]
POSITIONS = [
    *3 * ["4.5 -70.25", "4.6 -70.3"],
    "4.5 -70.25 1200 5",
    "0 0",
    "north",
    None,
]

VALUES_BY_COLUMN = {
    "association": [*3 * ["Hill Coop", "Co-op Vale", "Union"], None],
    **{f"{role}_doc": RAW_DOCUMENTS for role in ("tech", "farmer")},
    **{f"{role}_name": NAMES for role in ("tech", "farmer")},
    **{f"{role}_phone": PHONES for role in ("tech", "farmer")},
    **{f"{role}_country": COUNTRIES for role in ("tech", "farmer")},
    **{f"{role}_state": STATES for role in ("tech", "farmer")},
    **{f"{role}_town": TOWNS for role in ("tech", "farmer")},
    "farmer_sex": [*2 * ["male", "Male", "man", "woman", "Female", "F"], "other", None],
    "farmer_born": [*3 * ["1970", "1985"], "19x5", "", None],
    "farm_code": FARM_CODES,
    "farm_name": ["Hill", 'The "Old" Mill', "a|b", *BLANKS],
    "farm_gps": POSITIONS,
    "plot_name": ["Lot 1", "Strip", *BLANKS],
    "general_crop": [
        *3 * ["maize", "rice"],
        "Maize",
        "maiz",
        "ricé",
        "bxan",
        "wheat",
        *BLANKS,
    ],
    "general_area_unit": [*3 * ["ha", "m2"], "acre", "HA", *BLANKS],
    "general_location": POSITIONS,
    "sowing_method": ["drill", "other", "dril", None],
    "soil_texture": ["loam", "silt", "sild", "?", None],
    "harvest_pests": ["rust", "rust  borer rust", "mite\tbirds", "other urea", *BLANKS],
    "fertilizer_product": ["urea", "gypsum", "gypsun", "other", *BLANKS],
    **dict.fromkeys(["remarks", "harvest_notes", "fertilizer_notes"], NOTES),
    **dict.fromkeys(["general_irrigated", "harvest_loss"], YES_NO),
    **dict.fromkeys(
        ["sowing_date", "harvest_date", "harvest_start", "fertilizer_applied"],
        DATE_SERIALS,
    ),
}

_FORM = {"id": 1, "name": None}
# Extra form rows: a repeated block, invalid blocks, and questions that map to the same column.
FORM_EXTRAS = {
    "rule_sheets": [],
    "frm_blocks": [
        (901, "soil", 0, [_FORM, None, _FORM]),
        (902, "soil", 0, [None]),
        (903, "soil", None, [_FORM]),
        (904, None, 1, [_FORM]),
        (905, "soil", 1, [_FORM]),
    ],
    "frm_questions": [
        *((block_id + 50, block_id, "ph", "int") for block_id in range(901, 906)),
        (960, 901, "texture", "multiple"),
        (961, 901, "texture", "unique"),
        (962, 901, None, "double"),
        (963, None, "ph", "double"),
    ],
    "frm_options": [
        (990, 960, "loam"),
        (991, 960, "?"),
        (992, 960, "?"),
        (993, 960, None),
    ],
}

EVENTS = [f"e{n}" for n in range(10)]
STAGED_FIELDS = {
    "con_countries": {"name": ["Isle", "Far", None]},
    "con_states": {"parent": COUNTRIES, "name": ["East", "West"]},
    "con_municipalities": {"parent": [*STATES, "West"], "name": ["Nuevo", "Lost"]},
    "soc_associations": {"name": ["Union", "Hill, Upper", "Vale"]},
    "soc_people": {
        "document": [*DOCUMENTS, "777777", " 123456", None],
        "municipality": [*TOWNS, "Lost"],
        "name": NAMES,
        "last_name": NOTES,
        "sex": ["M", "F", None],
        "phone": PHONES,
        "birth_year": [*4 * ["1970", "+1985", None], "1985.0", "99999999999"],
    },
    "soc_technical_assistants": {
        "person": DOCUMENTS,
        "association": ["Union", "Hill, Upper", "Vale", "Nobody"],
        "ext_id": ["t1", "t2", "t3"],
    },
    "far_farms": {
        "farmer": [*DOCUMENTS, "777777"],
        "ext_id": ["F000000007", "F000000008", "F000000009", *FARM_CODES],
        "latitude": NUMBERS,
        "longitude": NUMBERS,
    },
    "far_plots": {
        "farm": ["F000000007", "F000000008", "F000000009", "F000000001"],
        "ext_id": EVENTS,
    },
    "far_production_events": {
        "plot": EVENTS,
        "technical": ["t1", "t2", "t3"],
        "ext_id": EVENTS,
    },
    "far_responses_bool": {"event": EVENTS, "question": ["3"], "fixed_value": YES_NO},
    "far_responses_date": {
        "event": EVENTS,
        "question": ["6", "x"],
        "fixed_value": [
            "2023-03-12 02:30:00",
            "2023-02-30 00:00:00",
            "2023-03-12",
            None,
        ],
    },
    "far_responses_numeric": {
        "event": EVENTS,
        "raw_value": NUMBERS,
        "fixed_value": NUMBERS,
    },
    "far_responses_options": {
        "event": EVENTS,
        "value": NOTES,
        "option": ["101", "1e2"],
    },
    "far_answers": {"event": EVENTS, "anything": NOTES},
}


def write_awkward_dataset(output_dir, forms_from, seed=7):
    """Write all tables as Parquet, copying the rules and base form definition from ``forms_from``."""
    rng = random.Random(seed)
    rows_by_table = {
        **_sheets(rng),
        **_generate_database(rng),
        "staged_lines": list(_generate_staged_lines(rng)),
        "workbooks": _generate_workbooks(rng),
    }
    for name, extra_rows in FORM_EXTRAS.items():
        table = pq.read_table(f"{forms_from}/{name}.parquet")
        rows_by_table[name] = table.to_pylist() + [
            dict(zip(table.column_names, row)) for row in extra_rows
        ]
    for name, rows in rows_by_table.items():
        rng.shuffle(rows)
        schema = pq.read_schema(f"{forms_from}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _sheets(rng):
    """Generate sheets. Small key pools yield duplicate, re-exported, orphaned and reparented rows."""
    sheets, parent_keys = {}, [None]
    for layout, n_rows in zip(EXPORT_LAYOUT, (90, 120, 200)):
        keys = [f"{layout.tab}{n}" for n in range(n_rows // 3)] + [
            f" {layout.tab}0",
            "",
            " ",
        ]
        rows = []
        for row_no in range(2, n_rows + 2):
            row = {"file_name": rng.choice(FILES), "row_no": row_no}
            for name in layout.columns.values():
                pool = VALUES_BY_COLUMN.get(
                    name, WEIGHT_UNITS if name.endswith("_unit") else NUMBERS
                )
                row[name] = rng.choice(pool)
            offset = timedelta(
                hours=1.5 * rng.randrange(16), microseconds=rng.randrange(2)
            )
            timestamp = datetime(2023, rng.choice([3, 3, 4]), 11, 23, 30) + offset
            row["submitted_at"] = rng.choice([*9 * [timestamp], None])
            row["row_key"] = rng.choice([keys[0], *5 * [rng.choice(keys)]])
            row["parent_key"] = rng.choice(
                [parent_keys[0], None, *6 * [rng.choice(parent_keys)]]
            )
            rows.append(row)
        duplicates = [
            row | {"file_name": FILES[-1], "row_no": row["row_no"] + 1000}
            for row in rows[:9]
        ]
        sheets[layout.name], parent_keys = rows + duplicates, keys
    return sheets


def _generate_database(rng):
    places = [
        (1, "con_countries", None, "Land"),
        (2, "con_countries", None, None),
        (11, "con_states", 1, "North"),
        (12, "con_states", 11, "South"),
        (101, "con_municipalities", 11, "Alto"),
        (102, "con_municipalities", 12, "Bajo"),
        (103, "con_municipalities", None, "Twin"),
        (104, "con_municipalities", 999, "Twin"),
    ]
    audit_fields = {
        "enable": 1,
        "created": datetime(2020, 3, 8, 2, 30),
        "updated": None,
    }
    documents = [
        *DOCUMENTS[:5],
        DOCUMENTS[0],
        "1000000002.0",
        "123.456",
        "nan",
        "nan",
        "",
        None,
    ]
    people = [
        {
            "id": 3 * i + 1,
            "municipality": rng.choice([101, 102, 103, 104, 11, 999, None]),
            "document": document,
            "name": rng.choice(["Ana", "Luz", "", None]),
            "last_name": rng.choice(["Ruiz", None]),
            "phone": rng.choice(PHONES),
            "birth_year": rng.choice([1970, None]),
            **audit_fields,
        }
        for i, document in enumerate(documents)
    ]
    coordinates = [
        *[
            (4.5, -70.25),
            (4.5, -70.25),
            (4.5004, -70.25),
            (4.5005, -70.25),
            (0.0, 0.0),
            (0.0, 0.0),
        ],
        *[
            (10.0, 179.9999),
            (10.0, -179.9999),
            (89.9999, 0.0),
            (89.9999, 180.0),
            (0.0, 0.0001),
        ],
        *[(None, 1.0), (float("nan"), 1.0), (91.0, 1.0), (91.0, 1.0)],
    ]
    farms = [
        {
            "id": 2 * i + 5,
            "farmer": rng.choice([person["id"] for person in people] + [999, None]),
            "ext_id": rng.choice([*FARM_CODES, *(f"F1{n}" for n in range(20))]),
            "latitude": latitude,
            "longitude": longitude,
            **audit_fields,
        }
        for i, (latitude, longitude) in enumerate(coordinates)
    ]
    return {
        "con_places": [
            dict(zip(("id", "table_name", "parent", "name"), row)) for row in places
        ],
        "soc_people": people,
        "far_farms": farms,
    }


def _generate_staged_lines(rng):
    """Yield staged CSV lines, some deliberately malformed. Headers vary across a table's files."""

    def to_csv_field(value):
        needs_quotes = value is not None and any(char in value for char in ',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    for table, pools in STAGED_FIELDS.items():
        for folder, file_no in [("new", 1), ("new", 2), ("updates", 1), ("updates", 2)]:
            header = list(pools)[: max(3, len(pools) - 2 * (file_no - 1))]
            rng.shuffle(header)
            n_records = 2 if table.startswith("con_") or len(pools) == 1 else 9
            for line_no in range(2, n_records + 2):
                record = ",".join(
                    to_csv_field(rng.choice(pools[name])) for name in header
                )
                yield {
                    "file_name": f"{folder}/{table}/{file_no} +%.csv",
                    "line_no": line_no,
                    "folder": folder,
                    "table_name": table,
                    "header_line": ",".join(header),
                    "record_line": rng.choice(
                        [*20 * [record], record + ",x", record + 'x"y']
                    ),
                }


def _generate_workbooks(rng):
    sheets = _sheets(rng)

    def build_tabs(file_name):
        tabs = {}
        for layout in rng.sample(EXPORT_LAYOUT, 3):
            headers = rng.sample(list(layout.columns), len(layout.columns))
            rows = [row for row in sheets[layout.name] if row["file_name"] == file_name]
            tabs[layout.tab] = [headers] + [
                [_stored(row[layout.columns[header]]) for header in headers]
                for row in rows
            ]
        return tabs

    first, second, third = map(build_tabs, FILES)
    second["visit"][0].append("extra")
    second["visit"].insert(2, [])
    second["plot"][1] += [None, "under no heading"]
    files = {
        FILES[0]: workbook(first),
        FILES[1]: workbook(second | {"notes": [["a", "a"], [1, True]]}),
        FILES[2]: workbook(third | {"plot-fert": third["plot-fert"][:1]}),
        "20240401_no_sheet.xlsx": workbook({"visit": first["visit"], "plot": []}),
        "20240402_no_column.xlsx": workbook(
            first | {"plot": [row[1:] for row in first["plot"]]}
        ),
        "20240403_cut_off.xlsx": workbook(first)[:900],
        "20240404_broken_sheet.xlsx": workbook(first | {"last": "<row><c>"}),
        "20240405_text.xlsx": b"upload failed",
        "20240406_nothing+%20.xlsx": b"",
    }
    uploads = [
        {"file_name": name, "arrived_at": datetime(2024, 5, 1), "file_bytes": content}
        for name, content in files.items()
    ]
    return uploads + uploads[:1]


def _stored(value):
    """Convert to a cell value. Plain integer strings become numbers, as in a spreadsheet."""
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    is_integer = (
        value and value.isascii() and value.isdigit() and value == str(int(value))
    )
    return int(value) if is_integer else value
