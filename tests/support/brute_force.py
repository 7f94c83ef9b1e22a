"""Row-by-row reference implementations of the rule-driven jobs that can't be expressed in SQL.
They share no logic with the library."""

import csv
import io
import math
import re
import zipfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cache
from itertools import product
from xml.etree import ElementTree

from furrow.schema import (
    EXPORT_LAYOUT,
    FAMILY_BY_TYPE,
    LOAD_ORDER,
    PLACE_TABLES,
    TABLE_SCHEMAS,
)

RUN_TIME = datetime(2025, 1, 1)
SHEETS = ("visit_sheet", "plot_sheet", "fert_sheet")


def trim(cell):
    return cell.strip() if isinstance(cell, str) else cell


def number(cell):
    is_number = re.fullmatch(
        r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", trim(cell) or ""
    )
    return float(trim(cell)) if is_number and math.isfinite(float(trim(cell))) else None


def clean_document(cell):
    digits = (trim(cell) or "").removesuffix(".0").replace(".", "")
    return digits if re.fullmatch("[0-9]{6,10}", digits) else None


def sort_by_export_order(rows):
    return sorted(rows, key=lambda row: (row["file_name"], row["row_no"]))


def current(rows):
    return list({row["row_key"]: row for row in sort_by_export_order(rows)}.values())


@cache
def rules(tables, sheet, table=None):
    sheet_rules = (r for r in tables["rule_sheets"] if r["sheet"] == sheet)
    return sorted(
        (r for r in sheet_rules if table in (None, r["table_name"])),
        key=lambda r: r["rule_no"],
    )


def get_sheets(tables):
    return {name: tables[name] for name in SHEETS}


def build_database(tables):
    database = {table: [] for table in LOAD_ORDER}
    for table in PLACE_TABLES:
        database[table] = [
            row for row in tables["con_places"] if row["table_name"] == table
        ]
    return database | {
        table: list(tables[table]) for table in ("soc_people", "far_farms")
    }


def key_fields(tables, table):
    keys = (
        r["field_name"] for r in rules(tables, "form", table) if r["rule_type"] == "key"
    )
    return list(dict.fromkeys(keys))


def roles(tables):
    return sorted(
        {(rule["table_name"], rule["role_no"]) for rule in rules(tables, "form")}
    )


def transform(tables, table, fields, impact_counts):
    transformations = rules(tables, "transformations", table)
    for name in dict.fromkeys(rule["field_name"] for rule in transformations):
        for rule in (rule for rule in transformations if rule["field_name"] == name):
            old_value = fields.get(name)
            rule_type = rule["rule_type"]
            pattern = rule["match_text"]
            if rule_type == "add":
                fields[name] = rule["argument"]
            elif rule_type == "replace" and name in fields:
                if old_value is not None:
                    fields[name] = re.sub(f"^{pattern}$", rule["argument"], old_value)
            elif rule_type == "split" and name in fields:
                match = re.search(
                    re.escape(pattern) if len(pattern) == 1 else pattern,
                    old_value or "",
                )
                fields[name] = old_value[: match.start()] if match else old_value
                fields[rule["argument"]] = old_value[match.end() :] if match else None
            else:
                continue
            impact_counts[rule["rule_no"], fields[name] != old_value] += 1


def error_text(tables, table, fields, impact_counts):
    text = ""
    for rule_type, rule in product(
        ("required", "reg_exp"), rules(tables, "validations", table)
    ):
        if (
            rule["rule_type"] == rule_type
            and not rule["only_if"]
            and rule["field_name"] in fields
        ):
            value = fields[rule["field_name"]]
            pattern = "(?s)." if rule_type == "required" else rule["match_text"]
            failed = value is None or not re.search(pattern, value)
            impact_counts[rule["rule_no"], failed] += 1
            text += f"{rule['message']}, " if failed else ""
    return text


def entity_rows(tables, sheets, database, impact_counts=None):
    """Yield the last row per role, file and key: transformed, validated and marked new or update."""
    impact_counts = Counter() if impact_counts is None else impact_counts
    visits_by_key = defaultdict(list)
    for visit in sort_by_export_order(sheets["visit_sheet"]):
        visits_by_key[visit["file_name"], visit["row_key"]].append(visit)
    for table, role in roles(tables):
        mappings = [
            rule for rule in rules(tables, "form", table) if rule["role_no"] == role
        ]
        key_columns = key_fields(tables, table)
        if any(rule["ref_table"] == "plot_sheet" for rule in mappings):
            sources = [
                (plot, {"plot_sheet": plot, "visit_sheet": visit})
                for plot in sort_by_export_order(sheets["plot_sheet"])
                for visit in visits_by_key.get(
                    (plot["file_name"], plot["parent_key"]), [{}]
                )
            ]
        else:
            sources = [
                (v, {"visit_sheet": v})
                for v in sort_by_export_order(sheets["visit_sheet"])
            ]
        last_by_key = {}
        for row, source in sources:
            fields = {
                r["field_name"]: trim(source[r["ref_table"]].get(r["ref_field"]))
                for r in mappings
            }
            last_by_key[row["file_name"], *map(fields.get, key_columns)] = row, fields
        existing_keys = stored_keys(tables, database, table)
        for row, fields in last_by_key.values():
            transform(tables, table, fields, impact_counts)
            key = tuple(map(fields.get, key_columns))
            yield {
                "table": table,
                "role_no": role,
                "file_name": row["file_name"],
                "row_no": row["row_no"],
                "fields": fields,
                "key": key,
                "entity_key": "|".join(part or "" for part in key),
                "error_text": error_text(tables, table, fields, impact_counts),
                "folder": "updates" if key in existing_keys else "new",
            }


def stored_keys(tables, database, table):
    natural_keys = {
        rule["field_name"]: {
            p["id"]: p[rule["ref_field"]] for p in database[rule["ref_table"]]
        }
        for rule in rules(tables, "dependencies", table)
    }
    key_columns = key_fields(tables, table)
    return {
        tuple(
            natural_keys[col].get(row[col]) if col in natural_keys else row[col]
            for col in key_columns
        )
        for row in database[table]
    }


def deduplicate_rows(rows, latest=False):
    ranked = sorted(rows, key=lambda row: (row["role_no"], -row["row_no"]))
    ranked.sort(key=lambda row: row["file_name"], reverse=latest)
    row_by_key = {}
    for row in ranked:
        if not row["error_text"]:
            row_by_key.setdefault((row["table"], row["key"]), row)
    return list(row_by_key.values())


def responses(tables, sheets):
    """Yield ``(family, fields)`` for each response, with field values as strings."""
    blocks = {
        block["id"]: block
        for block in tables["frm_blocks"]
        if any(block["forms"] or ())
    }
    rows_by_repeat_flag = {0: sheets["plot_sheet"], 1: sheets["fert_sheet"]}
    for question in tables["frm_questions"]:
        if block := blocks.get(question["block"]):
            for row in rows_by_repeat_flag.get(block["is_repeat"], ()):
                if f"{block['name']}_{question['name']}" in row:
                    yield from _build_responses(tables, block, question, row)


def _build_responses(tables, block, question, row):
    family = FAMILY_BY_TYPE.get(question["answer_type"], "text")
    raw = trim(row[f"{block['name']}_{question['name']}"])
    event = trim(row["parent_key" if block["is_repeat"] else "row_key"])
    base_fields = {"event": event, "question": str(question["id"])}
    answer = base_fields | {"raw_value": raw, "fixed_value": raw, "validated": "1"}
    units = {"raw_units": "", "fixed_units": ""}
    for rule in rules(tables, "transformations", "survey"):
        if rule["field_name"] != question["name"]:
            continue
        if rule["rule_type"] == "unit":
            block_columns = (col for col in row if col.startswith(f"{block['name']}_"))
            units["raw_units"] = trim(
                row[
                    next(
                        col for col in block_columns if re.search(rule["argument"], col)
                    )
                ]
            )
        elif rule["only_if"] == "unit" and rule["match_text"] == units["raw_units"]:
            value = number(raw)
            answer["fixed_value"] = (
                None if value is None else repr(value * float(rule["argument"]))
            )
            units["fixed_units"] = rule["units"]
    if error_text(tables, "survey", answer | units, Counter()):
        return
    if family == "options":
        for option in tables["frm_options"]:
            if raw is not None and (option["question"], option["name"]) == (
                question["id"],
                raw,
            ):
                yield family, base_fields | {"value": raw, "option": str(option["id"])}
    elif family != "date":
        yield family, answer | (units if family == "numeric" else {})
    elif number(raw) is not None and -328718 <= number(raw) < 2958464:
        timestamp = f"{datetime(1900, 1, 1) + timedelta(number(raw)):%Y-%m-%d %H:%M:%S}"
        yield family, answer | {"raw_value": timestamp, "fixed_value": timestamp}


def translate_records(tables, sheets, database):
    """Return the records that the translate job writes to staging."""
    entities = deduplicate_rows(entity_rows(tables, sheets, database))
    staged = [(row["folder"], row["table"], row["fields"]) for row in entities]
    staged += [
        ("new", f"far_responses_{f}", fields) for f, fields in responses(tables, sheets)
    ]
    return [
        {
            "folder": folder,
            "table_name": table,
            "fields": {k: v or None for k, v in fields.items()},
        }
        for folder, table, fields in staged
    ]


def staged_records(tables):
    """Parse the staged lines in order, adding ``fields`` to each (None for malformed lines)."""
    records = []
    for line in sorted(
        tables["staged_lines"], key=lambda r: (r["file_name"], r["line_no"])
    ):
        header, text = line["header_line"].split(","), line["record_line"]
        values = next(csv.reader([text]), None) or [""]
        has_unescaped_quote = '"' in re.sub(
            r'(?<![^,])"(?:[^"]|"")*"(?![^,])', "", text
        )
        fields = {name: value or None for name, value in zip(header, values)}
        records.append(
            line
            | {
                "fields": (
                    None
                    if has_unescaped_quote or len(values) != len(header)
                    else fields
                )
            }
        )
    return records


def fit(text, data_type):
    """Cast ``text`` to ``data_type``, raising ValueError if the cast fails."""
    if text is None or data_type == "string":
        return text
    if data_type == "double" and number(text) is not None:
        return number(text)
    if data_type == "boolean" and text in ("0", "1"):
        return text == "1"
    if data_type == "timestamp_ntz" and len(text) == 19:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    limit = {"int": 2**31, "bigint": 2**63}.get(data_type, 0)
    if re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit:
        return int(text)
    raise ValueError(text)


def load(tables, records, database):
    """Append new records to ``database``. Return the appended rows by table and rejected records."""
    appended, rejected = {}, []
    for table in LOAD_ORDER:
        column_types = dict(
            column.split() for column in TABLE_SCHEMAS[table].split(",")
        )
        parent_lookups = []
        for rule in rules(tables, "dependencies", table):
            ids_by_key = defaultdict(list)
            for parent in sorted(
                database[rule["ref_table"]], key=lambda row: row["id"]
            ):
                ids_by_key[parent[rule["ref_field"]]].append(parent["id"])
            parent_lookups.append((rule, ids_by_key | {None: []}))
        defaults = {
            name: "" if data_type == "string" else None
            for name, data_type in column_types.items()
        }
        audit_fields = {
            "register_date": {"created": RUN_TIME, "updated": RUN_TIME},
            "has_enable": {"enable": 1},
        }
        rows = []
        for record in records:
            if (record["folder"], record["table_name"]) != ("new", table):
                continue
            resolved_rows, error = _load_record(
                record["fields"], table, column_types, parent_lookups
            )
            rows += [defaults | resolved_row for resolved_row in resolved_rows]
            rejected += [record | error] if error else []
        max_id = max((row["id"] for row in database[table]), default=0)
        for offset, row in enumerate(rows, start=1):
            row["id"] = max_id + offset
            for rule in rules(tables, "additional", table):
                row.update(audit_fields[rule["rule_type"]])
        appended[table] = rows
        database[table] += rows
    return appended, rejected


def _load_record(fields, table, column_types, parent_lookups):
    def reject(message, name=None, rule=None):
        value = fields.get(name) if name else None
        return [], {
            "error_text": message,
            "field_name": name,
            "field_value": value,
            "rule": rule,
        }

    if fields is None:
        return reject("Malformed record")
    parent_ids = {}
    for rule, ids_by_key in parent_lookups:
        parent_ids[rule["field_name"]] = ids_by_key.get(fields.get(rule["field_name"]))
        if not parent_ids[rule["field_name"]]:
            return reject(
                f"{table}:{rule['ref_field']} Missing parent", rule["field_name"], rule
            )
    typed_fields = {}
    for name in (name for name in fields if name not in parent_ids):
        try:
            typed_fields[name] = fit(fields[name], column_types[name])
        except ValueError:
            return reject("Bad value", name)
    return [
        typed_fields | dict(zip(parent_ids, ids))
        for ids in product(*parent_ids.values())
    ], None


def read_workbook(content):
    """Parse a workbook into ``{tab: {(row, column): text}}``, or return None if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    except (zipfile.BadZipFile, ElementTree.ParseError):
        return None
    shared_strings = [
        "".join(s.itertext()) for part in parts.values() for s in part.findall("{*}si")
    ]
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    tabs = {}
    for sheet in parts["xl/workbook.xml"].findall(".//{*}sheet"):
        [target] = [
            targets[value] for key, value in sheet.items() if key.endswith("}id")
        ]
        tabs[sheet.get("name")] = cells = {}
        for cell in parts["xl/" + target.removeprefix("/xl/")].findall(".//{*}c"):
            letters, row = re.fullmatch("([A-Z]+)([0-9]+)", cell.get("r")).groups()
            column = sum(
                26**i * (ord(letter) - 64) for i, letter in enumerate(reversed(letters))
            )
            text = "".join(cell.itertext())
            cells[int(row), column] = (
                shared_strings[int(text)] if cell.get("t") == "s" else text
            )
    return tabs


def read_workbooks(tables):
    return {
        row["file_name"]: read_workbook(row["file_bytes"])
        for row in tables["workbooks"]
    }


def layout_findings(tabs):
    if tabs is None:
        return [("unreadable", None, None)]
    expected = {sheet.tab: set(sheet.columns) for sheet in EXPORT_LAYOUT}
    findings = [("missing sheet", tab, None) for tab in expected.keys() - tabs.keys()]
    findings += [("extra sheet", tab, None) for tab in tabs.keys() - expected.keys()]
    for tab in expected.keys() & tabs.keys():
        headers = {text for (row, _), text in tabs[tab].items() if row == 1}
        findings += [("missing column", tab, name) for name in expected[tab] - headers]
        findings += [("extra column", tab, name) for name in headers - expected[tab]]
        findings += (
            [("empty sheet", tab, None)]
            if all(row == 1 for row, _ in tabs[tab])
            else []
        )
    return findings or [("ok", None, None)]


def workbook_sheets(tables):
    """Return the sheet rows of valid workbooks and the file names of quarantined ones."""
    sheets = {name: [] for name in SHEETS}
    quarantined = []
    for file_name, tabs in read_workbooks(tables).items():
        if any(
            kind.startswith(("missing", "unreadable"))
            for kind, *_ in layout_findings(tabs)
        ):
            quarantined.append(file_name)
            continue
        for sheet in EXPORT_LAYOUT:
            cells = tabs[sheet.tab]
            column_by_header = {
                text: column for (row, column), text in cells.items() if row == 1
            }
            for row_no in {row for row, _ in cells} - {1}:
                row = {
                    name: cells.get((row_no, column_by_header[h]))
                    for h, name in sheet.columns.items()
                }
                sheets[sheet.name].append(
                    row | {"file_name": file_name, "row_no": row_no}
                )
    return sheets, quarantined
