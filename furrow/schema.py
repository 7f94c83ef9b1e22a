"""Default schemas for the farm-survey export and the target database.

Jobs take these as default arguments, so other forms or databases can be used without editing them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from furrow.functions.cells import quoted

VISITS = "visit_sheet"
PLOTS = "plot_sheet"
APPLICATIONS = "fert_sheet"

# The tab with one row per production event. Its name prefixes answer headers and repeat tabs.
MAIN_TAB = "plot"

# File names start with the export date, so a corrected copy sorts after its original.
EXPORT_ORDER = ("file_name", "row_no")
KEY_HEADINGS = {"KEY": "row_key", "PARENT_KEY": "parent_key"}


@dataclass(frozen=True)
class SheetLayout:
    """The expected layout of a sheet: its table name, workbook tab and header-to-column mapping.

    All columns are strings, except those listed in ``timestamps``.
    """

    name: str
    tab: str
    parent: str | None
    columns: Mapping[str, str]
    timestamps: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The sheet's DDL schema, including the source file and row number columns."""
        types = {"file_name": "string", "row_no": "bigint"}
        types |= dict.fromkeys(self.columns.values(), "string")
        types |= dict.fromkeys(self.timestamps, "timestamp_ntz")
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in types.items()
        )


def _identity_columns(names: str) -> dict[str, str]:
    return {name: name for name in names.split()}


def _block_columns(block: str, names: str) -> dict[str, str]:
    return {f"plot-{block}-{name}": f"{block}_{name}" for name in names.split()}


EXPORT_LAYOUT = (
    SheetLayout(
        name=VISITS,
        tab="visit",
        parent=None,
        columns={
            "KEY": "row_key",
            **_identity_columns("submitted_at association"),
            **_identity_columns(
                "tech_doc tech_name tech_phone tech_country tech_state tech_town"
            ),
            **_identity_columns(
                "farmer_doc farmer_name farmer_phone farmer_country farmer_state"
            ),
            **_identity_columns(
                "farmer_town farmer_sex farmer_born farm_code farm_name farm_gps remarks"
            ),
        },
        timestamps=("submitted_at",),
    ),
    SheetLayout(
        name=PLOTS,
        tab=MAIN_TAB,
        parent=VISITS,
        columns={
            **KEY_HEADINGS,
            **_identity_columns("plot_name"),
            **_block_columns("general", "crop area area_unit irrigated location"),
            **_block_columns("sowing", "date method quantity quantity_unit"),
            **_block_columns("soil", "ph texture"),
            **_block_columns(
                "harvest", "date start amount amount_unit pests loss notes"
            ),
        },
    ),
    SheetLayout(
        name=APPLICATIONS,
        tab="plot-fert",
        parent=PLOTS,
        columns={
            **KEY_HEADINGS,
            **_block_columns(
                "fertilizer", "applied product amount amount_unit workers cost notes"
            ),
        },
    ),
)
SHEET_PARENTS = {sheet.name: sheet.parent for sheet in EXPORT_LAYOUT}

# Maps each answer type to its family. Unlisted or missing types default to text.
FAMILY_BY_TYPE = {
    "int": "numeric",
    "double": "numeric",
    "date": "date",
    "time": "date",
    "datetime": "date",
    "bool": "bool",
    "unique": "options",
    "multiple": "options",
}
FAMILIES = ("bool", "date", "numeric", "options", "text")
RESPONSE_TABLES = {family: f"far_responses_{family}" for family in FAMILIES}
ANSWERS_TABLE = "far_answers"

# Target tables in dependency order, parents before children.
PLACE_TABLES = ("con_countries", "con_states", "con_municipalities")
ENTITY_TABLES = (
    *PLACE_TABLES,
    "soc_associations",
    "soc_people",
    "soc_technical_assistants",
    "far_farms",
    "far_plots",
    "far_production_events",
)
LOAD_ORDER = (*ENTITY_TABLES, *RESPONSE_TABLES.values())

_DATES = "created timestamp_ntz, updated timestamp_ntz"
_AUDIT = f"enable int, {_DATES}"
_RESPONSE = "id bigint, event bigint, question bigint"

TABLE_SCHEMAS = {
    **dict.fromkeys(PLACE_TABLES, "id bigint, parent bigint, name string"),
    "soc_associations": f"id bigint, name string, {_AUDIT}",
    "soc_people": (
        "id bigint, municipality bigint, document string, name string, last_name string,"
        f" sex string, phone string, email string, birth_year int, origin string, {_AUDIT}"
    ),
    "soc_technical_assistants": (
        f"id bigint, person bigint, association bigint, ext_id string, {_AUDIT}"
    ),
    "far_farms": (
        "id bigint, farmer bigint, ext_id string, name string,"
        f" latitude double, longitude double, {_AUDIT}"
    ),
    "far_plots": f"id bigint, farm bigint, ext_id string, name string, {_AUDIT}",
    "far_production_events": f"id bigint, plot bigint, technical bigint, ext_id string, {_DATES}",
    "far_responses_bool": f"{_RESPONSE}, validated int, raw_value boolean, fixed_value boolean",
    "far_responses_date": (
        f"{_RESPONSE}, validated int, raw_value timestamp_ntz, fixed_value timestamp_ntz"
    ),
    "far_responses_numeric": (
        f"{_RESPONSE}, validated int, raw_value double, fixed_value double,"
        " raw_units string, fixed_units string"
    ),
    "far_responses_options": f"{_RESPONSE}, value string, option bigint",
    "far_responses_text": f"{_RESPONSE}, validated int, raw_value string, fixed_value string",
    "frm_blocks": (
        "id bigint, name string, is_repeat int, forms array<struct<id: bigint, name: string>>"
    ),
    "frm_questions": "id bigint, block bigint, name string, answer_type string",
    "frm_options": "id bigint, question bigint, name string",
}
