"""End-to-end CLI tests, from workbooks to the database. All farmer data is synthetic."""

from datetime import datetime

import pytest

from furrow.cli import main
from furrow.sources.database import ParquetDatabase
from tests.support import brute_force as model
from tests.support.tables import assert_same_rows, collect_rows
from tests.support.xlsx_writer import workbook

FORM = {
    "form": [
        [
            "form_sheet",
            "form_field",
            "form_key",
            "soc_people_1",
            "soc_people_2",
            "far_production_events",
        ],
        ["call", "grower", 1, "document"],
        ["call", "grower_name", 0, "name"],
        ["call", "adviser", 1, None, "document"],
        ["call", "adviser", 0, None, None, "technical"],
        ["call-lot", "KEY", 1, None, None, "ext_id"],
    ],
    "transformations": [
        ["table", "field", "type", "value", "transform", "condition", "units"],
        ["soc_people", "name", "split", " ", "last_name"],
        ["survey", "dose", "unit", None, "dose_unit"],
        ["survey", "dose", "multiply", "bag", 50, "unit", "kg"],
    ],
    "validations": [
        ["table", "field", "type", "condition", "expression", "message"],
        ["soc_people", "document", "reg_exp", None, "^[0-9]+$", "bad document"],
    ],
    "survey": [
        ["block", "repeat", "id", "question", "type"],
        ["crop", 0, 0, "KEY", "string"],
        ["crop", 0, 1, "sown", "date"],
        ["crop", 0, 1, "sown", "date"],
        ["feeding", 1, 0, "PARENT_KEY", "string"],
        ["feeding", 1, 2, "dose", "double"],
        ["feeding", 1, 0, "dose_unit", "string"],
    ],
}
LOADING = {
    "notes": [["anything"], ["is ignored"]],
    "dependencies": [
        ["child_table", "child_field", "parent_table", "parent_field"],
        ["far_production_events", "technical", "soc_people", "document"],
        ["far_responses_numeric", "event", "far_production_events", "ext_id"],
        ["far_responses_date", "event", "far_production_events", "ext_id"],
    ],
    "additional": [
        ["table", "register_date", "has_enable"],
        ["soc_people", 1, 0],
        ["soc_people", 1, 1],
    ],
}
EXPORT = {
    "call": [
        ["KEY", "grower", "grower_name", "adviser"],
        ["c1", 11, "Ana Ruiz", 22],
        ["c2", "?", "X", "?"],
    ],
    "call-lot": [
        ["KEY", "PARENT_KEY", "call-lot-crop-sown"],
        ["l1", "c1", 43466],
        ["l2", "c2", 1],
    ],
    "call-lot-feed": [
        ["KEY", "PARENT_KEY", "call-lot-feeding-dose", "call-lot-feeding-dose_unit"],
        ["f1", "l1", 2, "bag"],
    ],
}


@pytest.fixture
def arguments(spark, tmp_path):
    (tmp_path / "inputs").mkdir()
    for name, tabs in {
        "form": FORM,
        "loading": LOADING,
        "inputs/export": EXPORT,
    }.items():
        (tmp_path / f"{name}.xlsx").write_bytes(workbook(tabs))
    return (
        f"--inputs {tmp_path}/inputs --rules {tmp_path}/form.xlsx {tmp_path}/loading.xlsx"
        f" --main-sheet call-lot --database {tmp_path}/database --staging {tmp_path}/staging"
    ).split()


def test_import_with_rule_workbooks_then_reset(spark, tmp_path, arguments, capsys):
    options = [
        "--load-id",
        "first",
        "--run-time",
        "2024-05-06",
        "--epoch",
        "1899-12-30",
    ]
    assert main(["import", *arguments, *options]) == 0
    assert "written: soc_people, far_production_events" in capsys.readouterr().out
    database = ParquetDatabase(spark, str(tmp_path / "database"))
    run_time = datetime(2024, 5, 6)
    assert_same_rows(
        database.read("soc_people").select(
            "id", "document", "last_name", "enable", "created"
        ),
        [(1, "11", "Ruiz", None, run_time), (2, "22", None, None, run_time)],
    )
    events_df = database.read("far_production_events").select(
        "id", "ext_id", "technical"
    )
    assert collect_rows(events_df) == [(1, "l1", 2)]
    doses_df = database.read("far_responses_numeric").select(
        "event", "fixed_value", "fixed_units"
    )
    assert collect_rows(doses_df) == [(1, 100.0, "kg")]
    sowing_dates_df = database.read("far_responses_date").select("fixed_value")
    assert collect_rows(sowing_dates_df) == [(datetime(2019, 1, 1),)]

    assert main(["reset", "--database", database.path]) == 0
    assert database.read("soc_people").isEmpty()


def test_translate_reports_invalid_rule_and_stages_nothing(tmp_path, arguments, capsys):
    survey = [*FORM["survey"], ["late", 2, 3, "size", "int"]]
    (tmp_path / "form.xlsx").write_bytes(workbook(FORM | {"survey": survey}))
    assert main(["translate", *arguments]) == 1
    assert "repeat must be 0 or 1" in capsys.readouterr().err
    assert not (tmp_path / "staging").exists()


def test_translate_and_load_into_seeded_database(spark, tmp_path, awkward):
    (tmp_path / "inputs").mkdir()
    for upload in awkward["workbooks"]:
        (tmp_path / "inputs" / upload["file_name"]).write_bytes(upload["file_bytes"])
    database_arg = f"--database {tmp_path}/database"
    common_args = f"{database_arg} --rules {awkward.folder}/rule_sheets.parquet --staging {tmp_path}/staging"
    for command in [
        f"init {database_arg} --dataset {awkward.folder}",
        f"translate {common_args} --inputs {tmp_path}/inputs",
        f"load {common_args} --load-id first",
        f"catalog {database_arg} --output {tmp_path}/catalog",
    ]:
        assert main(command.split()) == 0

    expected = model.build_database(awkward)
    staged = model.translate_records(
        awkward, model.workbook_sheets(awkward)[0], expected
    )
    model.load(awkward, staged, expected)
    database = ParquetDatabase(spark, str(tmp_path / "database"))
    assert {t: database.read(t).count() for t in expected} == {
        t: len(r) for t, r in expected.items()
    }
    expected_texts = [(row["fixed_value"],) for row in expected["far_responses_text"]]
    assert expected_texts
    assert_same_rows(
        database.read("far_responses_text").select("fixed_value"), expected_texts
    )
    assert list((tmp_path / "catalog").glob("*/*.csv"))


def test_watch_exits_after_processing_available_files(tmp_path, arguments, capsys):
    assert (
        main(["watch", "--inputs", f"{tmp_path}/inputs", "--output", f"{tmp_path}/raw"])
        == 0
    )
    assert "quarantined" in capsys.readouterr().out


def test_queries_are_listed_and_run_by_name(spark, tmp_path, awkward, capsys):
    assert main(["queries"]) == 0
    assert "nearby_farm_pairs" in capsys.readouterr().out
    output_path = str(tmp_path / "pairs")
    assert (
        main(
            [
                "query",
                "nearby_farm_pairs",
                "--dataset",
                awkward.folder,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert not spark.read.parquet(output_path).isEmpty()
