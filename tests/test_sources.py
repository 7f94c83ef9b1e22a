"""Tests for table, CSV and workbook sources. The malformed files are synthetic."""

import random
from itertools import accumulate

import pytest
from pyspark.errors import PySparkException

from furrow.plans.export import export_csv, read_export
from furrow.session import create_local_df, session_settings
from furrow.sources.csv_files import read_records
from furrow.sources.staging import NEW, UPDATES, CsvRun, StagingArea
from furrow.sources.tables import CompactingTable, KeyedTable, Table
from tests.support.tables import assert_same_rows, collect_rows


def test_append_skips_duplicate_batch_until_table_is_truncated(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint", origin=spark.range(1))
    table.append(spark.range(1, 3), "first")
    before_truncate = table.read()
    table.append(spark.range(7, 9), "first")
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    table.truncate()
    assert table.read().isEmpty()
    assert Table(spark, str(tmp_path)).schema.names == ["id"]
    table.append(spark.range(7, 8), "first")
    assert collect_rows(table.read()) == [(7,)]
    assert before_truncate.count() == 3


def test_failed_or_uncommitted_versions_are_not_visible(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    spark.range(50, 60).write.parquet(str(tmp_path / "00000002-append-stopped"))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().selectExpr("if(id = 1, raise_error('lost'), id) AS id")
        )
    assert_same_rows(table.read(), [(0,), (1,)])
    table.append(spark.range(2, 3), "stopped")
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_keyed_table_preserves_upserts_and_deletes_across_compaction(spark, tmp_path):
    schema, rng, expected = "key string, value int", random.Random(4), {}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], fold_after=2)
    for step in range(6):
        deleted_key, *upserted_keys = rng.sample(["a", "b", "c", "d", None], 3)
        upserts = create_local_df(spark, [(key, step) for key in upserted_keys], schema)
        table.merge(
            upserts,
            f"step-{step}",
            deleted=create_local_df(spark, [(deleted_key, 0)], schema),
        )
        expected = {
            k: v for k, v in expected.items() if k != deleted_key
        } | dict.fromkeys(upserted_keys, step)
        assert_same_rows(table.read(), expected.items())
    assert len(Table(spark, str(tmp_path)).parts()) <= 3
    table.merge(create_local_df(spark, [("late", 0)], schema), "step-0")
    assert_same_rows(table.read(), expected.items())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_csv_fields_can_span_input_splits(spark, tmp_path, line_end):
    rng = random.Random(5)
    fields = [
        "x",
        "",
        '"a\nb"',
        '"\n\n,""\n"',
        '"' + "long\r\n" * 60 + '"',
        'stray"quote',
        '"\n"',
    ]
    records = [
        ",".join(rng.choices(fields, k=rng.choice([1, 2, 2]))) for _ in range(120)
    ]
    (tmp_path / "a b+%.csv").write_bytes(line_end.join(["p,q", *records, ""]).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 30
        actual = read_records(spark, [str(tmp_path)])
    start_lines = accumulate((record.count("\n") + 1 for record in records), initial=2)
    expected = [
        ("a b+%.csv", n, "p,q", record) for n, record in zip(start_lines, records)
    ]
    assert_same_rows(
        actual.selectExpr("substring_index(path, '/', -1)", "* EXCEPT (path)"), expected
    )


def test_reads_manually_staged_csv_with_unclosed_quote(spark, tmp_path):
    staging_dir = tmp_path / "new"
    (staging_dir / "new" / "pets").mkdir(parents=True)
    (staging_dir / "new" / "pets.csv").write_text('name,age\nRex,007\n"Tom,3\nMia,4\n')
    (staging_dir / "new" / "pets" / "more.csv").write_text(
        '\N{ZERO WIDTH NO-BREAK SPACE}"age"\n\nNA'
    )
    staging = StagingArea(spark, str(staging_dir)).current()
    assert staging.fields(NEW, ["pets", "vets"]) == {"pets": ["age", "name"]}
    records = staging.records(NEW, "pets", ["name", "age"])
    assert_same_rows(
        records.select("file_name", "line_no", "malformed", "name", "age"),
        [
            ("new/pets.csv", 2, False, "Rex", "007"),
            ("new/pets.csv", 3, True, None, None),
            ("new/pets.csv", 4, False, "Mia", "4"),
            ("new/pets/more.csv", 2, False, None, None),
            ("new/pets/more.csv", 3, False, None, "NA"),
        ],
    )
    assert staging.records(UPDATES, "pets", ["name"]).isEmpty()
    assert CsvRun(spark, str(tmp_path / "absent")).scan().cells().isEmpty()


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_interrupted_run_leaves_previous_run_current(spark, tmp_path, file_format):
    staging_area = StagingArea(spark, str(tmp_path))
    with staging_area.new_run(file_format) as run:
        run.write(
            NEW,
            "pets",
            create_local_df(spark, [("Rex",), (None,), ("",)], "name string"),
        )
    with pytest.raises(KeyboardInterrupt), staging_area.new_run(file_format) as run:
        run.write(NEW, "pets", create_local_df(spark, [("Tom",)], "name string"))
        raise KeyboardInterrupt
    names = staging_area.current().well_formed(NEW, "pets", ["name"]).select("name")
    assert_same_rows(names, [("Rex",), (None,), (None,)])


def test_csv_export_round_trips_across_multiple_files(spark, tmp_path, many_partitions):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "\r",
        "a\r\nb\n",
        "\\N",
        "null",
        "#",
        "é🌽",
    ]
    df = create_local_df(
        spark, [(a, b) for a in texts for b in texts], "a string, b string"
    )
    export_csv(df.limit(3), ["a"], str(tmp_path))
    export_dir = export_csv(df, ["a", "b"], str(tmp_path))
    assert len(spark.read.text(export_dir).inputFiles()) > 3
    sorted_texts = [*sorted(texts[1:]), None]
    expected = enumerate(((a, b) for a in sorted_texts for b in sorted_texts), start=1)
    actual = read_export(spark, str(tmp_path), df.schema)
    assert_same_rows(actual, [(number, *row) for number, row in expected])


def test_unclosed_quote_does_not_consume_following_records(spark, tmp_path):
    unquoted = [f"pet{n},{n}" for n in range(60)]
    files = {
        "never closed": ['"Tom,3', *unquoted],
        "later field": [
            '"Tom,3',
            *unquoted[:20],
            '"Rex, Jr",4',
            '"two\nlines",5',
            '"Kit,6',
            '"one\nmore",7',
        ],
        "too many lines": ['"Tom,3', *unquoted, 'Max",4', "Mia,5"],
        "too many bytes": ['"Tom,3', "x" * 900, 'Max",4'],
    }
    for name, records in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(["name,age", *records]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        actual = read_records(spark, [str(tmp_path)], max_lines=50, max_bytes=800)
    expected = [
        (f"{name}.csv", record) for name, records in files.items() for record in records
    ]
    assert_same_rows(
        actual.selectExpr("substring_index(path, '/', -1)", "record_line"), expected
    )


def test_compaction_merges_only_versions_at_same_level(spark, tmp_path):
    table = CompactingTable(spark, str(tmp_path), fold_after=2)
    part_counts = []
    for step in range(7):
        table.append(spark.range(step, step + 1), f"batch-{step}")
        part_counts.append(len(table.parts()))
    table.append(spark.range(1), "batch-0")
    assert part_counts == [1, 1, 2, 1, 2, 2, 3]
    assert_same_rows(table.read(), [(step,) for step in range(7)])
