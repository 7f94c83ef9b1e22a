"""Tests for the streaming jobs. All identity document numbers and names are synthetic."""

from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from furrow.dataset import Dataset
from furrow.plans.sql import responses
from furrow.schema import EXPORT_LAYOUT
from furrow.session import create_local_df
from furrow.sources.tables import CompactingTable, KeyedTable, SummedTable, Table
from furrow.streaming.fertilizer import FertilizerTotals
from furrow.streaming.inbox import WorkbookInbox
from furrow.streaming.plots import PlotMatcher
from furrow.streaming.trips import FieldTrips
from furrow.streaming.visits import DailyIntake, DistinctSubmissions, FarmerContacts
from tests.support.tables import assert_same_rows, collect_rows

VISIT, PLOT, APPLICATION = EXPORT_LAYOUT


def timestamp_at(hours):
    """Return a timestamp `hours` after midnight on the day DST starts in the session time zone."""
    return datetime(2023, 3, 12) + timedelta(hours=hours)


class Inbox:
    """A Parquet directory that serves as the streaming source for one sheet."""

    def __init__(self, spark, folder, layout):
        folder.mkdir()
        self._spark = spark
        self._path = str(folder)
        self._schema = layout.schema
        self._row_nos = count(2)
        self.stream = spark.readStream.schema(layout.schema).parquet(self._path)

    def add(self, *rows):
        records = [
            {"file_name": "b", "row_key": "k", "row_no": next(self._row_nos)} | row
            for row in rows
        ]
        data = [tuple(map(record.get, self.stream.columns)) for record in records]
        create_local_df(self._spark, data, self._schema).write.mode("append").parquet(
            self._path
        )


@pytest.fixture
def visits(spark, tmp_path):
    return Inbox(spark, tmp_path / "visits", VISIT)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def despite_crashes(monkeypatch):
    """Return a runner that injects a failure after each write and restarts the job until it completes."""
    original_write = Table._write

    def write_and_crash(*args):
        original_write(*args)
        raise RuntimeError("made-up crash")

    def run_with_restarts(start_query):
        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", write_and_crash)
            for n_crashes in range(10):
                try:
                    start_query().awaitTermination()
                except (StreamingQueryException, RuntimeError) as error:
                    assert "made-up crash" in str(error)
                else:
                    assert n_crashes > 0
                    return
        pytest.fail("the job kept repeating its writes")

    return run_with_restarts


def test_late_visit_does_not_overwrite_newer_contact(
    spark, visits, folder, despite_crashes
):
    job = FarmerContacts(spark, folder)
    farmer = {"farmer_doc": "123456", "farmer_name": "Ana"}
    visits.add(
        farmer | {"submitted_at": timestamp_at(9), "farmer_town": "Alto"},
        farmer | {"farmer_name": " "},
    )
    job.start(visits.stream).awaitTermination()
    visits.add(
        farmer
        | {"submitted_at": timestamp_at(8), "farmer_phone": "1", "file_name": "c"},
        farmer
        | {"submitted_at": timestamp_at(9), "farmer_phone": "2", "file_name": "a"},
        farmer | {"farmer_doc": "123.456"},
        farmer | {"farmer_doc": "none"},
    )
    despite_crashes(lambda: job.start(visits.stream))
    assert collect_rows(job.read()) == [
        ("123456", "Ana", None, "Alto", timestamp_at(9), 4)
    ]
    assert_same_rows(
        job.quarantine.read().select("reason"), [("no name",), ("no document",)]
    )


def test_deduplicates_unchanged_submissions(spark, visits, folder, despite_crashes):
    job = DistinctSubmissions(spark, folder)
    submitted_at = timestamp_at(2.5)
    visits.add({}, {}, {"submitted_at": submitted_at})
    despite_crashes(lambda: job.start(visits.stream))
    resubmitted_at = submitted_at + timedelta(microseconds=1)
    visits.add({"file_name": "c"}, {"remarks": ""}, {"submitted_at": resubmitted_at})
    job.start(visits.stream).awaitTermination()
    assert_same_rows(
        job.read().select("submitted_at", "remarks"),
        [(None, None), (submitted_at, None), (None, ""), (resubmitted_at, None)],
    )


def test_daily_intake_counts_late_rows_by_event_date(
    spark, visits, folder, despite_crashes
):
    job = DailyIntake(spark, folder)
    visits.add(
        {"submitted_at": timestamp_at(1), "farmer_country": " LAND"},
        {"submitted_at": timestamp_at(9000)},
        {},
    )
    despite_crashes(lambda: job.start(visits.stream))
    visits.add(
        {
            "submitted_at": timestamp_at(23),
            "farmer_country": "Land",
            "farmer_doc": "123456",
        }
    )
    job.start(visits.stream).awaitTermination()
    expected = [
        (timestamp_at(1).date(), "land", 2, 1, 2),
        (timestamp_at(9000).date(), "(unknown)", 1, 1, 1),
    ]
    assert_same_rows(job.read(), expected)


def test_late_visit_merges_adjacent_trips(spark, visits, folder, despite_crashes):
    def make_visit(row_key, hours):
        return {
            "tech_doc": "123456",
            "row_key": row_key,
            "submitted_at": timestamp_at(hours),
        }

    job = FieldTrips(spark, folder)
    visits.add(
        make_visit("a", -2),
        make_visit("b", 1),
        make_visit("b", 7),
        make_visit("c", 10.001),
        make_visit("d", 500),
    )
    job.start(visits.stream).awaitTermination()
    assert job.read().count() == 4
    visits.add(make_visit("e", 4), make_visit("f", 499))
    despite_crashes(lambda: job.start(visits.stream))
    assert_same_rows(
        job.read().drop("tech_doc"),
        [
            (timestamp_at(-2), timestamp_at(7), 3),
            (timestamp_at(10.001), timestamp_at(10.001), 1),
            (timestamp_at(499), timestamp_at(500), 2),
        ],
    )


def test_unmatched_plot_is_joined_when_visit_arrives(
    spark, tmp_path, visits, folder, despite_crashes
):
    job = PlotMatcher(spark, folder)
    plots = Inbox(spark, tmp_path / "plots", PLOT)
    visits.add({"row_key": "early"})
    plots.add({"parent_key": "late"}, {"parent_key": None})
    job.start(visits.stream, plots.stream).awaitTermination()
    assert_same_rows(job.read().select("plot_row", "visit_row"), [(2, None), (3, None)])
    visits.add({"row_key": "late"}, {"row_key": "early"})
    plots.add({"parent_key": "early"}, {"parent_key": "early", "file_name": "other"})
    despite_crashes(lambda: job.start(visits.stream, plots.stream))
    pairs_df = job.read().select("plot_row", "visit_row")
    assert_same_rows(pairs_df, [(2, 3), (3, None), (4, 2), (4, 4), (5, None)])


def test_correction_retracts_extreme_value_from_totals(
    spark, tmp_path, awkward, folder, despite_crashes
):
    def make_application(row_key, file_name, event_key, amount_kg):
        amount_fields = {"fertilizer_amount": amount_kg, "fertilizer_amount_unit": "kg"}
        return {
            "row_key": row_key,
            "file_name": file_name,
            "parent_key": event_key,
            **amount_fields,
        }

    job = FertilizerTotals(spark, folder)
    rules = Dataset(spark, awkward.folder).rules
    inbox = Inbox(spark, tmp_path / "applications", APPLICATION)
    inbox.add(
        make_application("1", "b", "x", "0.1"),
        make_application("2", "b", "x", "1e300"),
        make_application("3", "b", "y", "5"),
    )
    job.start(inbox.stream, rules).awaitTermination()
    assert_same_rows(job.read(), [("x", 2, 2, 1e300), ("y", 1, 1, 5.0)])
    inbox.add(
        make_application("1", "a", "x", "9"),
        make_application("2", "c", "x", "2"),
        make_application("3", "c", "z", "?"),
    )
    despite_crashes(lambda: job.start(inbox.stream, rules))
    assert_same_rows(job.read(), [("x", 2, 2, 2.1), ("z", 1, 0, None)])


def test_workbooks_are_ingested_exactly_once(
    spark, tmp_path, awkward, folder, despite_crashes
):
    workbook_bytes = min(awkward["workbooks"], key=lambda upload: upload["file_name"])[
        "file_bytes"
    ]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = WorkbookInbox(spark, folder, str(inbox))
    (inbox / "empty.xlsx").touch()
    (inbox / "first.xlsx").write_bytes(workbook_bytes)
    despite_crashes(job.start)
    for name in ("first.xlsx", "second.xlsx"):
        (inbox / name).write_bytes(workbook_bytes)
    job.start().awaitTermination()
    empty, first, second = sorted(collect_rows(job.read()))
    assert empty == ("empty.xlsx", "quarantined", 0, 0, 0)
    assert first[1:] == second[1:] and min(first[2:]) > 0
    assert job.files.read().count() == 3
    raw_visits_df = job.sheets[VISIT.name].read()
    assert sorted(raw_visits_df.dtypes) == sorted(
        Dataset(spark, awkward.folder).visits.dtypes
    )
    assert not raw_visits_df.filter("submitted_at IS NOT NULL").isEmpty()


def test_ingests_workbooks_with_special_names_and_nested_paths(
    spark, tmp_path, awkward, folder
):
    workbook_bytes = min(awkward["workbooks"], key=lambda upload: upload["file_name"])[
        "file_bytes"
    ]
    (tmp_path / "inbox" / "sub").mkdir(parents=True)
    job = WorkbookInbox(spark, folder, str(tmp_path / "inbox"))
    batches = [["10:30.xlsx", "sub/c.xlsx"], ["_b.xlsx"]]
    for names in batches:
        for name in names:
            (tmp_path / "inbox" / name).write_bytes(workbook_bytes)
        job.start().awaitTermination()
    expected = [(name, "ingested") for names in batches for name in names]
    assert_same_rows(job.read().select("file_name", "status"), expected)


@pytest.mark.parametrize("job_type", [FieldTrips, PlotMatcher])
def test_late_row_does_not_trigger_scan_of_intervening_data(
    spark, tmp_path, visits, folder, monkeypatch, job_type
):
    def make_visit(week):
        return {
            "tech_doc": "123456",
            "file_name": f"week{week}",
            "submitted_at": timestamp_at(12 + 168 * week),
        }

    def record_scan(table, batch_df):
        scans.append(original_near(table, batch_df))
        return scans[-1]

    def count_scanned_rows(scan_df):
        scan_df.collect()
        scan_node = scan_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan_node.metrics().apply("numOutputRows").value()

    job = job_type(spark, folder)
    scans = []
    original_near = CompactingTable.near
    streams = [
        visits.stream,
        *(
            [Inbox(spark, tmp_path / "plots", PLOT).stream]
            if job_type is PlotMatcher
            else []
        ),
    ]
    for week in range(3):
        visits.add(*[make_visit(week)] * 100)
        job.start(*streams).awaitTermination()
    visits.add(make_visit(0), make_visit(3))
    monkeypatch.setattr(CompactingTable, "near", record_scan)
    job.start(*streams).awaitTermination()
    assert 100 <= sum(map(count_scanned_rows, scans)) <= 101


def test_totals_are_correct_after_compaction_and_batch_replay(spark, folder):
    schema = "event string, n bigint"
    totals = SummedTable(spark, folder, schema, ["event"], fold_after=2)
    assert totals.read().isEmpty()
    batches = [
        [("x", 1), ("x", 2), ("y", 5), (None, 1)],
        [("y", -5), (None, 1)],
        [("x", 4)],
    ]
    for batch_id in (0, 1, 1, 2):
        totals.append(
            create_local_df(spark, batches[batch_id], schema), f"batch-{batch_id}"
        )
    assert_same_rows(totals.read(), [("x", 7), (None, 2)])
    assert [spark.read.parquet(part.path).count() for part in totals.parts()] == [1, 2]


def test_keyed_table_cannot_be_opened_as_summed_table(spark, folder):
    schema = "event string, n bigint"
    KeyedTable(spark, folder, schema, ["event"]).merge(
        create_local_df(spark, [("x", 1)], schema), "batch-0"
    )
    with pytest.raises(ValueError, match="another kind of table"):
        SummedTable(spark, folder, schema, ["event"])
