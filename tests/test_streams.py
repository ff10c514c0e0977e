"""Streams must reach the same tables whatever the order, batching and interruptions."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.streaming import upserts
from tallyhouse.streaming.runner import catch_up
from tallyhouse.streaming.sales import stream_daily_brand_sales
from tallyhouse.streaming.sellers import stream_level_changes, stream_seller_current
from tallyhouse.streaming.traffic import stream_event_ingest, stream_hourly_uv
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    list_data_files,
    fail_once,
    make_sale,
    get_sql_path,
    write_warehouse,
)

# Each stream's source table, and the write after which a test interrupts it.
STREAMS = {
    stream_daily_brand_sales: ("order_goods", "append"),
    stream_level_changes: ("level_applications", "replace_partitions"),
    stream_seller_current: ("seller_topic", "append"),
    stream_hourly_uv: ("track_events", "append"),
    stream_event_ingest: ("track_events", "append"),
}


def make_record(month: int, **values: object) -> dict:
    """A row that suits every stream, with ids and times that follow its month of 2021."""
    time = datetime(2021, month, 5)
    ids = dict.fromkeys(
        ("order_goods_id", "apply_id", "id_code", "event_id"), 100 * month
    )
    other = {"audit_at": time, "audit_status": 1, "event_time": time, "src": "goods"}
    return make_sale(at=time.isoformat(), dt="2021-12-30", **ids, **other) | values


class StreamingWarehouse:
    """A warehouse in which one table is a folder that files are delivered to."""

    def __init__(self, spark, folder: Path, job, **other_tables):
        self.spark = spark
        self.job = job
        self.table = STREAMS[job][0]
        self.source = write_warehouse(folder / "warehouse", **other_tables)
        self.output = str(folder / "output")
        self.inbox = Path(self.source, f"{self.table}.parquet")
        self.inbox.unlink()
        self.inbox.mkdir()

    def deliver(self, *files: list[dict]):
        """Add files, and run the stream with one file per batch."""
        for rows in files:
            name = f"{len(list(self.inbox.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(self.table, rows), self.inbox / name)
        return self.job(self.spark, self.source, files_per_batch=1, output=self.output)


@pytest.mark.parametrize("job", STREAMS)
def test_shuffled_batches_and_a_crash_end_in_the_right_result(
    spark, tmp_path, monkeypatch, job
):
    tables = generate_edge_case_tables(seed=2)
    feed = StreamingWarehouse(spark, tmp_path, job, **tables)
    rows = tables[feed.table]
    random.Random(3).shuffle(rows)

    feed.deliver(rows[0::3], rows[1::3])
    fail_once(
        monkeypatch, PartitionedTable, STREAMS[job][1], OSError("power cut"), after=True
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        feed.deliver(rows[2::3])
    assert_matches_sql(
        feed.deliver(), feed.source, get_sql_path(job).read_text(encoding="utf-8")
    )

    written = list_data_files(feed.output)
    feed.deliver()
    assert list_data_files(feed.output) == written


def test_a_line_that_moves_to_another_month_is_taken_back_despite_a_crash(
    spark, tmp_path, monkeypatch
):
    feed = StreamingWarehouse(spark, tmp_path, stream_daily_brand_sales)
    feed.deliver([make_sale(dt="2021-03-31", at="2021-01-10")])
    fail_once(monkeypatch, PartitionedTable, "append", OSError(), after=True)
    with pytest.raises(StreamingQueryException):
        feed.deliver([make_sale(at="2021-02-10")])
    assert_rows(feed.deliver().select("stat_date"), [(date(2021, 2, 10),)])


def test_a_resent_event_is_dropped_but_an_earlier_arrival_replaces_it(spark, tmp_path):
    def arriving(day: int) -> list[dict]:
        event = {"event_id": 1, "src": "goods", "event_time": datetime(2021, 1, 5)}
        return [event | {"dt": f"2021-01-0{day}"}]

    feed = StreamingWarehouse(spark, tmp_path, stream_event_ingest)
    feed.deliver(arriving(6))
    written = list_data_files(feed.output)
    assert_rows(feed.deliver(arriving(7)), [("goods", date(2021, 1, 5), 1, 1, 0)])
    assert list_data_files(feed.output) == written
    assert_rows(feed.deliver(arriving(4)), [("goods", None, 1, 0, 0)])


@pytest.mark.parametrize("job", STREAMS)
def test_a_small_batch_reads_and_writes_only_its_own_part(
    spark, tmp_path, monkeypatch, job
):
    def spy(run, name, stream, sink):
        with monkeypatch.context() as during_the_stream:
            during_the_stream.setattr(PartitionedTable, "read", noting_read)
            catch_up(run, name, stream, sink)

    def noting_read(table, partitions=None, read=PartitionedTable.read):
        rows = read(table, partitions)
        opened.update(map(Path, rows.inputFiles()))
        return rows

    monkeypatch.setattr(upserts, "IDS_PER_RANGE", 100)
    feed = StreamingWarehouse(
        spark, tmp_path, job, brand_dim=[{"brand_id": 1, "dt": "2021-04-14"}]
    )
    brand = {"brand_id": "1" if feed.table == "track_events" else 1}
    feed.deliver([make_record(month, **brand) for month in range(1, 13)])
    before = list_data_files(feed.output)
    opened = set()
    monkeypatch.setattr(f"{job.__module__}.catch_up", spy)
    feed.deliver(
        [
            make_record(
                7, dt="2021-12-31", event_id=701, user_id=2, change_type=5, **brand
            )
        ]
    )

    written = before ^ list_data_files(feed.output)
    touched = {file.parent.name.partition("=")[2][:7] for file in opened | written}
    assert written and touched <= {"7", "2021-07"}


def test_a_resent_snapshot_touches_only_the_index_yet_overrules_older_versions(
    spark, tmp_path
):
    feed = StreamingWarehouse(spark, tmp_path, stream_daily_brand_sales)
    feed.deliver([make_sale(dt="2021-04-01")])
    before = list_data_files(feed.output)
    feed.deliver([make_sale(dt="2021-04-03")])
    sales = feed.deliver([make_sale(dt="2021-04-02", gmv=99)])
    assert sales.first().gmv == 10
    assert {file.parts[-3] for file in before ^ list_data_files(feed.output)} == {
        "order_line_ids"
    }


def test_deltas_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_DELTAS", 3)
    feed = StreamingWarehouse(spark, tmp_path, stream_seller_current)
    days = (
        [{"id_code": 1, "dt": f"2021-04-0{day}", "member_level": day % 3}]
        for day in (2, 3, 1)
    )
    members = feed.deliver(*days).select(
        "member_level", "first_dt", "last_dt", "top_level"
    )
    assert_rows(members, [(0, "2021-04-01", "2021-04-03", 2)])
    assert len(list_data_files(feed.output)) == 1


def test_events_wait_for_a_late_brand_snapshot(spark, tmp_path):
    feed = StreamingWarehouse(spark, tmp_path, stream_hourly_uv)
    assert feed.deliver([make_record(1, brand_id="4")]).isEmpty()
    brands = make_arrow_table("brand_dim", [{"brand_id": 4, "dt": "2021-04-14"}])
    pq.write_table(brands, f"{feed.source}/brand_dim.parquet")
    assert_rows(feed.deliver().select("brand_id", "uv"), [(0, 1), (4, 1)])
