"""Test that streaming results match batch results regardless of arrival order, batching or restarts."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import messy_tables
from tests.comparison import assert_matches_sql, assert_rows_equal, plan_of
from tests.lines import line, write_parquet
from tillmart.operators.baskets import basket_pair_counts, product_pairs
from tillmart.plans import live, live_sql
from tillmart.schema import FEED_SCHEMA, RAW_SCHEMA
from tillmart.sources import uploads
from tillmart.streaming.baskets import ProductPairs
from tillmart.streaming.customers import CohortRetention
from tillmart.streaming.intake import CsvIngest, read_upload_stream
from tillmart.streaming.job import read_feed
from tillmart.streaming.returns import ReturnMatching
from tillmart.streaming.revenue import HourlyRevenue
from tillmart.streaming.state import drop_repeats, running_totals

# The last table each job writes per micro-batch. A failure there leaves a partially written batch.
FINAL_TABLES = {
    "stream_clean_feed": None,
    "stream_quality_monitor": "days",
    "stream_hourly_revenue": "hours",
    "stream_customer_metrics": "totals",
    "stream_cohort_retention": "months",
    "stream_segment_revenue": "days",
    "stream_return_risk_windows": "windows",
    "stream_return_matching": "matches",
    "stream_product_pairs": "members",
}
SENT_AT = datetime(2023, 1, 3, 9)


def uncommit_last_batch(state_dir) -> None:
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    for commits_dir in state_dir.glob("offsets/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink()


def feed_batch(spark, tmp_path, job, *rows):
    input_dir = tmp_path / "inbox"
    write_parquet(input_dir / f"{rows[0][0]}.parquet", list(rows), FEED_SCHEMA)
    return job.catch_up(read_feed(spark, str(input_dir)))


@pytest.mark.parametrize("name", FINAL_TABLES)
def test_matches_batch_with_out_of_order_data_and_restarts(
    spark, tmp_path, stopped_before_commit, name
):
    data_dir = tmp_path / "data"
    state_dir = tmp_path / "state"
    feed = messy_tables.invoice_feed()
    random.Random(name).shuffle(feed)
    write_parquet(
        data_dir / "invoice_lines.parquet", messy_tables.invoice_lines(), RAW_SCHEMA
    )

    def write_batch(batch):
        write_parquet(
            data_dir / "invoice_feed.parquet" / f"{batch}.parquet",
            feed[batch::3],
            FEED_SCHEMA,
        )

    def run_job():
        return getattr(live, name)(spark, str(data_dir), str(state_dir))

    write_batch(0)
    run_job()
    uncommit_last_batch(state_dir)
    write_batch(1)
    if FINAL_TABLES[name]:
        with stopped_before_commit(FINAL_TABLES[name]):
            run_job()
    write_batch(2)
    assert_matches_sql(
        run_job(), getattr(live_sql, f"{name.upper()}_SQL"), str(data_dir)
    )


def test_sales_over_one_day_late_or_undated_go_to_side_output_once(spark, tmp_path):
    job = HourlyRevenue(spark, f"{tmp_path}/state")
    on_time = (1, SENT_AT, *line(price="1"))
    late = (2, SENT_AT + timedelta(microseconds=1), *line())
    undated = (3, SENT_AT, *line(time=None))
    hourly_df = feed_batch(
        spark, tmp_path, job, on_time, late, late, undated, (4, SENT_AT, *line("C1"))
    )
    assert_rows_equal(hourly_df, [(datetime(2023, 1, 2, 9), "UK", 1, 1, 1)])
    assert_rows_equal(job.late_sales(), [late, undated])


def test_late_sale_reassigns_customer_and_removes_empty_cohort(
    spark, clean_of, tmp_path
):
    job = CohortRetention(spark, f"{tmp_path}/state")
    job.seed(clean_of([line(time="3/1/23 9:00")]))
    retention_df = feed_batch(
        spark, tmp_path, job, (1, SENT_AT, *line(time="1/1/23 9:00"))
    )
    cohort_months_df = retention_df.select("cohort_month_label", "cohort_month_number")
    assert_rows_equal(cohort_months_df, [("2023-01", 1), ("2023-01", 3)])


def test_stored_return_matches_late_arriving_sale_within_720_hour_window(
    spark, tmp_path
):
    job = ReturnMatching(spark, f"{tmp_path}/state")
    returns = [(n, SENT_AT, *line("C1", time=f"2/1/23 9:0{n}")) for n in (0, 1)]
    id_cols = ("return_line_id", "sale_line_id")
    assert_rows_equal(
        feed_batch(spark, tmp_path, job, *returns).select(*id_cols),
        [(0, None), (1, None)],
    )
    sale = (2, SENT_AT, *line(time="1/2/23 9:00"))
    assert_rows_equal(
        feed_batch(spark, tmp_path, job, sale).select(*id_cols), [(0, 2), (1, None)]
    )


def test_pair_count_compaction_preserves_ranking(spark, clean_of, tmp_path):
    job = ProductPairs(spark, f"{tmp_path}/state")
    feed = messy_tables.invoice_feed()
    job.counts.fold_after = 2
    for batch in range(2):
        feed_batch(spark, tmp_path, job, *feed[batch::2])
    job.counts.compact()
    for k in (5, 1000):
        assert_rows_equal(
            job.result(k),
            product_pairs(clean_of([row[2:] for row in feed]), k).collect(),
        )


@pytest.mark.parametrize("batches", [1, 3])
def test_large_invoice_pairs_are_stored_exactly_once(
    spark, clean_of, tmp_path, batches
):
    job = ProductPairs(spark, f"{tmp_path}/state")
    lines = [line(f"{size}", str(code)) for size in (2001, 15) for code in range(size)]
    feed = [(n, SENT_AT, *row) for n, row in enumerate(lines)]
    for batch in range(batches):
        feed_batch(spark, tmp_path, job, *feed[batch::batches])

    def get_count_and_checksum(df):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()

    assert get_count_and_checksum(job.pair_counts()) == get_count_and_checksum(
        basket_pair_counts(clean_of(lines))
    )
    assert (
        job.counts.written_by().groupBy().sum("together").first()[0]
        == 2001 * 1000 + 15 * 7
    )


def test_streaming_plans_have_no_python_or_arrow_operators(spark, messy):
    feed_df = read_feed(spark, f"{messy}/invoice_feed.parquet")
    totals_df = running_totals(feed_df, ["country"], {"price": F.sum}, "orders")
    for stream_df in (drop_repeats(feed_df), totals_df):
        assert "Arrow" not in plan_of(stream_df) and "Python" not in plan_of(stream_df)


def test_each_upload_is_ingested_exactly_once(spark, tmp_path, stopped_before_commit):
    input_dir = tmp_path / "inbox"
    state_dir = tmp_path / "state"
    rows = messy_tables.upload_lines()
    job = CsvIngest(spark, str(state_dir))
    messy_tables.write_upload_files(
        input_dir, [row for row in rows if row[0] == "plain.csv"]
    )
    with stopped_before_commit("quarantine"):
        job.catch_up(read_upload_stream(spark, str(input_dir)))
    messy_tables.write_upload_files(
        input_dir, [row for row in rows if row[0] != "plain.csv"]
    )
    report = job.catch_up(
        read_upload_stream(spark, str(input_dir), maxFilesPerTrigger=3)
    ).collect()

    batch_df = uploads.read_uploads(spark, str(input_dir))
    accepted = uploads.get_accepted_lines(batch_df).collect()
    rejected = uploads.get_rejected_lines(batch_df).collect()
    assert_rows_equal(job.raw.lines("file_name"), accepted)
    assert_rows_equal(job.quarantine.read(), rejected)
    for count_col, lines in {
        "loaded_rows": accepted,
        "rejected_rows": rejected,
    }.items():
        reported_counts = Counter({row.file_name: row[count_col] for row in report})
        assert reported_counts == Counter(row.file_name for row in lines)
