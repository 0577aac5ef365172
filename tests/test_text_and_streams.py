"""Text round trips and exactly-once stream jobs across a stop and restart."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from reelfit.streaming import jobs


def _stage(spark, rows, landing, name):
    schema = "line_id bigint, path string, line_no bigint, value string, crawled_at timestamp, loaded_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/{name}")
    time.sleep(0.05)


def test_ingest_stream_survives_restart_and_redelivery(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    t0 = dt.datetime(2024, 3, 1, 10)
    # Made-up rating lines; line 2 is delivered twice in the first file and again later.
    first = [
        (1, "a.txt", 1, "7.1 7 7 7", t0 - dt.timedelta(days=3), t0),
        (2, "a.txt", 2, "junk", None, t0),
        (2, "a.txt", 2, "junk", None, t0),
        (3, "a.txt", 3, "6.5 6 6 6", t0, t0 + dt.timedelta(hours=2)),
    ]
    second = [
        (4, "b.txt", 1, "8.0 8 8 8", t0, t0 + dt.timedelta(days=1)),
        (2, "a.txt", 2, "junk", None, t0),
        (1, "a.txt", 1, "7.1 7 7 7", t0 - dt.timedelta(days=3), t0),
    ]
    _stage(spark, first, landing, "f1")
    schema = spark.read.parquet(f"{landing}/f1").schema
    for batch_rows, name in ((None, None), (second, "f2")):
        if batch_rows:
            _stage(spark, batch_rows, landing, name)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*/*.parquet")
        q = jobs.start_rating_ingest(stream, out, ck)
        q.awaitTermination()
    points = sorted(r["line_id"] for r in jobs.read_rating_points(spark, out).collect())
    rejected = sorted((r["line_id"], r["reason"]) for r in jobs.read_quarantine(spark, out).collect())
    assert points == [1, 3, 4]
    assert rejected == [(2, "too_few_tokens")]

    # A second job over the same arrivals counts each line_id once per load hour.
    stream = spark.readStream.schema(schema).parquet(f"{landing}/*/*.parquet")
    q = jobs.start_load_counts(stream, f"{scratch}/counts", f"{scratch}/ck2")
    q.awaitTermination()
    counts = {r["window_start"]: (r["n_lines"], r["n_valid"], r["n_invalid"]) for r in jobs.read_load_counts(spark, f"{scratch}/counts").collect()}
    assert counts[t0] == (2, 1, 1)
    assert sum(v[0] for v in counts.values()) == 4



def test_vector_stream_resumes_after_a_stop(spark, scratch):
    from datetime import datetime

    from reelfit.operators import parsing

    schema = "line_id long, path string, line_no long, value string, loaded_at timestamp"
    texts = ["1.5,0.1 0.2", "no comma", "-2,3", "1.5,0.1 0.2", "4,1 2 x", f"0.5,{' '.join(['1.25'] * 300)}"]
    rows = [(i, "v", i, text, datetime(2024, 3, 1 + i)) for i, text in enumerate(texts)]
    # The second delivery repeats rows of the first, and one of them comes late.
    for name, part in (("a", rows[1:4]), ("b", rows[2:]), ("c", rows[:2])):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{scratch}/in/{name}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*/*.parquet")
        jobs.start_vector_ingest(stream, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    lines = spark.createDataFrame(rows, schema)
    columns = jobs.read_vector_points(spark, f"{scratch}/out").columns
    batch = parsing.classify_vector_lines(lines).where("reason is null").select(*columns)
    assert sorted(jobs.read_vector_points(spark, f"{scratch}/out").collect()) == sorted(batch.collect())
    assert sorted(r["line_id"] for r in jobs.read_quarantine(spark, f"{scratch}/out").collect()) == [1, 4]


def files_of_one_batch(spark, scratch, text, start, table):
    """How many files a stream writes for 40 lines of each of 10 load dates that arrive together."""
    from datetime import datetime
    from pathlib import Path

    schema = "line_id long, path string, line_no long, value string, crawled_at timestamp, loaded_at timestamp"
    rows = [(i, "p", i, text, None, datetime(2024, 3, 1 + i % 10, 12)) for i in range(400)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in")
    start(spark.readStream.schema(schema).parquet(f"{scratch}/in"), f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out/{table}").select("line_id").distinct().count() == 400
    return len(list(Path(scratch, "out", table).rglob("*.parquet")))


def test_scored_batch_has_few_files(spark, scratch):
    start = lambda stream, out, progress: jobs.start_linear_scoring(stream, [1.0, 1.0, 1.0], out, progress)
    assert files_of_one_batch(spark, scratch, "1 2 3 4", start, "scored") <= 10 + 8


def test_ingested_rating_batch_has_few_files(spark, scratch):
    assert files_of_one_batch(spark, scratch, "1 2 3 4", jobs.start_rating_ingest, "points") <= 10 + 8


def test_arriving_rows_are_shuffled_once(spark, scratch):
    from plans import plan_text

    from reelfit.streaming.batches import unseen, write_batch

    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c")], "line_id bigint, value string")
    tables = [f"{scratch}/once-{name}" for name in ("points", "rejected")]
    for i, table in enumerate(tables):
        write_batch(rows.where(f"line_id = {i + 1}"), table, 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = unseen(rows, 1, tables)
        # One exchange for the rows, and one for the keys of each table.
        assert plan_text(fresh, "simple").count("Exchange") == 3
        assert [tuple(r) for r in fresh.collect()] == [(3, "c")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


LINE_SCHEMA = "line_id long, path string, line_no long, value string, crawled_at timestamp, loaded_at timestamp"


def run_deliveries(spark, scratch, deliveries, start, seen_by=lambda stream: stream):
    """Run a stream job over the deliveries, one micro-batch each."""
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        stream = spark.readStream.schema(LINE_SCHEMA).parquet(f"{scratch}/in/*")
        start(seen_by(stream), f"{scratch}/out", f"{scratch}/progress").awaitTermination()


@pytest.mark.parametrize("start", [jobs.start_rating_ingest, jobs.start_load_counts, jobs.start_crawl_lateness])
def test_arriving_rows_are_read_once(spark, scratch, start):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    day = dt.datetime(2024, 3, 1, 10)
    deliveries = [[(i, "p", i, "1 2 3 4", day, day) for i in ids] for ids in (range(10), range(5, 20), range(20, 25))]
    run_deliveries(spark, scratch, deliveries, start, lambda stream: stream.mapInArrow(count, LINE_SCHEMA))
    assert read.value == 10 + 15 + 5


def odd_deliveries():
    """Made-up lines: null ids, texts and times, one id with two texts, and ids that come again."""
    day, next_day = dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 2, 12)
    first = [
        (1, "p", 1, "1 2 3 4", day, next_day),
        (1, "p", 1, "1 2 3 4", day, next_day),
        (2, "p", 2, "5 6 7 8", day, day),
        (2, "p", 2, "junk", day, day),
        (3, "p", 3, None, None, day),
        (4, "p", 4, "1 1 1 1", day, None),
        (None, "p", 5, "2 2 2 2", day, day),
    ]
    again = [
        (1, "p", 1, "1 2 3 4", day, next_day),
        (2, "p", 2, "9 9 9 9", day, day),
        (3, "p", 3, None, None, day),
        (4, "p", 4, "1 1 1 1", day, None),
        (None, "p", 5, "2 2 2 2", day, day),
        (6, "p", 6, "", next_day, next_day),
    ]
    return first, again, again[:1]


def test_ingest_of_odd_lines(spark, scratch):
    run_deliveries(spark, scratch, odd_deliveries(), jobs.start_rating_ingest)
    points = [(r["line_id"], r["label"]) for r in jobs.read_rating_points(spark, f"{scratch}/out").collect()]
    # Lines without an id or a load time can't be recognised when they come again.
    assert sorted(points, key=str) == [(1, 1.0), (2, 5.0), (4, 1.0), (4, 1.0), (None, 2.0), (None, 2.0)]
    rejected = [tuple(r) for r in jobs.read_quarantine(spark, f"{scratch}/out").select("line_id", "value", "reason").collect()]
    assert sorted(rejected) == [(2, "junk", "too_few_tokens"), (3, None, "null"), (6, "", "blank")]


def test_load_counts_of_odd_lines(spark, scratch):
    run_deliveries(spark, scratch, odd_deliveries(), jobs.start_load_counts)
    counts = {r["window_start"]: tuple(r)[1:] for r in jobs.read_load_counts(spark, f"{scratch}/out").collect()}
    assert counts == {dt.datetime(2024, 3, 1, 10): (5, 3, 2), dt.datetime(2024, 3, 2, 12): (2, 1, 1), None: (2, 2, 0)}


def test_lateness_of_odd_lines(spark, scratch):
    run_deliveries(spark, scratch, odd_deliveries(), jobs.start_crawl_lateness)
    days = {r["crawl_date"]: tuple(r)[1:] for r in jobs.read_crawl_lateness(spark, f"{scratch}/out").collect()}
    assert days == {dt.date(2024, 3, 1): (7, 1, 26.0), dt.date(2024, 3, 2): (1, 0, 0.0)}
