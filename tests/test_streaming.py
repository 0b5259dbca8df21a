"""Streaming jobs end equal to their batch counterparts, across many micro-batches and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from centrewatch.operators import cleaning, ingest, rolling, scoring, uploads
from centrewatch.sources.tables import read_table
from centrewatch.plans import dashboard
from centrewatch.streaming import alerts, dashboard as stream_dashboard, uploads as stream_uploads
from centrewatch.streaming.common import latest_version, write_version
from tests.compare import first_difference, spark_rows


def stage(df, folder, chunk_col, chunks):
    """Write rows as ``chunks`` files in arrival order (by ``chunk_col``)."""
    keyed = df.withColumn("_key", F.col(chunk_col).cast("double"))
    bounds = keyed.approxQuantile("_key", [i / chunks for i in range(1, chunks)], 0.0) if chunks > 1 else []
    edges = [None, *bounds, None]
    paths = []
    for i in range(chunks):
        part = keyed
        if edges[i] is not None:
            part = part.filter(F.col("_key") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("_key") <= edges[i + 1])
        part = part.drop("_key")
        path = os.path.join(folder, f"chunk-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def same(a, b):
    ra, rb = spark_rows(a), spark_rows(b)
    only_a, only_b = first_difference(ra, rb)
    assert len(ra) == len(rb) and not only_a and not only_b, (only_a, only_b)


def test_file_validation_over_many_batches(spark, sf0001, scratch):
    folder = os.path.join(scratch, "in")
    files = spark.read.parquet(f"{sf0001}/upload_files.parquet").withColumn("_t", F.col("uploaded_at").cast("double"))
    lines = spark.read.parquet(f"{sf0001}/report_lines.parquet").withColumn("_t", F.col("received_at").cast("double"))
    stage(files, os.path.join(folder, "files"), "_t", 3)
    stage(lines, os.path.join(folder, "lines"), "_t", 3)
    got = stream_uploads.run_file_validation(
        spark, os.path.join(folder, "files", "*"), os.path.join(folder, "lines", "*"), os.path.join(scratch, "out"),
        max_files=1,
    )
    want = uploads.validate_files(read_table(spark, sf0001, "upload_files"), read_table(spark, sf0001, "report_lines"))
    same(got, want.select("file_id", "is_valid", "message"))


def test_line_ingest_survives_a_restart(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/report_lines.parquet")
    redelivered = lines.unionByName(lines.limit(50))
    timed = redelivered.withColumn("_t", F.col("received_at").cast("double"))
    first = os.path.join(scratch, "first")
    second = os.path.join(scratch, "second")
    half = timed.approxQuantile("_t", [0.5], 0.0)[0]
    stage(timed.filter(F.col("_t") <= half).drop("_t"), first, "received_at", 1)
    stage(timed.filter(F.col("_t") > half).drop("_t"), second, "received_at", 2)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out = os.path.join(scratch, "out")
    os.symlink(os.path.join(first, "chunk-000"), os.path.join(landing, "a"))
    stream_uploads.run_line_ingest(spark, sf0001, os.path.join(landing, "*"), out, max_files=1)
    os.symlink(os.path.join(second, "chunk-000"), os.path.join(landing, "b"))
    os.symlink(os.path.join(second, "chunk-001"), os.path.join(landing, "c"))
    got = stream_uploads.run_line_ingest(spark, sf0001, os.path.join(landing, "*"), out, max_files=1)

    outcomes = ingest.ingest_outcomes(
        read_table(spark, sf0001, "upload_files"), lines, read_table(spark, sf0001, "batch_metadata")
    ).filter(F.col("outcome") == "completed")
    want = cleaning.ingest_clean_lines(lines).join(
        outcomes.select("file_id", F.col("batch_id").alias("upload_batch_id")), "file_id"
    )
    same(got, want.select(*got.columns))
    ids = read_table(spark, out, "operations").select("id")
    assert ids.distinct().count() == ids.count()

    volume = stream_uploads.run_daily_volume(spark, sf0001, os.path.join(landing, "*"), out)
    expected = want.groupBy("date").agg(
        F.sum("bio_update").cast("bigint").alias("bio_update"), F.sum("enrol_adult").cast("bigint").alias("enrol_adult")
    )
    same(volume, expected)
    # Running again without new lines counts nothing twice.
    same(stream_uploads.run_daily_volume(spark, sf0001, os.path.join(landing, "*"), out), expected)


def test_daily_volume_loses_files_that_late_lines_make_invalid(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/report_lines.parquet")
    landing, out = os.path.join(scratch, "volume"), os.path.join(scratch, "volume_out")
    lines.coalesce(1).write.parquet(os.path.join(landing, "a"))
    before = stream_uploads.run_daily_volume(spark, sf0001, os.path.join(landing, "*"), out).agg(F.sum("enrol_adult")).first()[0]
    stored = read_table(spark, out, "operations").groupBy("file_id").agg(F.sum("enrol_adult").alias("n"))
    file_id, n = stored.orderBy(F.desc("n")).first()
    # Made up for the test: a line without a state makes its file invalid.
    bad = lines.filter(F.col("file_id") == file_id).limit(1).withColumns({"line_no": F.lit(10**6).cast("bigint"), "State": F.lit(None).cast("string")})
    bad.coalesce(1).write.parquet(os.path.join(landing, "b"))
    after = stream_uploads.run_daily_volume(spark, sf0001, os.path.join(landing, "*"), out).agg(F.sum("enrol_adult")).first()[0]
    assert n > 0 and after == before - n


@pytest.fixture(scope="module")
def fact_chunks(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("facts"))
    facts = spark.read.parquet(f"{sf001}/operations.parquet").withColumn("_t", F.col("created_at").cast("double"))
    stage(facts, folder, "_t", 4)
    return os.path.join(folder, "*")


def test_spike_alerts_follow_late_rows(spark, sf001, fact_chunks, scratch):
    got = alerts.run_spike_alerts(spark, fact_chunks, os.path.join(scratch, "spikes"), window=14, max_files=1)
    view = scoring.analysis_view(read_table(spark, sf001, "operations"))
    want = rolling.detect_spikes(view, window=14).select(*alerts.SPIKE_ALERT_COLUMNS)
    assert want.count() > 0
    same(got, want)


def test_risk_alerts_settle_on_final_baselines(spark, sf001, fact_chunks, scratch):
    got = alerts.run_risk_alerts(spark, fact_chunks, os.path.join(scratch, "risk"), max_files=1)
    scored = scoring.issue_tags(scoring.score_operations(read_table(spark, sf001, "operations")))
    want = scored.filter(F.col("risk_score") > 70).select(*alerts.RISK_ALERT_COLUMNS)
    same(got, want)


def test_retried_micro_batch_stores_nothing_twice(spark, sf0001, scratch):
    import datetime as dt

    lines = spark.read.parquet(f"{sf0001}/report_lines.parquet")
    out = os.path.join(scratch, "retry")
    job = stream_uploads.LineIngest(spark, sf0001, out, dt.timedelta(days=1))
    job.on_batch(lines, 0)
    first = job.stored().count()
    job.on_batch(lines, 0)
    assert job.stored().count() == first
    job.finish()
    stored = job.stored()
    assert stored.select("file_id", "line_no").distinct().count() == stored.count()
    assert stored.select("id").distinct().count() == stored.count()
    judged = read_table(spark, out, "judged")
    assert judged.select("file_id").distinct().count() == judged.count()


def test_lines_that_arrive_after_a_run_join_their_file(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/report_lines.parquet")
    landing, out = os.path.join(scratch, "late"), os.path.join(scratch, "late_out")
    # Every file is split over the two runs.
    lines.filter("line_no % 2 = 1").coalesce(1).write.parquet(os.path.join(landing, "a"))
    stream_uploads.run_line_ingest(spark, sf0001, os.path.join(landing, "*"), out)
    lines.filter("line_no % 2 = 0").coalesce(1).write.parquet(os.path.join(landing, "b"))
    got = stream_uploads.run_line_ingest(spark, sf0001, os.path.join(landing, "*"), out)
    same(got, stream_uploads.stream_ingest_report_lines(spark, sf0001))


def test_a_result_version_may_be_empty(spark, scratch):
    write_version(spark.range(2), f"{scratch}/versions", 0)
    write_version(spark.range(0), f"{scratch}/versions", 1)
    assert latest_version(spark, f"{scratch}/versions").count() == 0
    assert latest_version(spark, f"{scratch}/versions", before=1).count() == 2


def test_a_withdrawn_alert_disappears(spark, sf0001, scratch):
    import datetime as dt

    schema = read_table(spark, sf0001, "operations").schema
    landing, out = os.path.join(scratch, "facts"), os.path.join(scratch, "alerts")

    def land(name, rows, pincode="110001"):
        values = {"operator_id": "OP1", "pincode": pincode, "state": "Goa", "enrol_child": 0, "demo_update": 0,
                  "upload_batch_id": "b", "created_at": dt.datetime(2025, 3, 1)}
        filled = [values | {"id": i, "bio_update": n, "enrol_adult": n, "date": dt.date(2025, 1, 1 + day)} for i, n, day in rows]
        spark.createDataFrame([tuple(r[f.name] for f in schema) for r in filled], schema).coalesce(1).write.parquet(os.path.join(landing, name))

    land("a", [(i, 900 if i == 19 else 10 + i % 2, i) for i in range(20)])
    assert alerts.run_spike_alerts(spark, os.path.join(landing, "*"), out, window=14).count() == 1
    # Late rows make the outlier an ordinary value.
    land("b", [(100 + i, 880 + i, 18) for i in range(30)])
    assert alerts.run_spike_alerts(spark, os.path.join(landing, "*"), out, window=14).filter("id = 19").count() == 0
    # And stays away when rows of another postal code follow.
    values = [(900 + i, 10 + i % 2, i) for i in range(5)]
    land("c", values, pincode="560001")
    assert alerts.run_spike_alerts(spark, os.path.join(landing, "*"), out, window=14).filter("id = 19").count() == 0


def test_headlines_follow_facts_in_any_order(spark, sf001, fact_chunks, scratch):
    out = os.path.join(scratch, "headlines")
    landing = os.path.join(scratch, "arriving")
    chunks = sorted(os.listdir(fact_chunks[:-1]))
    os.makedirs(landing)
    # The newest facts come first, and one chunk is delivered again after a restart.
    for i, chunk in enumerate([chunks[3], chunks[0]]):
        os.symlink(os.path.join(fact_chunks[:-1], chunk), os.path.join(landing, str(i)))
    first = stream_dashboard.run_dashboard(spark, os.path.join(landing, "*"), out, window=14, max_files=1).first()
    read_table(spark, fact_chunks[:-2], chunks[0]).write.parquet(os.path.join(landing, "2"))
    for i, chunk in enumerate([chunks[2], chunks[1]]):
        os.symlink(os.path.join(fact_chunks[:-1], chunk), os.path.join(landing, str(3 + i)))
    got = stream_dashboard.run_dashboard(spark, os.path.join(landing, "*"), out, window=14)
    want = dashboard.dashboard_refresh(spark, sf001, window=14)
    assert want.first()["spike_rows"] > 0 and 0 < first["total_rows"] < want.first()["total_rows"]
    same(got, want)


def test_headlines_without_a_surge_equal_the_dashboard(spark, sf0001, scratch):
    got = stream_dashboard.stream_dashboard_refresh(spark, sf0001, f"{scratch}/quiet")
    same(got, dashboard.dashboard_refresh(spark, sf0001))
    assert got.first()["spike_rows"] == 0


def test_headlines_of_no_facts_are_zero(spark, sf0001, scratch):
    read_table(spark, sf0001, "operations").limit(0).write.parquet(f"{scratch}/none/a")
    assert tuple(stream_dashboard.run_dashboard(spark, f"{scratch}/none/*", f"{scratch}/out").first()) == (0, 0, 0, 0)
