"""The batch lifecycle of a store, from empty: ingest, refuse, cache, delete, snapshot."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from centrewatch.operators import store as store_ops
from centrewatch.plans import store
from centrewatch.schema import TABLE_SCHEMAS
from centrewatch.sources.tables import read_table

HEADERS = ["OperatorID", "Date", "State", "Pincode", "Adult_Enrolment", "Child_Enrolment", "Bio_Update", "Demo_Update"]


def report(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{h} string" for h in HEADERS))


# Made-up report lines for the test; the last one has an impossible date on purpose.
GOOD = [
    ("OP001", "2024-01-15", "Maharashtra", "400001", "150", "45", "20", "10"),
    ("OP002", "2024-01-15", "Maharashtra", "400002", "12.7", "-5", "abc", None),
    ("OP003", "2024-1-16", "Goa", "403001", "1e2", "0", "60", "0"),
    ("OP004", "2024-02-30", "Goa", "403001", "1", "1", "1", "1"),
]


def counts(spark, folder):
    return tuple(read_table(spark, folder, t).count() for t in ("operations", "batch_metadata", "audit_log", "anomaly_cache"))


def test_lifecycle(spark, scratch, monkeypatch):
    s = os.path.join(scratch, "store")
    for name in ("operations", "batch_metadata", "audit_log", "anomaly_cache"):
        os.makedirs(os.path.join(s, name))
    assert counts(spark, s) == (0, 0, 0, 0)

    out = store.ingest_batch(spark, s, report(spark, GOOD), "b1", "day1.csv").first()
    assert (out.batch_id, out.records_inserted) == ("b1", 3)
    assert counts(spark, s) == (3, 1, 1, 0)
    store.ingest_batch(spark, s, report(spark, GOOD), "b2")
    assert counts(spark, s) == (6, 2, 2, 0)
    facts = read_table(spark, s, "operations")
    assert sorted(r.id for r in facts.collect()) == [1, 2, 3, 4, 5, 6]
    row = facts.filter((F.col("operator_id") == "OP002") & (F.col("upload_batch_id") == "b1")).first()
    assert (row.enrol_adult, row.enrol_child, row.bio_update, row.demo_update) == (12, 0, 0, 0)

    with pytest.raises(ValueError, match="already completed"):
        store.ingest_batch(spark, s, report(spark, GOOD), "b1")
    with pytest.raises(ValueError, match="No valid records"):
        store.ingest_batch(spark, s, report(spark, [GOOD[3]]), "b9")
    with pytest.raises(ValueError, match="empty"):
        store.ingest_batch(spark, s, report(spark, []), "b9")
    assert counts(spark, s) == (6, 2, 2, 0)

    scores = read_table(spark, s, "operations").select(
        F.col("id").alias("operation_id"), F.lit(80.0).alias("risk_score"), F.lit("High").alias("risk_level"),
        F.lit(1.0).alias("deviation_score"), F.lit(False).alias("is_ghost_pattern"),
    )
    v1 = os.path.join(scratch, "v1")
    assert store.upsert_scores(spark, s, scores, v1).count() == 6
    stray = scores.limit(1).withColumn("operation_id", F.lit(999).cast("bigint"))
    v1b = os.path.join(scratch, "v1b")
    for name in ("operations", "batch_metadata", "audit_log"):
        read_table(spark, s, name).write.parquet(os.path.join(v1b, name))
    read_table(spark, v1, "anomaly_cache").write.parquet(os.path.join(v1b, "anomaly_cache"))
    v2 = os.path.join(scratch, "v2")
    assert store.upsert_scores(spark, v1b, scores.unionByName(stray), v2).count() == 6
    for name in ("operations", "batch_metadata", "audit_log"):
        read_table(spark, s, name).write.parquet(os.path.join(v2, name))
    assert counts(spark, v2) == (6, 2, 2, 6)

    v3 = os.path.join(scratch, "v3")
    gone = store.delete_batch(spark, v2, "b2", v3).first()
    assert (gone.batch_id, gone.deleted_records) == ("b2", 3)
    assert counts(spark, v3) == (3, 1, 3, 3)
    log = read_table(spark, v3, "audit_log").orderBy("id").collect()[-1]
    assert (log.action, log.details) == ("DELETE_BATCH", "Deleted batch b2: 3 records")

    v4 = os.path.join(scratch, "v4")
    assert store.delete_batch(spark, v3, "nope", v4).first().deleted_records == 0
    assert counts(spark, v4) == (3, 1, 4, 3)

    def failing(rows, out_dir):
        raise OSError("disk full")  # made up for the test: a write that fails

    monkeypatch.setattr(store, "_append_facts", failing)
    with pytest.raises(OSError):
        store.ingest_batch(spark, v4, report(spark, GOOD[:1]), "b3")
    monkeypatch.undo()
    ledger = {r.batch_id: (r.status, r.record_count, r.error_message) for r in read_table(spark, v4, "batch_metadata").collect()}
    assert ledger["b3"] == ("failed", 0, "disk full")
    assert counts(spark, v4) == (3, 2, 4, 3)

    store.ingest_batch(spark, v4, report(spark, GOOD[:1]), "b4")
    assert counts(spark, v4) == (4, 3, 5, 3)
    assert read_table(spark, v4, "operations").filter(F.col("upload_batch_id") == "b4").first().id == 7

    snap = os.path.join(scratch, "snapshot")
    copied = {r.table_name: r.rows for r in store.snapshot_store(spark, v4, snap).collect()}
    assert copied == dict(zip(("operations", "batch_metadata", "audit_log", "anomaly_cache"), (4, 3, 5, 3)))
    assert counts(spark, snap) == (4, 3, 5, 3)


def test_csv_reports_enter_a_store_of_single_files(spark, sf0001, scratch):
    s = os.path.join(scratch, "store")
    for name in ("operations", "batch_metadata", "audit_log", "anomaly_cache"):
        read_table(spark, sf0001, name).write.parquet(os.path.join(s, f"{name}.parquet"))
    before = counts(spark, s)
    # Made-up reports for the test; columns in another order, a line break in a cell, then a missing operator.
    good, bad, short = (os.path.join(scratch, f"{name}.csv") for name in ("good", "bad", "short"))
    header = "Date,OperatorID,State,Pincode,Adult_Enrolment,Child_Enrolment,Bio_Update,Demo_Update,Remarks\n"
    for path, text in ((good, header + '2024-03-01,OPX,Goa,403001,5,4,3,2,"a\nb"\n2024-03-02,OPY,Goa,403001,1,1,1,1,\n'),
                       (bad, header + "2024-03-01,,Goa,403001,5,4,3,2,\n"), (short, "Date,State\n2024-03-01,Goa\n")):
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(text)
    assert store.ingest_csv_report(spark, s, good, "csv1").first().records_inserted == 2
    assert counts(spark, s) == (before[0] + 2, before[1] + 1, before[2] + 1, before[3])
    found = store.fetch_operations(spark, s, operator_id="OPX").collect()
    assert [(r.enrol_adult, r.enrol_child, r.bio_update, r.demo_update) for r in found] == [(5, 4, 3, 2)]
    for path, reason in ((bad, "OperatorID"), (short, "OperatorID")):
        with pytest.raises(ValueError, match=reason):
            store.ingest_csv_report(spark, s, path, "csv2")
    v2 = os.path.join(scratch, "v2")
    assert store.delete_batch(spark, s, "csv1", v2).first().deleted_records == 2
    assert store.fetch_operations(spark, v2, operator_id="OPX").isEmpty()
    assert read_table(spark, v2, "operations").count() == before[0]


def test_replaced_tables_are_read_and_appended_to(spark, sf0001, scratch):
    s = os.path.join(scratch, "store")
    for name in ("operations", "batch_metadata", "audit_log", "anomaly_cache"):
        read_table(spark, sf0001, name).write.parquet(os.path.join(s, f"{name}.parquet"))
    facts, batches, logged, _ = counts(spark, s)
    store.ingest_batch(spark, s, report(spark, GOOD), "b1")
    store.refresh_score_cache(spark, s, replace=True)
    assert counts(spark, s) == (facts + 3, batches + 1, logged + 1, facts + 3)

    # Without ``replace`` the store stays as it is.
    assert store.delete_batch(spark, s, "b1").first().deleted_records == 3
    assert counts(spark, s)[0] == facts + 3
    assert store.delete_batch(spark, s, "b1", replace=True).first().deleted_records == 3
    assert counts(spark, s) == (facts, batches, logged + 2, facts)
    assert store.fetch_operations(spark, s, operator_id="OP002").where("upload_batch_id = 'b1'").isEmpty()

    store.ingest_batch(spark, s, report(spark, GOOD[:1]), "b2")
    assert counts(spark, s) == (facts + 1, batches + 1, logged + 3, facts)
    assert read_table(spark, s, "operations").where("upload_batch_id = 'b2'").first().enrol_adult == 150
    one = store.refresh_score_cache(spark, s).limit(1).drop("calculated_at").withColumn("risk_score", F.lit(1.5))
    store.upsert_scores(spark, s, one, replace=True)
    assert read_table(spark, s, "anomaly_cache").where("risk_score = 1.5").count() == 1


def test_uploaded_files_enter_the_current_tables(spark, sf0001, scratch):
    from centrewatch.plans import uploads as upload_jobs

    s = os.path.join(scratch, "store")
    for name in ("operations", "batch_metadata", "audit_log", "anomaly_cache", "upload_files", "report_lines"):
        read_table(spark, sf0001, name).write.parquet(os.path.join(s, f"{name}.parquet"))
    store.delete_batch(spark, s, replace=True)
    before = counts(spark, s)
    done = [r for r in upload_jobs.ingest_report_files(spark, s, s).collect() if r.outcome == "completed"]
    after = (before[0] + sum(r.records_inserted for r in done), before[1] + len(done), before[2] + len(done), before[3])
    assert done and counts(spark, s) == after
    assert not any(r.outcome == "completed" for r in upload_jobs.ingest_report_files(spark, s, s).collect())
    assert counts(spark, s) == after


def test_a_failed_export_leaves_the_earlier_one(spark, sf0001, scratch, monkeypatch):
    out = os.path.join(scratch, "export")
    rows = store.export_scored_operations(spark, sf0001, out).count()
    fail = F.raise_error(F.lit("made up for the test: an export that stops")).cast("string")
    real = store.scoring.issue_tags
    monkeypatch.setattr(store.scoring, "issue_tags", lambda *args: real(*args).withColumn("issues", fail))
    with pytest.raises(Exception, match="an export that stops"):
        store.export_scored_operations(spark, sf0001, out)
    monkeypatch.undo()
    assert read_table(spark, out, "scored_operations").count() == rows > 0
    assert store.export_scored_operations(spark, sf0001, out).count() == rows
    assert read_table(spark, out, "scored_operations").count() == rows


def test_reconciliations_on_small_store(spark):
    import datetime as dt

    ops = spark.createDataFrame(
        [(1, "a", "1", "S", dt.date(2024, 1, 1), 1, 1, 1, 1, "b1", None),
         (2, "a", "1", "S", dt.date(2024, 1, 1), 1, 1, 1, 1, "b1", None),
         (3, "a", "1", "S", dt.date(2024, 1, 1), 1, 1, 1, 1, "b2", None),
         (4, "c", "2", "T", dt.date(2024, 1, 2), 2, 2, 2, 2, "b3", None)],
        TABLE_SCHEMAS["operations"],
    )
    ledger = spark.createDataFrame(
        [("b1", None, 2, None, "completed", None), ("b2", None, 5, None, "completed", None),
         ("b4", None, 0, None, "failed", "x")],
        TABLE_SCHEMAS["batch_metadata"],
    )
    got = {r.batch_id: (r.status, r.recorded, r.stored, r.verdict) for r in store_ops.batch_reconciliation(ledger, ops).collect()}
    assert got == {"b1": ("completed", 2, 2, "ok"), "b2": ("completed", 5, 1, "mismatch"),
                   "b3": (None, None, 1, "no_ledger"), "b4": ("failed", 0, 0, "ok")}
    dup = store_ops.duplicate_fact_rows(ops).collect()
    assert [(r.copies, r.batches, r.first_id, r.ids) for r in dup] == [(3, 2, 1, [1, 2, 3])]


def test_ingest_report_files_steps_and_rerun(spark, sf0001, scratch):
    from centrewatch.plans import uploads as upload_jobs

    out = os.path.join(scratch, "ingest")
    outcomes = {r.file_id: r for r in upload_jobs.ingest_report_files(spark, sf0001, out).collect()}
    done = {f for f, r in outcomes.items() if r.outcome == "completed"}
    assert done and any(r.outcome == "invalid" for r in outcomes.values())

    facts = spark.read.parquet(os.path.join(out, "operations"))
    stored_max = read_table(spark, sf0001, "operations").agg(F.max("id")).first()[0]
    assert facts.select("id").distinct().count() == facts.count()
    assert facts.agg(F.min("id")).first()[0] > stored_max
    assert facts.count() == sum(outcomes[f].records_inserted for f in done)
    assert facts.select("ingest_run").distinct().count() == 1

    ledger = spark.read.parquet(os.path.join(out, "batch_metadata"))
    assert ledger.count() == len(done)
    assert {r.batch_id for r in ledger.collect()} == {outcomes[f].batch_id for f in done}
    audit = spark.read.parquet(os.path.join(out, "audit_log")).collect()
    assert len(audit) == len(done) and all(r.action == "INSERT_BATCH" for r in audit)
    assert {r.details for r in audit} == {f"Batch {outcomes[f].batch_id}: {outcomes[f].records_inserted} records" for f in done}
    quarantined = {r.file_id for r in spark.read.parquet(os.path.join(out, "quarantine", "files")).collect()}
    assert quarantined == set(outcomes) - done

    again = {r.file_id: r for r in upload_jobs.ingest_report_files(spark, sf0001, out).collect()}
    assert all(again[f].outcome == "refused" and again[f].message == "Batch id already completed" for f in done)
    assert spark.read.parquet(os.path.join(out, "operations")).count() == facts.count()
    assert spark.read.parquet(os.path.join(out, "batch_metadata")).count() == len(done)


def test_cached_scores_come_highest_first(spark):
    facts = spark.createDataFrame([(i, f"OP{i}") for i in range(1, 6)], "id long, operator_id string")
    cache = spark.createDataFrame(
        [(1, 70.0), (2, 95.0), (3, 69.9), (4, 95.0), (9, 99.0), (5, None)], "operation_id long, risk_score double"
    ).selectExpr("*", "'High' risk_level", "1D deviation_score", "false is_ghost_pattern", "current_timestamp() calculated_at")
    found = store_ops.cached_anomalies(facts, cache).collect()
    assert [(r["id"], r["operator_id"], r["risk_score"]) for r in found] == [(2, "OP2", 95.0), (4, "OP4", 95.0), (1, "OP1", 70.0)]


def test_listings_are_in_order(spark, sf0001):
    facts = read_table(spark, sf0001, "operations").toPandas()
    order = lambda rows: sorted(rows, key=lambda r: (r.date, r.state.encode(), r.id))
    everything = order(facts.itertuples())
    middle = everything[len(everything) // 2]
    got = store.fetch_operations(spark, sf0001, limit=25).collect()
    assert [r.id for r in got] == [r.id for r in everything[:25]]
    bounded = store.fetch_operations(spark, sf0001, str(middle.date), middle.date, state=middle.state, operator_id="").collect()
    assert [r.id for r in bounded] == [r.id for r in everything if r.date == middle.date and r.state == middle.state]
    uploads = [r.upload_timestamp for r in store.list_batches(spark, sf0001).collect()]
    dated = [t for t in uploads if t is not None]
    assert dated == sorted(dated, reverse=True) and uploads[:len(dated)] == dated
