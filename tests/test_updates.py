"""Jobs that change a store in several steps: CSV uploads, the nightly run, purging repeated batches."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from centrewatch.operators import ingest
from centrewatch.operators.repeats import repeated_batches
from centrewatch.operators.store import CONTENT_COLUMNS
from centrewatch.plans import nightly, store, uploads
from centrewatch.schema import TABLE_SCHEMAS
from centrewatch.sources.tables import read_table
from tests.compare import spark_rows

# Made-up reports for the tests.
HEADER = "OperatorID,Date,State,Pincode,Adult_Enrolment,Child_Enrolment,Bio_Update,Demo_Update"
REORDERED = "Date,Remarks,OperatorID,State,Pincode,Adult_Enrolment,Bio_Update,Child_Enrolment,Demo_Update"
REPORTS = {
    "plain.csv": f"{HEADER}\nOP1,2025-01-02,Goa,007,12,3,NA,4\nOP1,2025-01-02,Goa,007,12,3,NA,4\nOP2,2025-1-3,Goa,403001,1,,5,9007199254740993.0\n",
    "quoted.csv": f'{REORDERED}\n2025-02-01,"two\nlines, one ""cell""","OP,3",Assam,781001,1,2,3,4\n2025-02-02,,OP4,"Jammu & Kashmir",180001,5,6,7,8\n',
    "empty.csv": "",
    "headed.csv": f"{HEADER}\n",
    "short.csv": "OperatorID,Date\nOP1,2025-01-01\n",
    "again.csv": f"{HEADER}\nOP9,2025-01-02,Goa,1,1,1,1,1\n",
}
STORED = [
    ("plain", "OP1", "007", "Goa", dt.date(2025, 1, 2), 12, 3, 0, 4),
    ("plain", "OP1", "007", "Goa", dt.date(2025, 1, 2), 12, 3, 0, 4),
    ("plain", "OP2", "403001", "Goa", dt.date(2025, 1, 3), 1, 0, 5, 9007199254740993),
    ("quoted", "OP,3", "781001", "Assam", dt.date(2025, 2, 1), 1, 3, 2, 4),
    ("quoted", "OP4", "180001", "Jammu & Kashmir", dt.date(2025, 2, 2), 5, 7, 6, 8),
]


@pytest.fixture()
def new_store(spark, scratch):
    folder = os.path.join(scratch, "store")
    for name in ("operations", "batch_metadata", "audit_log", "anomaly_cache"):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def csv_uploads(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(f"{folder}/day")
    rows = []
    for i, (name, text) in enumerate(REPORTS.items()):
        with open(f"{folder}/day/{name}", "w", newline="") as file:
            file.write(text)
        batch = "plain" if name == "again.csv" else name[:-4]
        rows.append((i, f"file://{folder}/day/{name}", batch, name, dt.datetime(2025, 3, 1, i)))
    paths = {r[0].rsplit("/", 1)[1]: r[0] for r in spark.read.format("binaryFile").load(f"{folder}/day").select("_metadata.file_path").collect()}
    rows = [(i, paths.get(name, path), batch, name, at) for i, path, batch, name, at in rows]
    return folder, spark.createDataFrame(rows, "file_id long, path string, batch_id string, file_name string, uploaded_at timestamp")


def _stop(*args, **kwargs):
    raise RuntimeError("stopped for the test")


def test_csv_files_become_batches(spark, new_store, csv_uploads):
    folder, known = csv_uploads
    added = uploads.ingest_csv_reports(spark, new_store, folder, known)
    assert sorted(map(tuple, added.collect())) == STORED
    ledger = read_table(spark, new_store, "batch_metadata").collect()
    assert sorted((r["batch_id"], r["record_count"], r["file_name"]) for r in ledger) == [("plain", 3, "plain.csv"), ("quoted", 2, "quoted.csv")]
    assert read_table(spark, new_store, "audit_log").count() == 2
    messages = {r["file_name"]: r["message"] for r in read_table(spark, new_store, "quarantine/files").collect()}
    assert messages == {
        "empty.csv": "Read error", "headed.csv": "Cannot insert empty DataFrame", "again.csv": "Batch id already used",
        "short.csv": "Missing columns: State, Pincode, Adult_Enrolment, Child_Enrolment, Bio_Update, Demo_Update"}
    assert uploads.ingest_csv_reports(spark, new_store, folder, known).count() == 0
    assert read_table(spark, new_store, "operations").count() == len(STORED)


def test_csv_ingest_after_a_stop_stores_nothing_twice(spark, new_store, csv_uploads, monkeypatch):
    folder, known = csv_uploads
    for step in ("new_fact_rows", "ledger_rows", "audit_rows"):
        with monkeypatch.context() as patched:
            patched.setattr(ingest, step, _stop)
            with pytest.raises(RuntimeError):
                uploads.ingest_csv_reports(spark, new_store, folder, known)
    uploads.ingest_csv_reports(spark, new_store, folder, known)
    facts = read_table(spark, new_store, "operations")
    assert sorted(map(tuple, facts.select("upload_batch_id", *STORED_COLUMNS).collect())) == STORED
    assert facts.select("id").distinct().count() == len(STORED)
    assert read_table(spark, new_store, "batch_metadata").count() == read_table(spark, new_store, "audit_log").count() == 2


STORED_COLUMNS = ("operator_id", "pincode", "state", "date", "enrol_adult", "enrol_child", "bio_update", "demo_update")


def test_nightly_run_can_stop_anywhere(spark, sf0001, scratch, monkeypatch):
    folder = os.path.join(scratch, "nightly")
    store.copy_store(spark, sf0001, folder)
    for name in ("upload_files", "report_lines"):
        read_table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
    before = read_table(spark, folder, "operations").count()
    inserted = uploads.ingest_report_files(spark, sf0001).agg(F.sum("records_inserted")).first()[0]
    for module, step in ((ingest, "ledger_rows"), (store, "refresh_score_cache")):
        with monkeypatch.context() as patched:
            patched.setattr(module, step, _stop)
            with pytest.raises(RuntimeError):
                nightly.nightly_store_update(spark, folder, replace=True)
    last = nightly.nightly_store_update(spark, folder, replace=True)
    assert last.agg(F.sum("rows")).first()[0] == before + inserted
    assert read_table(spark, folder, "anomaly_cache").select("operation_id").distinct().count() == before + inserted
    assert last.agg(F.sum("ingested_rows")).first()[0] == 0  # the stopped runs had stored them

    once = nightly.nightly_store_update(spark, sf0001)
    assert once.agg(F.sum("ingested_rows")).first()[0] == inserted
    assert spark_rows(once.drop("ingested_rows")) == spark_rows(last.drop("ingested_rows"))
    assert read_table(spark, sf0001, "operations").count() == before


def _expected_repeats(batches: dict[str, list[tuple[int, tuple]]], percent: int):
    staying, removed = [], []
    for name in sorted(batches, key=lambda b: min(i for i, _ in batches[b])):
        own = Counter(c for _, c in batches[name])
        rows = sum(own.values())
        shared = [(sum((own & Counter(c for _, c in batches[s])).values()), s) for s in staying]
        best = max((n for n, _ in shared), default=0)
        if shared and 100 * best >= percent * rows:
            removed.append((name, next(s for n, s in shared if n == best), rows, best))
        else:
            staying.append(name)
    return sorted(removed)


@pytest.fixture(scope="module")
def repeated_store(spark, tmp_path_factory):
    rng = random.Random(11)
    line = lambda: (f"OP{rng.randrange(40)}", "1", rng.choice(["Goa", "goa"]), dt.date(2025, 1, rng.randrange(1, 28)), rng.randrange(3), 0, 1, 0)
    batches: dict[str, list[tuple]] = {}
    for i in range(60):
        kind = rng.random()
        rows = [line() for _ in range(rng.randrange(1, 30))]
        if batches and kind < 0.7:
            rows = list(rng.choice(list(batches.values())))
            if kind < 0.5:  # a chain of batches that each repeat most of the one before
                rows = rows[1:] + [line() for _ in range(rng.randrange(3))] or rows
            rows += rows[:rng.randrange(2)]
        batches[f"b{i * 7 % 60}"] = rows
    ids = iter(range(1, 10**6))
    numbered = {b: [(next(ids), r) for r in rows] for b, rows in batches.items()}
    facts = [(i, *r, b, None) for b, rows in numbered.items() for i, r in rows]
    folder = str(tmp_path_factory.mktemp("repeats"))
    spark.createDataFrame(facts, TABLE_SCHEMAS["operations"]).write.parquet(f"{folder}/operations.parquet")
    ledger = [(b, None, len(r), None, "completed", None) for b, r in numbered.items()]
    spark.createDataFrame(ledger, TABLE_SCHEMAS["batch_metadata"]).write.parquet(f"{folder}/batch_metadata.parquet")
    spark.createDataFrame([], TABLE_SCHEMAS["audit_log"]).write.parquet(f"{folder}/audit_log.parquet")
    scores = [(f[0], 1.0, "Low", 0.0, False, None) for f in facts]
    spark.createDataFrame(scores, TABLE_SCHEMAS["anomaly_cache"]).write.parquet(f"{folder}/anomaly_cache.parquet")
    return folder, numbered


@pytest.mark.parametrize("percent", [90, 60])
def test_repeated_batches_equal_judging_one_by_one(spark, repeated_store, percent):
    folder, batches = repeated_store
    want = _expected_repeats(batches, percent)
    assert 5 < len(want) < 55
    assert sorted(map(tuple, repeated_batches(read_table(spark, folder, "operations"), percent).collect())) == want


def test_purge_removes_repeated_batches_once(spark, repeated_store, scratch):
    source, batches = repeated_store
    folder = f"{scratch}/store"
    store.copy_store(spark, source, folder)
    removed = {r["batch_id"]: r["rows"] for r in store.purge_repeated_batches(spark, folder, replace=True).collect()}
    left = {b for b in batches if b not in removed}
    facts = read_table(spark, folder, "operations")
    assert {r[0] for r in facts.select("upload_batch_id").distinct().collect()} == left
    assert {r["batch_id"] for r in read_table(spark, folder, "batch_metadata").collect()} == left
    assert read_table(spark, folder, "anomaly_cache").count() == facts.count() == sum(len(batches[b]) for b in left)
    assert sorted(r["details"] for r in read_table(spark, folder, "audit_log").collect()) == sorted(
        f"Deleted batch {b}: {n} records" for b, n in removed.items())
    assert store.purge_repeated_batches(spark, folder, replace=True).count() == 0
    assert list(CONTENT_COLUMNS) == list(STORED_COLUMNS)


def test_new_facts_change_scores_of_their_states_only(spark, sf0001, scratch):
    from centrewatch.operators import scoring

    ops = read_table(spark, sf0001, "operations")
    states = [r[0] for r in scoring.analysis_view(ops).groupBy("state").count().orderBy(F.desc("count")).limit(2).collect()]
    new = (F.col("id") % 3 == 0) & F.col("state").isin(states)
    folder = f"{scratch}/scored"
    ops.write.parquet(f"{folder}/operations.parquet")
    before = scoring.score_operations(ops.where(~new)).select(
        F.col("id").alias("operation_id"), "risk_score", "risk_level", "deviation_score", "is_ghost_pattern",
        F.lit(dt.datetime(2020, 1, 1)).alias("calculated_at"))
    before.write.parquet(f"{folder}/anomaly_cache.parquet")
    old = {r.operation_id: r.risk_score for r in before.collect()}
    want = {r.id: (r.state, r.risk_score) for r in scoring.score_operations(ops).collect()}

    got = {r.id: (r.state, r.old_score, r.risk_score) for r in store.rescore_changed_states(spark, folder, replace=True).collect()}
    assert got == {i: (state, old.get(i), score) for i, (state, score) in want.items() if old.get(i) != score}
    cache = {r.operation_id: r for r in read_table(spark, folder, "anomaly_cache").collect()}
    assert {i: r.risk_score for i, r in cache.items()} == {i: score for i, (_, score) in want.items()}
    assert all((r.calculated_at.year == 2020) == (want[i][0] not in states) for i, r in cache.items())
    assert store.rescore_changed_states(spark, folder, replace=True).count() == 0


def test_a_repaired_store_agrees_with_its_facts(spark, sf001, scratch):
    folder = f"{scratch}/repair"
    store.copy_store(spark, sf001, folder)
    assert store.repair_store(spark, folder, replace=True).count() > 0
    assert store.batch_reconciliation(spark, folder).where("verdict != 'ok'").count() == 0
    assert store.cache_orphans(spark, folder).count() == 0
    assert store.repair_store(spark, folder, replace=True).count() == 0
    assert read_table(spark, folder, "operations").count() == read_table(spark, sf001, "operations").count()


def test_scores_at_arrival_equal_scoring_day_by_day(spark, sf0001, scratch):
    from centrewatch.operators import scoring
    from centrewatch.plans import analytics

    day = F.when(F.col("id") % 11 > 0, F.date_add(F.lit("2025-03-01"), (F.col("id") % 4).cast("int")).cast("timestamp"))
    ops = read_table(spark, sf0001, "operations").withColumn("created_at", day)
    ops.write.parquet(f"{scratch}/days/operations.parquet")
    got = {r.id: (r.arrival_date, r.arrival_score, r.current_score) for r in analytics.risk_score_at_arrival(spark, f"{scratch}/days").collect()}
    today = {r.id: r.risk_score for r in scoring.score_operations(ops).select("id", "risk_score").collect()}
    want = {}
    for last in (None, *(dt.date(2025, 3, 1 + i) for i in range(4))):
        until = F.col("created_at").isNull() if last is None else F.col("created_at").isNull() | (F.to_date("created_at") <= F.lit(last))
        for r in scoring.score_operations(ops.where(until)).select("id", "created_at", "risk_score").collect():
            if (r.created_at and r.created_at.date()) == last:
                want[r.id] = (last, r.risk_score, today[r.id])
    assert got == want


def test_values_so_far_are_made_once_each(spark):
    from centrewatch.operators import history

    first = -(1 << 30)  # the day of facts without a time
    daily = [("Goa", first, "m", 1.0, 2), ("Goa", 5, "m", 1.0, 3), ("Goa", 9, "m", 2.0, 1), ("Goa", 9, "n", 1.0, 4), ("Goa", 30, "m", 1.0, 1),
             ("", 7, "m", 1.0, 1), (None, 5, "m", 1.0, 1)]
    table = "state string, _day int, metric string, value double, freq long"
    want = Counter()
    for state, day, metric, value, freq in daily:
        for until in {d for s, d, *_ in daily if s == state is not None and d >= day}:
            want[state, until, metric, value] += freq
    got = history.values_so_far(spark.createDataFrame(daily, table))
    assert sorted(map(tuple, got.collect())) == sorted((*k, freq) for k, freq in want.items())
    # Rows are not first made for each pair of days and then summed up.
    assert "Aggregate" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert history.values_so_far(spark.createDataFrame([], table)).count() == 0
