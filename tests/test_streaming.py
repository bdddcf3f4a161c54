"""Streaming jobs stopped and restarted over several arrivals equal their batch results."""

import os
import tempfile

from pyspark.sql import functions as F

from helpers import to_pandas
from ledgerlens.plans.ledger import account_daily_summary
from ledgerlens.sources.raw import RAW_SCHEMAS
from ledgerlens.sources.typed import typed_tables
from ledgerlens.streaming import ledger_streams as ls
from ledgerlens.streaming.sinks import ChangelogTable


def _arrivals(spark, sf_dir, folder):
    """Split the ledger into three deliveries: newest rows first, older (late) rows later, repeats again."""
    trans = spark.read.schema(RAW_SCHEMAS["trans"]).parquet(f"{sf_dir}/trans.parquet")
    parts = [trans.filter(F.col("date") >= 250000), trans.filter(F.col("date") < 250000),
             trans.filter(F.col("trans_id") % 7 == 0)]
    for i, p in enumerate(parts):
        yield lambda i=i, p=p: p.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _landing_dir():
    return tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")


def test_daily_summary_stream_survives_restarts(spark, sf0001):
    inbox, work = _landing_dir(), _landing_dir()
    table = ChangelogTable(spark, f"{work}/daily", ["account_id", "trans_date"])
    for deliver in _arrivals(spark, sf0001, inbox):
        deliver()
        raw = spark.readStream.schema(RAW_SCHEMAS["trans"]).option("recursiveFileLookup", "true").parquet(inbox)
        ls.daily_summary_stream(raw, table, f"{work}/ck")
    got = to_pandas(table.read()).sort_values(["account_id", "trans_date"]).reset_index(drop=True)
    want = typed_tables(spark, sf0001)
    batch = account_daily_summary(_Dedup(want))
    exp = to_pandas(batch).sort_values(["account_id", "trans_date"]).reset_index(drop=True)
    assert got[exp.columns].equals(exp) or (got[exp.columns].astype(str) == exp.astype(str)).all().all()


def test_current_balance_and_ingest_streams(spark, sf0001):
    inbox, work = _landing_dir(), _landing_dir()
    table = ChangelogTable(spark, f"{work}/bal", ["account_id"])
    for deliver in _arrivals(spark, sf0001, inbox):
        deliver()
        raw = spark.readStream.schema(RAW_SCHEMAS["trans"]).option("recursiveFileLookup", "true").parquet(inbox)
        ls.current_balance_stream(raw, table, f"{work}/ck1")
        raw = spark.readStream.schema(RAW_SCHEMAS["trans"]).option("recursiveFileLookup", "true").parquet(inbox)
        ls.ingest_trans_stream(raw, f"{work}/ledger", f"{work}/ck2")
    t = typed_tables(spark, sf0001).trans.filter(F.col("trans_date").isNotNull())
    want = t.groupBy("account_id").agg(F.max_by(F.struct("trans_date", "trans_id", "balance"),
                                                F.struct("trans_date", "trans_id")).alias("x")) \
        .select("account_id", "x.trans_date", "x.trans_id", "x.balance")
    assert sorted(table.read().collect()) == sorted(want.collect())
    ledger = ls.read_ingested_ledger(spark, f"{work}/ledger")
    assert ledger.count() == ledger.select("trans_id").distinct().count() == t.sparkSession.read.parquet(
        f"{sf0001}/trans.parquet").select("trans_id").distinct().count()


class _Dedup:
    """Typed tables whose ledger holds one row per trans_id."""

    def __init__(self, tables):
        self._t = tables

    @property
    def trans(self):
        return self._t.trans.dropDuplicates(["trans_id"])


def test_changelog_merge_is_idempotent_and_compacts(spark):
    from ledgerlens.plans.ledger_maintenance import upsert_ledger
    from ledgerlens.sources.store import work_path

    base = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0)], "trans_id long, amount double")
    batch = spark.createDataFrame([(2, 21.0), (4, 40.0), (4, 40.0)], "trans_id long, amount double")
    table = ChangelogTable(spark, work_path(spark, "ledger"), ["trans_id"])
    table.write_batch(base, 0)
    upsert_ledger(table, batch)
    once = sorted(table.read().collect())
    upsert_ledger(table, batch)
    assert sorted(table.read().collect()) == once == [(1, 10.0), (2, 21.0), (3, 30.0), (4, 40.0)]
    compacted = table.compact(work_path(spark, "ledger_compacted"))
    assert sorted(compacted.read().collect()) == once and compacted.next_batch_id() == 1


def test_streams_read_single_files_and_growing_folders(spark, sf0001):
    trans = spark.read.schema(RAW_SCHEMAS["trans"]).parquet(f"{sf0001}/trans.parquet")
    big = trans.filter("type IN ('DEBIT', 'WITHDRAWAL') AND amount >= 1000").select("trans_id").distinct()
    inbox, work = _landing_dir(), _landing_dir()
    for k in range(2):
        trans.filter(F.col("trans_id") % 2 == k).repartition(3).write.mode("append").parquet(f"{inbox}/trans.parquet")
        ls.large_txn_alert_stream(ls.stream_table(spark, inbox, "trans"), f"{work}/alerts", f"{work}/ck", 1000.0)
    ls.large_txn_alert_stream(ls.stream_table(spark, sf0001, "trans"), f"{work}/single", f"{work}/ck2", 1000.0)
    want = sorted(r.trans_id for r in big.collect())
    for name in ("alerts", "single"):
        assert sorted(r.trans_id for r in spark.read.parquet(f"{work}/{name}").collect()) == want != []


def test_streams_over_empty_tables_return_no_rows(spark, sf0001, tmp_path):
    from ledgerlens.streaming import jobs

    for table, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (jobs.stream_trans_ingest, jobs.stream_account_daily_summary, jobs.stream_current_balance,
                jobs.stream_large_txn_alerts, jobs.stream_client_daily_flows, jobs.stream_request_scoring_join):
        filled = job(spark, sf0001)
        assert job(spark, str(tmp_path)).collect() == [] and filled.count() > 0


def test_client_flows_and_scoring_survive_restarts(spark, sf0001):
    inbox, work = _landing_dir(), _landing_dir()
    links = typed_tables(spark, sf0001).disp.select("client_id", "account_id").distinct()
    for deliver in _arrivals(spark, sf0001, inbox):
        deliver()
        raw = spark.readStream.schema(RAW_SCHEMAS["trans"]).option("recursiveFileLookup", "true").parquet(inbox)
        table = ChangelogTable(spark, f"{work}/flows", ["client_id", "trans_date"])  # as after a restart
        ls.client_daily_flow_stream(raw, links, table, f"{work}/ck1")
    postings = typed_tables(spark, sf0001).trans.dropDuplicates(["trans_id"]).filter("trans_date IS NOT NULL")
    want = postings.join(links, "account_id").groupBy("client_id", "trans_date").agg(F.count(F.lit(1)).alias("n"))
    got = table.read(["client_id", "trans_date", "n_rows"])
    assert sorted(got.collect()) == sorted(want.collect())

    requests = spark.read.schema(RAW_SCHEMAS["feature_request"]).parquet(f"{sf0001}/feature_request.parquet")
    features = typed_tables(spark, sf0001).account.selectExpr("account_id", "district_id AS x")
    for i in range(3):
        requests.filter(F.col("request_id") % 3 == i).coalesce(1).write.parquet(f"{inbox}/requests/{i}")
        raw = spark.readStream.schema(RAW_SCHEMAS["feature_request"]).option("recursiveFileLookup", "true").parquet(f"{inbox}/requests")
        schema = ls.request_scoring_stream(raw, features, f"{work}/scored", f"{work}/ck2", fields=["x"])
    want = requests.join(features, "account_id", "left")
    assert spark.read.schema(schema).parquet(f"{work}/scored").exceptAll(want.select(*schema.names)).count() == 0
    assert spark.read.parquet(f"{work}/scored").count() == requests.count()


def test_state_is_kept_on_disk_and_the_session_stays_as_it_was(spark, sf0001):
    store, work = "spark.sql.streaming.stateStore.providerClass", _landing_dir()
    before = spark.conf.get(store, None)
    table = ChangelogTable(spark, f"{work}/daily", ["account_id", "trans_date"])
    ls.daily_summary_stream(ls.stream_table(spark, sf0001, "trans"), table, f"{work}/ck")
    with open(f"{work}/ck/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get(store, None) == before


def test_client_flows_keep_their_state_on_disk(spark, sf0001):
    work = _landing_dir()
    links = typed_tables(spark, sf0001).disp.select("client_id", "account_id").distinct()
    table = ChangelogTable(spark, f"{work}/flows", ["client_id", "trans_date"])
    ls.client_daily_flow_stream(ls.stream_table(spark, sf0001, "trans"), links, table, f"{work}/ck")
    with open(f"{work}/ck/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
