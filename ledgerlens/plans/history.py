"""Feature history: backfills, publishing, incremental advance and latest-value tables.

History tables are Parquet partitioned by ``feature_date``.  Writing a date
replaces only that date's partition (dynamic partition overwrite), so reruns
are idempotent and other dates stay untouched; a restarted backfill builds
only the dates that have no committed partition yet.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import as_date, month_ends
from ledgerlens.operators.latest import materialize
from ledgerlens.operators.windows import assign_as_of
from ledgerlens.plans import defaults
from ledgerlens.plans.features import (
    ACCOUNT_FEATURES,
    CUSTOMER_FEATURES,
    LOAN_FEATURES,
    WINDOW_DAYS,
    account_features,
    customer_features,
    loan_features,
    window_activity,
)
from ledgerlens.sources.raw import BANK_TABLES, table_path
from ledgerlens.sources.store import (
    VersionedTable,
    partition_values,
    replace_partitions,
    replace_table,
    shared_folder,
    tables_stamp,
    work_path,
)
from ledgerlens.sources.typed import TypedTables, typed_tables

Builder = Callable[[TypedTables, Sequence[_dt.date]], DataFrame]

BUILDERS: dict[str, tuple[Builder, str, tuple[str, ...]]] = {
    "customer_features": (customer_features, "client_id", CUSTOMER_FEATURES),
    "account_features": (account_features, "account_id", ACCOUNT_FEATURES),
    "loan_features": (loan_features, "loan_id", LOAN_FEATURES),
}


def history_dates(first=defaults.HISTORY_FIRST, last=defaults.HISTORY_LAST) -> list[_dt.date]:
    """Month ends from ``first`` to ``last``."""
    return month_ends(first, last)


def _clustered(frame: DataFrame, key: str, n_dates: int) -> DataFrame:
    """Cluster rows by (feature_date, key bucket) so each task writes one date's bucket.

    Keeps the file count near the shuffle partition count instead of
    tasks times dates, which matters for every later reader of the history.
    """
    parts = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    k = max(1, parts // max(n_dates, 1))
    return frame.repartition(n_dates * k, "feature_date", F.pmod(F.xxhash64(key), F.lit(k)))


def missing_dates(spark: SparkSession, path: str, dates: Sequence) -> list[_dt.date]:
    """Those of ``dates`` that the history at ``path`` does not hold, in order."""
    have = partition_values(spark, path, "feature_date")
    return sorted(as_date(d) for d in dates if as_date(d).isoformat() not in have)


def backfill(tables: TypedTables, kind: str, dates: Sequence, path: str,
             dates_per_job: int = 12, activity: DataFrame | None = None, rebuild: bool = False) -> list[_dt.date]:
    """Write the ``kind`` snapshots of ``dates`` that ``path`` does not hold yet.

    Committed dates are found from the partition listing, so a stopped
    backfill resumes with the missing dates only.  With ``rebuild`` all
    ``dates`` are computed again and replace their partitions, for example
    after the ledger was corrected.  Every ``dates_per_job`` dates are
    committed together, so a stop loses no more than those.  ``activity`` may
    carry precomputed window activity covering the dates; otherwise it is
    computed once for all jobs.  Returns the dates written.
    """
    builder, key, _ = BUILDERS[kind]
    todo = sorted(map(as_date, dates)) if rebuild else missing_dates(tables.spark, path, dates)
    if activity is None and kind != "loan_features" and len(todo) > dates_per_job:
        activity = window_activity(tables, todo).checkpoint()
    for i in range(0, len(todo), dates_per_job):
        chunk = todo[i:i + dates_per_job]
        if activity is not None and kind != "loan_features":
            frame = builder(tables, chunk, activity=activity.filter(F.col("feature_date").isin(*chunk)))
        else:
            frame = builder(tables, chunk)
        replace_partitions(_clustered(frame, key, len(chunk)), path, ["feature_date"])
    return todo


def read_history(spark: SparkSession, kind: str, path: str, dates: Sequence | None = None) -> DataFrame:
    """The stored history in the builder's column order, optionally limited to ``dates``."""
    _, key, feats = BUILDERS[kind]
    df = spark.read.parquet(path)
    df = df.select(key, F.col("feature_date").cast("date").alias("feature_date"), *feats)
    if dates is not None:
        df = df.filter(F.col("feature_date").isin(*[as_date(d) for d in dates]))
    return df


def histories_root(spark: SparkSession, base: str) -> str:
    """Where the histories of the landing tables in ``base`` are kept unless a job names a folder.

    It is the same for every job as long as the tables stay as they are.
    Landing tables that were delivered anew get a folder, and histories, of their own.
    """
    return f"{shared_folder(spark)}/ledgerlens/histories/{tables_stamp(spark, [table_path(base, n) for n in BANK_TABLES])}"


def build_history(spark: SparkSession, base: str, kind: str, dates: Sequence | None = None,
                  root: str | None = None) -> DataFrame:
    """The ``kind`` history over ``dates`` (month ends by default); see ``build_histories``."""
    return build_histories(spark, base, [kind], dates, root)[kind]


def build_histories(spark: SparkSession, base: str, kinds: Sequence[str], dates: Sequence | None = None,
                    root: str | None = None) -> dict[str, DataFrame]:
    """Histories of several snapshot kinds over the same dates, stored under ``root``.

    Dates that are stored already are read, not built, so the second job that
    needs a history finds it.  When both client and account snapshots are
    missing, their trailing-window account activity is computed once and checkpointed.
    """
    dates = [as_date(d) for d in dates] if dates is not None else history_dates()
    root = (root or histories_root(spark, base)).rstrip("/")
    tables = typed_tables(spark, base)
    missing = {k: missing_dates(spark, f"{root}/{k}", dates) for k in kinds}
    shared = [missing.get(k, []) for k in ("customer_features", "account_features")]
    activity = window_activity(tables, sorted({*shared[0], *shared[1]})).checkpoint() if all(shared) else None
    for kind in kinds:
        backfill(tables, kind, missing[kind], f"{root}/{kind}", activity=activity)
    return {kind: read_history(spark, kind, f"{root}/{kind}", dates) for kind in kinds}


def account_feature_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Account snapshots for every month end of the ledger span."""
    return build_history(spark, base, "account_features", root=root)


def customer_feature_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Client snapshots for every month end of the ledger span."""
    return build_history(spark, base, "customer_features", root=root)


def loan_feature_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Loan snapshots for every month end of the ledger span."""
    return build_history(spark, base, "loan_features", root=root)


def snapshots(tables: TypedTables, as_of) -> dict[str, DataFrame]:
    """The client, account and loan snapshots of one date, by name.

    The trailing-window account activity is computed once, checkpointed, and
    shared by the client and account snapshots.
    """
    d = as_date(as_of)
    activity = window_activity(tables, [d]).checkpoint()
    return {
        "customer_features": customer_features(tables, [d], activity=activity),
        "account_features": account_features(tables, [d], activity=activity),
        "loan_features": loan_features(tables, [d]),
    }


def publish(tables: TypedTables, as_of, root: str, validate: bool = True) -> DataFrame:
    """Build the three snapshots for one as-of date and write each under ``root``.

    Each snapshot is computed once, into a staging folder.  With ``validate`` all three are
    checked there against their rules, and nothing is published when any rule is
    violated.  Each published table is partitioned by ``feature_date`` and only
    the as-of partition is replaced.  Returns (table_name, feature_date,
    rows_written) counted from the published partitions.
    """
    from ledgerlens.plans.quality import assert_publishable, validate_snapshots

    spark = tables.spark
    d = as_date(as_of)
    staging, frames = work_path(spark, "staged"), {}
    for name, frame in snapshots(tables, d).items():
        replace_table(frame, f"{staging}/{name}")
        frames[name] = spark.read.schema(frame.schema).parquet(f"{staging}/{name}")
    if validate:
        assert_publishable(validate_snapshots(frames))
    counts = []
    for name, frame in frames.items():
        path = f"{root.rstrip('/')}/{name}"
        replace_partitions(frame, path, ["feature_date"])
        n = spark.read.parquet(path).filter(F.col("feature_date") == F.lit(d)).count()
        counts.append((name, d, n))
    return spark.createDataFrame(counts, "table_name string, feature_date date, rows_written bigint")


def publish_features(spark: SparkSession, base: str, as_of=defaults.AS_OF, root: str | None = None) -> DataFrame:
    """Publish the client, account and loan snapshots of one date and report rows written.

    They go where retrieval finds the histories of these landing tables, or under ``root``.
    """
    return publish(typed_tables(spark, base), as_of, root or histories_root(spark, base))


def materialize_latest(spark: SparkSession, base: str, histories: str | None = None) -> DataFrame:
    """Latest account features per key, built in two runs that merge newest-wins.

    Run 1 materialises 2025; run 2 then materialises 2023-2024 and merges,
    so the stored table must still hold the 2025-11-30 snapshots.
    """
    hist = build_history(spark, base, "account_features", root=histories)
    table = VersionedTable(spark, work_path(spark, "account_features_latest"))
    materialize(hist, table, "account_id", "feature_date", _dt.date(2025, 1, 1), _dt.date(2025, 11, 30))
    materialize(hist, table, "account_id", "feature_date", _dt.date(2023, 1, 1), _dt.date(2024, 12, 31))
    return table.read().select("account_id", "feature_date", *ACCOUNT_FEATURES)


def advance_account_snapshot(tables: TypedTables, previous: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Account snapshot as of ``as_of`` from the stored snapshot of the day before.

    Only accounts with ledger rows on the day leaving the window
    (``as_of - days - 1``) or entering it (``as_of``), plus accounts missing
    from ``previous``, are recomputed; all others are carried forward with
    tenure plus one.
    """
    d = as_date(as_of)
    leaving, entering = d - _dt.timedelta(days=days + 1), d
    touched_rows = tables.trans_between(leaving, leaving).unionByName(tables.trans_between(entering, entering))
    touched = touched_rows.select("account_id").distinct()
    known = previous.select("account_id")
    new_accounts = tables.account.select("account_id").join(known, "account_id", "left_anti")
    changed = touched.unionByName(new_accounts).distinct()
    prev_d = previous.filter(F.col("feature_date") == F.lit(d - _dt.timedelta(days=1)))
    carried = prev_d.join(changed, "account_id", "left_anti").join(
        tables.account.select("account_id"), "account_id", "left_semi").select(
        "account_id", F.lit(d).alias("feature_date"),
        (F.col("account_tenure_days") + 1).alias("account_tenure_days"),
        *ACCOUNT_FEATURES[1:])
    scoped = _ScopedTables(tables, changed)
    recomputed = account_features(scoped, [d], days)
    return carried.unionByName(recomputed)


class _ScopedTables:
    """Typed tables with accounts, ledger and orders limited to a set of accounts."""

    def __init__(self, tables: TypedTables, accounts: DataFrame):
        self._t = tables
        self._acc = accounts
        self.spark = tables.spark
        self.raw = tables.raw

    def _scope(self, df):
        return df.join(self._acc, "account_id", "left_semi")

    @property
    def account(self):
        return self._scope(self._t.account)

    @property
    def standing_order(self):
        return self._scope(self._t.standing_order)

    def trans_between(self, lo, hi):
        return self._scope(self._t.trans_between(lo, hi))


def incremental_account_features(spark: SparkSession, base: str, table_root: str,
                                 as_of=defaults.AS_OF) -> DataFrame:
    """Advance the stored account snapshot table at ``table_root`` to ``as_of``.

    Reads the current version, merges the recomputed accounts into it and
    writes the result as the next version, never over the version being read.
    Unless the current version is the snapshot of the day before, all accounts
    are recomputed.  When the current version is already
    at ``as_of`` nothing is written, so a rerun changes nothing.
    """
    d = as_date(as_of)
    table = VersionedTable(spark, table_root)
    current = table.read()
    if current is None:
        raise ValueError(f"no stored snapshot at {table_root}")
    dates = {r[0] for r in current.select("feature_date").distinct().collect()}
    if dates == {d - _dt.timedelta(days=1)}:
        table.write_next(advance_account_snapshot(typed_tables(spark, base), current, d))
    elif dates != {d}:
        table.write_next(account_features(typed_tables(spark, base), [d]))
    return table.read().select("account_id", "feature_date", *ACCOUNT_FEATURES)


def repair_account_history(tables: TypedTables, late: DataFrame, path: str) -> DataFrame:
    """Bring the account history at ``path`` up to date after ``late`` ledger rows arrived.

    ``tables`` hold the whole ledger, ``late`` its typed late rows.  Only
    accounts and dates whose window holds a late row are computed again; only
    the partitions of those dates are replaced.  Returns these snapshot rows
    with their values before and after; a rerun finds the two equal.
    """
    spark = tables.spark
    pair = ["account_id", "feature_date"]
    stored_dates = sorted(partition_values(spark, path, "feature_date"))
    hit = assign_as_of(late, "trans_date", stored_dates, WINDOW_DAYS).select(*pair).distinct().checkpoint()
    dates = [r[0] for r in hit.select("feature_date").distinct().collect()]
    stored = read_history(spark, "account_features", path, dates)
    before = stored.join(hit, pair, "left_semi").checkpoint()
    if dates:
        scoped = _ScopedTables(tables, hit.select("account_id").distinct())
        again = account_features(scoped, dates).join(hit, pair, "left_semi")
        repaired = stored.join(hit, pair, "left_anti").unionByName(again).checkpoint()
        replace_partitions(_clustered(repaired, "account_id", len(dates)), path, ["feature_date"])
    after = read_history(spark, "account_features", path, dates)
    columns = {"txn_count": "account_txn_count_30d", "amount_sum": "account_txn_amount_sum_30d",
               "avg_balance": "account_avg_balance_30d"}
    sides = [df.select(*pair, *[F.col(c).alias(f"{name}_{side}") for name, c in columns.items()])
             for side, df in (("before", before), ("after", after))]
    return sides[0].join(sides[1], pair).select(*pair, *[f"{name}_{side}" for name in columns for side in ("before", "after")])
