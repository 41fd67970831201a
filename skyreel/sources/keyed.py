"""Keyed result tables on shared storage, and upserts into database tables over JDBC.

Tables are append-only. Every write goes to a fresh folder under ``data``; once it is complete, one
row per folder is added to the small table ``commits``. Readers open only folders named there, so
a failed, half-written or replayed write leaves the table as it was.

* A *keyed table* (:func:`publish_keyed_table`) stores a full snapshot per version.
* A *period table* (:func:`merge_latest_into_partitioned_table`) stores, per version, only the
  periods (for example months of a date) that the version changed; the table is the newest
  folder of each period, so a batch costs the periods it touches, not the whole table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreel.operators.upsert import latest_by_key, merge_latest, upsert_by_key

PERIOD = "period"
# A period's rows are merged, and written, by at most this many tasks.
PERIOD_PARTS = 8
COMMIT_SCHEMA = "version long, attempt string, period string, folder string"


def _committed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's commits: version, attempt (later ones sort later), period (null: a snapshot),
    folder. A table that doesn't exist yet has none; any other failure to read them is raised."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{table_dir.rstrip('/')}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)


def _write(df: DataFrame, table_dir: str, version: int, periods: Sequence[str | None], gathered: bool = False) -> str:
    """Write ``df`` to a fresh folder, by period if it has periods, then commit it.

    The rows of a period are gathered first, unless they are already, so that it becomes few files.
    """
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folder = f"{table_dir.rstrip('/')}/data/version={version}/attempt={attempt}"
    if PERIOD in df.columns:
        rows = df if gathered else df.hint("rebalance", PERIOD)
        rows.write.mode("errorifexists").partitionBy(PERIOD).parquet(folder)
    else:
        df.write.mode("errorifexists").parquet(folder)
    rows = [(version, attempt, p, folder if p is None else f"{folder}/{PERIOD}={p}") for p in periods]
    commit = df.sparkSession.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
    commit.write.mode("append").parquet(f"{table_dir.rstrip('/')}/commits")
    return folder


def _newest(commits: DataFrame) -> DataFrame:
    """The newest commit of each period (or of the snapshots): period, version, folder."""
    last = F.max(F.struct("version", "attempt", "folder")).alias("last")
    return commits.groupBy("period").agg(last).select("period", "last.version", "last.folder")


def read_keyed_table(spark: SparkSession, table_dir: str, max_version: int | None = None) -> DataFrame | None:
    """The current snapshot of a keyed table (optionally as of ``max_version``), or None."""
    commits = _committed(spark, table_dir)
    if max_version is not None:
        commits = commits.where(F.col("version") <= max_version)
    last = _newest(commits).first()
    return None if last is None else spark.read.parquet(last["folder"])


def _latest_version(spark: SparkSession, table_dir: str) -> int:
    return _committed(spark, table_dir).agg(F.max("version")).first()[0] or 0


def write_snapshot(df: DataFrame, table_dir: str, version: int) -> str:
    """Write ``df`` as a new attempt of ``version``; returns its folder."""
    return _write(df, table_dir, version, [None])


def publish_keyed_table(
    batch: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    order_by: str | None = None,
    latest_wins: bool = False,
    version: int | None = None,
    unique_keys: bool = False,
) -> DataFrame:
    """Upsert ``batch`` into the keyed table at ``table_dir`` and return the new snapshot.

    By default batch rows replace rows with the same key, new keys are added and other rows
    stay (duplicate keys in the batch are resolved by ``order_by`` or rejected). With
    ``latest_wins`` the row with the greatest ``order_by`` wins whether it is stored or new, so
    batches may be applied in any order. ``version`` names the version to write (a replay of
    the same version merges onto the same base and writes a new attempt).
    """
    spark = batch.sparkSession
    if version is None:
        version = _latest_version(spark, table_dir) + 1
    base = read_keyed_table(spark, table_dir, max_version=version - 1)
    if latest_wins:
        merged = latest_by_key(batch, keys, order_by) if base is None else merge_latest(
            base, batch.select(*base.columns), keys, order_by
        )
    else:
        target = batch.limit(0) if base is None else base
        merged = upsert_by_key(target, batch.select(*target.columns), keys, order_by, unique_keys)
    return spark.read.parquet(write_snapshot(merged, table_dir, version))


def _read_periods(commits: DataFrame) -> DataFrame | None:
    folders = sorted(r["folder"] for r in _newest(commits).collect())
    return commits.sparkSession.read.parquet(*folders) if folders else None


def read_partitioned_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """A period table: the newest folder of every period."""
    return _read_periods(_committed(spark, table_dir))


def merge_into_partitioned_table(
    batch: DataFrame,
    table_dir: str,
    period: Column,
    version: int,
    combine: Callable[[DataFrame], DataFrame],
    touched: list | None = None,
    gathered: bool = False,
) -> None:
    """Merge ``batch`` into the period table at ``table_dir``.

    Only the periods the batch touches (a short list, such as the months a day's arrivals
    belong to) are read from the versions older than ``version``, combined with the batch by
    ``combine`` (applied to the union of stored and new rows, which carry the ``period``
    column) and written as ``version``; other periods are untouched. Because the base is always
    older than the version written, replaying a batch rebuilds the same version.
    ``touched`` may name the batch's periods when the caller already knows them. Period labels are
    letters, digits, ``-``, ``_`` and ``.``; a null one is labelled ``none``. ``gathered`` says that
    ``combine`` leaves each period's rows in few tasks, so that they needn't be shuffled again to be written.
    """
    spark = batch.sparkSession
    label = F.coalesce(period.cast("string"), F.lit("none"))
    if touched is None:
        touched = [r[0] for r in batch.select(label).distinct().collect()]
    if not touched:
        return
    rows = batch
    older = _committed(spark, table_dir).where((F.col("version") < version) & F.col(PERIOD).isin(touched))
    if (current := _read_periods(older)) is not None:
        rows = current.unionByName(batch.select(*current.columns))
    _write(combine(rows.withColumn(PERIOD, label)), table_dir, version, touched, gathered)


def merge_latest_into_partitioned_table(
    batch: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    order_by: str,
    period: Column,
    version: int,
    touched: list | None = None,
) -> None:
    """Merge ``batch`` into a period table keeping, per key, the row with the greatest
    ``order_by``; merging the same batch again changes nothing."""

    def latest(rows: DataFrame) -> DataFrame:
        # One shuffle brings together both the rows of a key and those of a period's files.
        parts = rows.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(PERIOD_PARTS))).repartition(PERIOD, "_part")
        return latest_by_key(parts, [*keys, PERIOD, "_part"], order_by).drop("_part")

    merge_into_partitioned_table(batch, table_dir, period, version, latest, touched, gathered=True)


def add_into_partitioned_table(
    batch: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    sums: Sequence[str],
    period: Column,
    version: int,
) -> None:
    """Add ``batch``'s ``sums`` per key to the stored sums of a period table."""

    def add(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys, PERIOD).agg(*[F.sum(c).alias(c) for c in sums])

    merge_into_partitioned_table(batch, table_dir, period, version, add)


def publish_jdbc(
    batch: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: dict[str, str],
    run_sql: Callable[[str], None],
    staging_table: str | None = None,
) -> None:
    """Upsert ``batch`` into database ``table``: write a staging table over JDBC, then apply
    one statement through the caller's ``run_sql``.

    Credentials and driver come from ``properties`` (``user``, ``password``, ``driver``);
    ``run_sql`` runs one statement on a connection of the caller's. Either step raises on
    error; the target changes only through the single statement, so no partial write is left.
    MySQL and MariaDB get a ``REPLACE`` statement, for which ``keys`` must be the table's primary
    key; other databases get a ``MERGE``.
    """
    staging = staging_table or f"{table}_staging"
    batch.write.jdbc(url, staging, mode="overwrite", properties=properties)
    run_sql(upsert_statement(url, table, staging, batch.columns, keys))


def upsert_statement(url: str, table: str, staging: str, columns: Sequence[str], keys: Sequence[str]) -> str:
    """The one statement that upserts a staging table, in the dialect of the database at ``url``."""
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        return replace_statement(table, staging, columns)
    return merge_statement(table, staging, columns, keys)


def replace_statement(table: str, staging: str, columns: Sequence[str]) -> str:
    """The MySQL statement applying a staging table to a table with a primary key."""
    names = ", ".join(columns)
    return f"REPLACE INTO {table} ({names}) SELECT {names} FROM {staging}"


def merge_statement(table: str, staging: str, columns: Sequence[str], keys: Sequence[str]) -> str:
    """The ``MERGE`` statement applying a staging table to a keyed table."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    insert_cols = ", ".join(columns)
    insert_vals = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        + (f"WHEN MATCHED THEN UPDATE SET {updates} " if updates else "")
        + f"WHEN NOT MATCHED THEN INSERT ({insert_cols}) VALUES ({insert_vals})"
    )
