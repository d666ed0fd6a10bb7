"""Durable warehouse tables: versioned publishing through an append-only load log.

Layout under the warehouse root (any Hadoop-compatible folder shared by the cluster)::

    <root>/<layer>/<table>/run=<run_id>/   one immutable version of a table per run
    <root>/_log/                           append-only load log: one row per step
    <root>/_quality/                       append-only results of validation gates

A table is replaced by writing a complete new version and then appending one log row that
records the step's outcome and, on success, the version's path.  Readers resolve the newest
successful row, so they see the old or the new table, never a partial one, and a failed write
leaves the previous version current.  The same log is the load audit.

Tables that belong together are published by one log append.  In the catalog they are views over all
their versions, and each view finds its run in the log, so that they change at the same moment.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")

LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("error", T.StringType()),
    T.StructField("as_of", T.TimestampNTZType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class StepResult:
    layer: str
    table_name: str
    rows_written: int | None
    status: str
    seconds: float
    error: str | None
    path: str | None = None


class Warehouse:
    """Tables of one warehouse under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # namespaces -----------------------------------------------------------------------------
    def create_layers(self, reset: bool = False) -> None:
        """Create the bronze, silver and gold namespaces in the session catalog.

        ``reset`` starts the warehouse anew: the namespaces are dropped first, and a log row per
        table withdraws its published version, so that nothing loaded before is current.  Stored
        versions stay on disk until the folder is cleared.
        """
        if reset:
            withdrawn = [StepResult(r.layer, r.table_name, None, "reset", 0.0, None)
                         for r in self.published().select("layer", "table_name").collect()]
            if withdrawn:
                self.record_all("reset", withdrawn, None)
        for layer in LAYERS:
            if reset:
                self.spark.sql(f"DROP DATABASE IF EXISTS {layer} CASCADE")
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")

    def define_tables(self, layer: str, schemas: dict[str, T.StructType]) -> list[str]:
        """Make sure each table of ``layer`` exists in the catalog, with its schema.

        A table already in the catalog is left alone.  Otherwise it is registered over its
        current published version, or, if it was never published, over an empty folder written
        with its schema.  Nothing is published, so this is cheap to call at the start of every
        load.  Returns the names created empty.
        """
        missing = [t for t in schemas if not self.spark.catalog.tableExists(f"{layer}.{t}")]
        if not missing:
            return []
        current = {r.table_name: r.path for r in self.published()
                   .where(F.col("layer") == layer).select("table_name", "path").collect()}
        created = []
        for table in missing:
            path = current.get(table)
            if path is None:
                path = self.version_path(layer, table, "empty")
                self.spark.createDataFrame([], schemas[table]).write.mode("overwrite").parquet(path)
                created.append(table)
            self._register(layer, table, path, schemas[table])
        return created

    # publishing -----------------------------------------------------------------------------
    def version_path(self, layer: str, table: str, run_id: str) -> str:
        return f"{self.root}/{layer}/{table}/run={run_id}"

    def write_version(self, df: DataFrame, layer: str, table: str, run_id: str) -> tuple[str, int]:
        """Write a complete version of a table and count its rows while writing.

        Zstandard takes about a quarter less disk than Spark's default for these tables.
        """
        path = self.version_path(layer, table, run_id)
        name = f"rows_{layer}_{table}_{run_id}".replace("-", "_").replace(".", "_")
        obs = Observation(name)
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            path, compression="zstd"
        )
        return path, int(obs.get["rows"])

    def run_step(self, run_id: str, layer: str, table: str, as_of: dt.datetime | None,
                 df: DataFrame) -> int:
        """Write ``df`` as the new version of ``layer.table`` and publish it; returns rows written.

        One log row records the outcome, so publishing and auditing cost a single small append.
        A failure is recorded before it is raised again, and the previous version stays current.
        """
        start = time.monotonic()
        try:
            path, rows = self.write_version(df, layer, table, run_id)
        except Exception as exc:
            self.record(run_id, StepResult(layer, table, None, "failed", time.monotonic() - start,
                                           f"{type(exc).__name__}: {exc}"), as_of)
            raise
        self.record(run_id, StepResult(layer, table, rows, "succeeded", time.monotonic() - start,
                                       None, path), as_of)
        self._register(layer, table, path, df.schema)
        return rows

    def run_steps(self, run_id: str, layer: str, as_of: dt.datetime | None,
                  tables: dict[str, DataFrame | Callable[[], DataFrame]],
                  as_one: bool = False) -> dict[str, int]:
        """Write several tables of one layer, then publish them with a single log append.

        Each table is written as a complete new version in turn.  A function in place of a
        DataFrame is called when its turn comes, and may read the versions before it.  If one
        fails, the failure is recorded and the error is raised; the failed table and those after
        it keep their previous versions.  The tables written before it are published, unless the
        tables belong together (``as_one``): then all keep their previous versions, and the catalog
        has views that change together.  Returns rows per table.
        """
        done: list[StepResult] = []
        schemas: dict[str, T.StructType] = {}
        failure = None
        for table, df in tables.items():
            start = time.monotonic()
            try:
                df = df if isinstance(df, DataFrame) else df()
                schemas[table] = df.schema
                path, rows = self.write_version(df, layer, table, run_id)
            except Exception as exc:
                failure = exc
                done.append(StepResult(layer, table, None, "failed", time.monotonic() - start,
                                       f"{type(exc).__name__}: {exc}"))
                break
            done.append(StepResult(layer, table, rows, "succeeded", time.monotonic() - start,
                                   None, path))
        if failure is not None and as_one:
            for step in done:
                step.path = None  # rows without a path publish nothing
        elif as_one:
            self._add_versions(run_id, done, schemas)
        self.record_all(run_id, done, as_of)
        if as_one and failure is None:
            self._show_together(layer, schemas)
        elif not as_one:
            for step in done:
                if step.path is not None:
                    self._register(layer, step.table_name, step.path, schemas[step.table_name])
        if failure is not None:
            raise failure
        return {step.table_name: step.rows_written for step in done}

    def save(self, df: DataFrame, layer: str, table: str, run_id: str,
             as_of: dt.datetime | None = None) -> int:
        """Write and publish one table; returns the rows written."""
        return self.run_step(run_id, layer, table, as_of, df)

    def _register(self, layer: str, table: str, path: str, schema: T.StructType) -> None:
        """Point the catalog's table at ``path``.

        An existing table with the same columns is moved in one step, so that readers always find
        it; it is only created anew when its columns change.
        """
        name = f"{layer}.{table}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        self._drop_other_kind(name, view=True)
        if self.spark.catalog.tableExists(name):
            known = [(f.name, f.dataType) for f in self.spark.table(name).schema.fields]
            if known == [(f.name, f.dataType) for f in schema.fields]:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(name, path=path, source="parquet", schema=schema)

    def _drop_other_kind(self, name: str, view: bool) -> None:
        """Drop the view, or else the table, of this name, so that the other can take its place."""
        if self.spark.catalog.tableExists(name) and (self.spark.catalog.getTable(name).tableType == "VIEW") == view:
            self.spark.sql(f"DROP {'VIEW' if view else 'TABLE'} {name}")

    def _add_versions(self, run_id: str, steps: list[StepResult], schemas: dict[str, T.StructType]) -> None:
        """Make a run's tables known to the catalog, where no view shows them before the log names the run."""
        for step in steps:
            name = f"{step.layer}.{step.table_name}_versions"
            columns = [(f.name, f.dataType) for f in schemas[step.table_name].fields]
            if self.spark.catalog.tableExists(name):
                known = [(f.name, f.dataType) for f in self.spark.table(name).schema.fields if f.name != "run"]
                if known != columns:
                    self.spark.sql(f"DROP TABLE {name}")
            if not self.spark.catalog.tableExists(name):
                fields = ", ".join(f"`{c}` {kind.simpleString()}" for c, kind in columns)
                path = f"{self.root}/{step.layer}/{step.table_name}"
                self.spark.sql(f"CREATE TABLE {name} ({fields}, run string) USING parquet PARTITIONED BY (run) LOCATION '{path}'")
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (run = '{run_id}') LOCATION '{step.path}'")

    def _show_together(self, layer: str, schemas: dict[str, T.StructType]) -> None:
        """Views of tables that belong together; all take the newest run that the log has of the last one."""
        log = f"{layer}.load_log"
        if self.spark.catalog.tableExists(log):
            self.spark.sql(f"ALTER TABLE {log} SET LOCATION '{self.root}/_log'")
            self.spark.catalog.refreshTable(log)
        else:
            self.spark.catalog.createTable(log, path=f"{self.root}/_log", source="parquet", schema=LOG_SCHEMA)
        last = list(schemas)[-1]
        newest = (f"SELECT max_by(run_id, struct(recorded_at, run_id)) FROM {log} WHERE layer = '{layer}' AND table_name = '{last}'"
                  " AND (status = 'reset' OR status = 'succeeded' AND path IS NOT NULL)")
        for table, schema in schemas.items():
            name = f"{layer}.{table}"
            self._drop_other_kind(name, view=False)
            columns = ", ".join(f"`{f.name}`" for f in schema.fields)
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {name}_versions WHERE run = ({newest})")

    def published(self) -> DataFrame:
        """The current version of every published table: its newest successful step since a reset."""
        log = self.audit().where("(status = 'succeeded' AND path IS NOT NULL) OR status = 'reset'")
        newest = Window.partitionBy("layer", "table_name").orderBy(
            F.col("recorded_at").desc(), F.col("run_id").desc()
        )
        current = log.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n")
        return current.where("path IS NOT NULL")

    def current_path(self, layer: str, table: str) -> str | None:
        rows = (
            self.published()
            .where((F.col("layer") == layer) & (F.col("table_name") == table))
            .select("path")
            .collect()
        )
        return rows[0]["path"] if rows else None

    def read(self, layer: str, table: str) -> DataFrame:
        path = self.current_path(layer, table)
        if path is None:
            raise LookupError(f"{layer}.{table} has not been published under {self.root}")
        return self.spark.read.parquet(path)

    def read_together(self, layer: str, tables: list[str]) -> dict[str, DataFrame]:
        """Several tables of a layer as one read of the log has them, so that they fit each other."""
        rows = self.published().where((F.col("layer") == layer) & F.col("table_name").isin(tables))
        paths = {r.table_name: r.path for r in rows.select("table_name", "path").collect()}
        missing = [t for t in tables if t not in paths]
        if missing:
            raise LookupError(f"{layer} tables {missing} have not been published under {self.root}")
        return {t: self.spark.read.parquet(paths[t]) for t in tables}

    # audit ------------------------------------------------------------------------------------
    def record(self, run_id: str, step: StepResult, as_of: dt.datetime | None) -> None:
        self.record_all(run_id, [step], as_of)

    def record_all(self, run_id: str, steps: list[StepResult], as_of: dt.datetime | None) -> None:
        """Append log rows for ``steps`` in one small file."""
        now = _now()
        rows = [(run_id, s.layer, s.table_name, s.rows_written, s.status, s.seconds, s.error,
                 as_of, now, s.path) for s in steps]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_log"
        )

    def audit(self) -> DataFrame:
        """The load log; empty where nothing was loaded yet."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    # quality ----------------------------------------------------------------------------------
    def append_quality(self, checks: DataFrame, gate: str, run_id: str, as_of: dt.datetime) -> None:
        (
            checks.select(
                F.lit(gate).alias("gate"), F.lit(run_id).alias("run_id"),
                F.lit(as_of).cast("timestamp_ntz").alias("as_of"), "*",
            )
            .coalesce(1)
            .write.mode("append")
            .parquet(f"{self.root}/_quality")
        )
