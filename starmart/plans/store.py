"""Versioned Parquet tables: every run writes its own folder, a log names the committed runs.

Parquet has no in-place update, and overwriting a folder that the same plan reads deletes the
data before reading it. So each run writes ``<root>/<table>/run=<run_id>/`` and, once all its
tables are written, appends ``run_id`` to ``<root>/_runs``. Readers take the latest committed
run. A run that stops before its log row is simply run again with the same parameters: it reads
the previous committed run and overwrites only its own folders, so the result is the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.context import COMPRESSION

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("load_ts", T.TimestampNTZType()),
    ]
)


def run_id_for(load_ts: dt.datetime) -> str:
    """Run ids sort like their load times."""
    return load_ts.strftime("%Y%m%dT%H%M%S%f")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/run={run_id}"

    def write(self, df: DataFrame, table: str, run_id: str, schema: T.StructType | None = None,
              partition_by: list[str] | None = None) -> DataFrame:
        """Write one run's version of a table and return it read back (lineage cut)."""
        writer = df.write.mode("overwrite").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table, run_id))
        return self.read(table, run_id, schema or df.schema)

    def read(self, table: str, run_id: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table, run_id))

    def _log(self, name: str, schema: T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def committed_runs(self) -> list[str]:
        log = self._log("_runs", RUN_LOG_SCHEMA)
        if log is None:
            return []
        return sorted({r[0] for r in log.select("run_id").distinct().collect()})

    def load_time(self, run_id: str) -> dt.datetime:
        """The load time of a committed run."""
        log = self._log("_runs", RUN_LOG_SCHEMA)
        return log.where(F.col("run_id") == run_id).agg(F.max("load_ts")).first()[0]

    def base_run(self, run_id: str) -> str | None:
        """The latest committed run before ``run_id``: the state a run starts from."""
        earlier = [r for r in self.committed_runs() if r < run_id]
        return earlier[-1] if earlier else None

    def latest_run(self) -> str | None:
        runs = self.committed_runs()
        return runs[-1] if runs else None

    def commit(self, run_id: str, load_ts: dt.datetime) -> None:
        """Append the run to the log; done last, after every table of the run is written."""
        row = self.spark.createDataFrame([(run_id, load_ts)], RUN_LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_runs")

    def append_log(self, name: str, df: DataFrame) -> None:
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def read_log(self, name: str, schema: T.StructType) -> DataFrame:
        log = self._log(name, schema)
        return log if log is not None else self.spark.createDataFrame([], schema)


def scalar(df: DataFrame, expr) -> object:
    """One aggregate value to the driver."""
    return df.agg(expr).first()[0]


__all__ = ["TableStore", "run_id_for", "scalar"]
