"""The landed-events table as micro-batches leave it, kept in few large files.

Every landing is a folder of small files. Merging moves them to one folder for
each event date, so that readers meet a bounded number of files however often
something landed. What counts is written down last, in one step: a reader sees
the table before a merge or after it, and one that was killed changed nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions.money import amount, money_double
from cartflow.operators.aggregates import ensure_event_time
from cartflow.operators.running import checkpointed
from cartflow.schema import LANDED_SCHEMA
from cartflow.sources.versions import VersionedFolder

_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


class LandedTable:
    """Landed events under ``path``; whole batches at a time, each batch as it landed last.

    One process lands and one merges, at the same time if need be. Landings
    that are merged and files that a merge has replaced are not read any more,
    and stay until someone removes them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.landings, self.merges = VersionedFolder(spark, f"{path}/landings"), VersionedFolder(spark, f"{path}/merges")

    def land(self, rows: DataFrame) -> None:
        """Adds whole batches. A batch that is there already, merged or not, is replaced."""
        self.landings.publish(rows.select(*LANDED_SCHEMA.names).write.parquet)

    def _merged(self) -> tuple[str, dict[str, str]]:
        """The last landing that is merged, and the folder of each event date."""
        merge = self.merges.current()
        dates = self.spark.read.parquet(f"{merge}/dates").collect() if merge else []
        return max((d.landing for d in dates), default=""), {d.date: d.folder for d in dates}

    def _landed_since(self, landing: str) -> DataFrame | None:
        """Rows of later landings, of each batch those that landed last."""
        folders = [f for f in self.landings.complete() if f.rsplit("/", 1)[1] > landing]
        if not folders:
            return None
        rows = self.spark.read.schema(LANDED_SCHEMA).parquet(*folders).withColumn("_landing", F.regexp_extract("_metadata.file_path", r"/(version-\d+-\w+)/[^/]*$", 1))
        last = rows.groupBy("batch_id").agg(F.max("_landing").alias("_landing"))
        return ensure_event_time(rows.join(last, ["batch_id", "_landing"], "left_semi")).select(*LANDED_SCHEMA.names, "event_date")

    def _of_dates(self, folders: list[str]) -> DataFrame:
        empty = self.spark.createDataFrame([], LANDED_SCHEMA).withColumn("event_date", F.lit(None).cast("date"))
        return self.spark.read.schema(empty.schema).parquet(*folders) if folders else empty

    def read(self) -> DataFrame:
        """All landed rows with their ``event_date``, repeats included."""
        landing, dates = self._merged()
        merged, new = self._of_dates(list(dates.values())), self._landed_since(landing)
        return merged if new is None else merged.join(new.select("batch_id").distinct(), "batch_id", "left_anti").select(new.columns).unionByName(new)

    def merge(self) -> None:
        """Merges what has landed since the last merge. Only dates that gain or lose rows are written anew."""
        landing, dates = self._merged()
        new = self._landed_since(landing)
        if new is None:
            return
        new, last = checkpointed(new), self.landings.current().rsplit("/", 1)[1]
        batches = new.select("batch_id", F.coalesce(F.col("event_date").cast("string"), F.lit(_NO_DATE)).alias("date")).distinct()
        merge = self.merges.current()
        before = self.spark.read.parquet(f"{merge}/batches") if merge else batches.limit(0)
        replaced = before.join(batches.select("batch_id").distinct(), "batch_id", "left_semi")
        touched = {r.date for r in batches.select("date").union(replaced.select("date")).distinct().collect()}

        kept = self._of_dates([dates[d] for d in touched if d in dates]).join(new.select("batch_id").distinct(), "batch_id", "left_anti")
        rows = kept.select(new.columns).unionByName(new).withColumn("date", F.col("event_date"))
        folder = f"{self.path}/files/{uuid.uuid4().hex}"
        rows.hint("rebalance", "date").write.partitionBy("date").parquet(folder)
        left = before.join(batches.select("batch_id").distinct(), "batch_id", "left_anti").unionByName(batches)

        def write(to: str) -> None:
            left.write.parquet(f"{to}/batches")
            filled = {r.date for r in left.select("date").distinct().collect()}
            now = {d: f"{folder}/date={d}" if d in touched else dates[d] for d in filled}
            self.spark.createDataFrame([(d, f, last) for d, f in now.items()], "date string, folder string, landing string").write.parquet(f"{to}/dates")

        self.merges.publish(write)


def describe_landed(table: LandedTable) -> DataFrame:
    """Per event date of the table: rows, batches, total, and the files that hold them."""
    rows = table.read().withColumn("_file", F.input_file_name())
    found = rows.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.sum(amount()).alias("_total"),
        F.count_distinct("_file").alias("file_count"),
    )
    return found.select("event_date", "row_count", "batch_count", "first_batch_id", "last_batch_id", money_double("_total").alias("daily_total"), "file_count")
