"""The stored article table: a base and a log of what loads changed since.

    base/v=<n>/      all articles after the first n batches of loads
    changes/v=<n>/   the articles that batch n inserted or changed, with their new values
    loads/v=<n>/     the responses that batch n applied, written last

A batch writes only what it changes.  Readers merge the latest base with the changes after
it, and ``compact`` writes a new base when the log has grown.  A batch counts once its
loads are stored, so one that died midway is computed again from the same state, and
responses that were applied before are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import news as N
from candela.sources.tables import VersionedTable


class ArticleTable:
    def __init__(self, spark: SparkSession, root: str):
        self.base, self.log, self.loads = (VersionedTable(spark, f"{root}/{part}") for part in ("base", "changes", "loads"))

    def start(self, archive: DataFrame) -> ArticleTable:
        """Take ``archive`` as the first base, unless the table has one."""
        if self.base.latest_version() is None:
            self.base.commit(archive.select(*N.STORED_COLUMNS), 0)
        return self

    def batches(self) -> int:
        last = self.loads.latest_version()
        return 0 if last is None else last + 1

    def read(self, batches: int | None = None) -> DataFrame:
        """The articles after ``batches`` batches, or after all."""
        batches = self.batches() if batches is None else batches
        first = self.base.latest_version(before=batches + 1)
        changes = self.log.read_all(first, batches)
        stored = self.base.read(before=batches + 1)
        return stored if changes is None else N.apply_changes(stored, changes)

    def changes(self) -> DataFrame | None:
        """Every logged change, or None before the first batch."""
        return self.log.read_all(0, self.batches())

    def apply(self, responses: DataFrame, batch: int | None = None, load: Column | None = None) -> DataFrame:
        """Upsert search responses as the next batch, or again as ``batch``; its changes.

        Each response is a load of its own, applied in the order of its id.  With a constant
        ``load`` all are one load, in which a url's first article counts.
        """
        batch = self.batches() if batch is None else batch
        applied = self.loads.read_all(0, batch)
        if applied is not None:
            responses = responses.join(applied, "response_id", "left_anti")
        changes = N.article_changes(self.read(batch), N.flatten_articles(responses), F.col("response_id") if load is None else load)
        self.log.commit(changes.withColumn("batch", F.lit(batch)).withColumn("logged_at", F.current_timestamp().cast("timestamp_ntz")), batch)
        self.loads.commit(responses.select("response_id").distinct(), batch)
        return self.log.read(before=batch + 1)

    def compact(self) -> None:
        """Fold the log into a new base."""
        if self.base.latest_version() != self.batches():
            self.base.commit(self.read(), self.batches())
