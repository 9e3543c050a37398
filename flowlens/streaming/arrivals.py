"""Deduplicated stream history, for queries that must retain every row received."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import MAX_BROADCAST_KEYS
from flowlens.storage.tables import StoredTable

ARRIVAL_BATCH_COLUMN = "_arrived_in"


class DeduplicatedTable:
    """A table with one row per `id`, tagged with the batch in which it first arrived."""

    def __init__(self, table: StoredTable):
        self._table = table

    def add(self, batch: DataFrame, tag: str) -> None:
        """Append a batch, dropping duplicate and previously stored ids. `batch` is evaluated more than once."""
        new_rows = batch.dropDuplicates(["id"])
        if self._table.exists():
            new_rows = new_rows.join(
                prefilter_by_batch_keys(self.read().select("id"), batch, "id"),
                "id",
                "left_anti",
            )
        self._table.append(new_rows.withColumn(ARRIVAL_BATCH_COLUMN, F.lit(tag)), tag)

    def read(self) -> DataFrame:
        return self._table.read()

    def of(self, tag: str) -> DataFrame:
        return self.read().filter(F.col(ARRIVAL_BATCH_COLUMN) == tag)

    def before(self, last_tag: str) -> DataFrame:
        return self.read().filter(F.col(ARRIVAL_BATCH_COLUMN) != last_tag)


def prefilter_by_batch_keys(
    history: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Return a superset of the `history` rows whose `key` appears in `batch`.

    Filtering on the batch's key range enables file skipping. For a small batch, a broadcast semi join also filters
    on the exact keys before any shuffle.
    """
    min_key, max_key, count = batch.agg(F.min(key), F.max(key), F.count(key)).first()
    in_range = history.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))
    return (
        in_range.join(F.broadcast(batch.select(key)), key, "left_semi")
        if count <= MAX_BROADCAST_KEYS
        else in_range
    )
