"""Streaming sink that maintains the latest value of every variable."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.joins import MAX_BROADCAST_KEYS
from flowlens.operators.latest import latest_rows
from flowlens.plans.variables.values import union_variable_writes
from flowlens.storage.tables import WRITTEN_IN_COLUMN, Store
from flowlens.streaming import runner

# Rows are sorted by these keys, which is fastest with a high-cardinality leading column.
HOLDER_KEY = ["holder_id", "scope"]
VARIABLE_KEY = [*HOLDER_KEY, "name"]

get_latest_writes = partial(latest_rows, keys=VARIABLE_KEY)


class LatestVariablesSink:
    """Sink for `latest_variables`. Keeps the write with the highest id, so stale and duplicate writes have no effect.

    The query is stateless: all state lives in the table, and the cost of a batch is independent of the table's size.
    """

    def __init__(self, store: Store):
        self._store = store
        self._table = store.upsert_table("latest_variables", _deduplicate_upserts)

    def start(
        self,
        task_variables: DataFrame,
        process_variables: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        return runner.start(
            union_variable_writes(task_variables, process_variables),
            self._store,
            "latest_variables",
            self._upsert,
            interval,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _upsert(self, writes: DataFrame, batch_tag: str) -> None:
        self._table.upsert(get_latest_writes(writes), batch_tag)


def _deduplicate_upserts(stored: DataFrame) -> DataFrame:
    """Return the latest write per variable, shuffling only the rows that may have been superseded.

    Only holders that appear in multiple upserts can have such rows. They are matched by a hash with few enough
    buckets to broadcast. A hash collision only causes another holder's rows to be deduplicated unnecessarily.
    """
    holder_hash = F.pmod(F.hash(*HOLDER_KEY), MAX_BROADCAST_KEYS)
    holders = stored.groupBy(HOLDER_KEY).agg(
        (F.min(WRITTEN_IN_COLUMN) < F.max(WRITTEN_IN_COLUMN)).alias("is_rewritten")
    )
    rewritten_hashes = F.broadcast(
        holders.filter("is_rewritten").select(holder_hash.alias("hash")).distinct()
    )
    unique_rows, possible_duplicates = (
        stored.join(rewritten_hashes, holder_hash == F.col("hash"), how)
        for how in ("left_anti", "left_semi")
    )
    # A variable is unique within each of the table's few directories, so map-side aggregation would only add a sort.
    return unique_rows.unionByName(
        get_latest_writes(possible_duplicates.repartition(*VARIABLE_KEY))
    )
