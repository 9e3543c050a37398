"""Read a growing table incrementally and in place, so that the cost of a rerun scales with the new data.

Each consumer tracks the set of ids delivered to it. A run scans only the gaps in that set, which finds both new and
late-arriving rows, and plans them as a few batches (*deliveries*) in ascending order. A delivery is a set of ids used
to filter the source, not a copy of the rows. It is unchanged if the source grows before an interrupted run resumes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.joins import broadcast_if_small
from flowlens.sources import id_sets
from flowlens.sources.history import Source, is_database, read_table
from flowlens.sources.id_sets import Span
from flowlens.sources.schemas import ROW_KEYS
from flowlens.storage.files import Folder, VersionedDocument
from flowlens.storage.tables import StoredTable, VersionedTable

NUM_DELIVERIES = 3
# Only the longest intervals are kept. Ids in the others are rescanned and then filtered out by their bitmasks.
MAX_INTERVALS = 64
INTERVAL_KINDS = "solid", "ragged"


@dataclass(frozen=True)
class ReplayFeed:
    """An incremental feed of a source table. Each key is delivered once; later duplicates and updates are skipped."""

    spark: SparkSession
    source: Source
    table: str
    deliveries: int = NUM_DELIVERIES

    def backlog(self, state_folder: str) -> "Backlog":
        """Return the backlog of the consumer identified by `state_folder`."""
        df = read_table(self.spark, self.source, self.table)
        is_snapshot = not is_database(self.source)
        return Backlog(
            df,
            ROW_KEYS[self.table],
            f"{state_folder}/{self.table}",
            self.deliveries,
            is_snapshot,
        )

    def unread(self, target: VersionedTable) -> Iterator[DataFrame]:
        """Iterate over the deliveries not yet loaded into `target`. The last one may repeat after an interruption."""
        return iter(self.backlog(f"{target.path}/replays"))


class Backlog:
    """A consumer's pending deliveries: those left by an interrupted run, plus those planned for all new rows.

    An empty table produces one empty delivery, so that jobs still write output. `is_snapshot` means that every scan
    of `df` returns the same rows, as with a file source that was listed once.
    """

    def __init__(
        self,
        df: DataFrame,
        key: list[str],
        folder: str,
        deliveries: int,
        is_snapshot: bool = False,
    ):
        spark = df.sparkSession
        self._rows, self._key = df, key
        self._masks = StoredTable(spark, f"{folder}/ids")
        self._tickets = Folder(spark, f"{folder}/tickets")
        self._document = VersionedDocument(spark, f"{folder}/progress")
        self._version = self._document.latest_version()
        self._state = self._document.read(self._version) or {
            "loaded": [],
            "pending": [],
            "issued": 0,
            "load": 0,
        }
        # On the first run over a snapshot, the bitmasks contain every row's id, so they filter nothing out.
        self._takes_all = is_snapshot and len(key) == 1 and not self._masks.exists()
        self._plan(deliveries)

    def __iter__(self) -> Iterator[DataFrame]:
        """Yield each delivery's rows. A delivery is marked complete when the caller requests the next one."""
        while pending := self._state["pending"]:
            yield self._rows_of(pending[:1])
            self._save(pending=pending[1:])

    def rows(self) -> DataFrame:
        """Return the rows of all pending deliveries. Call `finish` once they are loaded."""
        return reduce(
            DataFrame.union, map(self._rows_of, self._plans()), self._rows.limit(0)
        )

    def stream(self) -> DataFrame:
        """Return a stream with one delivery per micro-batch. Call `finish` once its query has caught up.

        Spark tracks and checkpoints one marker file (ticket) per delivery. Each micro-batch scans the backlog and keeps
        the rows for its ticket. Only those rows are shuffled, and only if there are too many bitmasks to broadcast.
        """
        for delivery in self._state["pending"]:
            if not self._tickets.has(file_name := f"{delivery['number']:010d}"):
                self._tickets.write_new_text(file_name, str(delivery["number"]))
        reader = self._rows.sparkSession.readStream.options(
            maxFilesPerTrigger=1, maxFileAge="36500d"
        )
        return self._rows_for(
            reader.text(self._tickets.path).select(
                F.col("value").cast("long").alias("ticket")
            )
        )

    def finish(self) -> None:
        self._save(pending=[])

    def _plan(self, num_deliveries: int) -> None:
        loaded, known_masks = self._state["loaded"], None
        if self._masks.exists():
            loaded = self._loaded_intervals()
            known_masks = self._masks.read().filter(
                id_sets.overlaps_intervals(id_sets.find_gaps(loaded))
            )
        candidates_df = self._rows.filter(
            id_sets.within(self._key[-1], id_sets.find_gaps(loaded))
        )
        # A run interrupted before saving its plan may have left bitmasks from an earlier load, so plan those too.
        load_range = self._state["load"] + 1, self._masks.manifest().version + 1
        self._masks.append(
            id_sets.build_new_bitmasks(
                candidates_df, self._key, known_masks
            ).withColumn("load", F.lit(load_range[1]))
        )
        span_groups = _partition_spans(
            id_sets.spans(
                self._masks.read().filter(F.col("load").between(*load_range))
            ),
            num_deliveries,
        )
        num_issued = self._state["issued"]
        new_deliveries = [
            {
                "number": number,
                "loads": load_range,
                "solid": id_sets.merge_intervals(
                    span for span in group if self._is_solid(span)
                ),
                "ragged": id_sets.merge_intervals(
                    span for span in group if not self._is_solid(span)
                ),
                "masks": sum(span.masks for span in group if not self._is_solid(span)),
            }
            for number, group in enumerate(
                span_groups if span_groups or num_issued else [[]], start=num_issued + 1
            )
        ]
        self._save(
            loaded=loaded,
            pending=self._state["pending"] + new_deliveries,
            issued=num_issued + len(new_deliveries),
            load=load_range[1],
        )

    def _loaded_intervals(self) -> list[tuple[int, int]]:
        """Return the intervals in which every id is known. Each run narrows the gaps by recomputing their spans."""
        gaps = id_sets.find_gaps(self._state["loaded"])
        gap_spans = id_sets.spans(
            self._masks.read().filter(id_sets.overlaps_intervals(gaps)),
            [low for low, _ in gaps],
        )
        loaded = id_sets.merge_intervals(
            [*self._state["loaded"], *filter(self._is_solid, gap_spans)]
        )
        return sorted(
            sorted(loaded, key=lambda interval: interval[0] - interval[1])[
                :MAX_INTERVALS
            ]
        )

    def _is_solid(self, span: Span) -> bool:
        """Return whether the span is contiguous. File-scoped ids never qualify, since another file can reuse them."""
        return span.is_solid and len(self._key) == 1

    def _plans(self) -> list[list[dict]]:
        """Return the pending deliveries, grouped by the run that planned them."""
        return [
            list(group)
            for _, group in groupby(
                self._state["pending"], lambda delivery: delivery["loads"]
            )
        ]

    def _rows_for(self, tickets: DataFrame) -> DataFrame:
        """Return the rows of the tickets' deliveries, filtering by interval first so only they are joined to bitmasks.

        `tickets` must appear only once in the query plan, since a checkpoint counts each stream reference as a source.
        """
        id_column = self._key[-1]
        num_masks = 0
        mask_dfs = []
        df = self._rows.limit(0).withColumns(
            {"ticket": F.col(id_column), "ragged_in": F.col(id_column)}
        )
        for plan_index, plan in enumerate(self._plans()):
            delivery_number = F.coalesce(
                *(
                    F.when(
                        id_sets.within(
                            id_column,
                            _merge_delivery_intervals([delivery], *INTERVAL_KINDS),
                        ),
                        delivery["number"],
                    )
                    for delivery in plan
                )
            )
            sparse_plan_index = F.when(
                id_sets.within(
                    id_column,
                    sparse_intervals := _merge_delivery_intervals(plan, "ragged"),
                ),
                plan_index,
            )
            candidates_df = self._rows.filter(
                id_sets.within(
                    id_column, _merge_delivery_intervals(plan, *INTERVAL_KINDS)
                )
            )
            df = df.union(
                candidates_df.withColumns(
                    {"ticket": delivery_number, "ragged_in": sparse_plan_index}
                )
            )
            if sparse_intervals and not self._takes_all:
                mask_dfs.append(
                    self._masks_of(plan).withColumn("ragged_in", F.lit(plan_index))
                )
                num_masks += sum(delivery["masks"] for delivery in plan)
        # Each micro-batch has a single ticket, so it is cheap to broadcast.
        df = F.broadcast(tickets).join(df, "ticket")
        if mask_dfs:
            all_masks = broadcast_if_small(reduce(DataFrame.union, mask_dfs), num_masks)
            df = id_sets.filter_members_or_exempt(
                F.col("row.ragged_in").isNull(),
                df,
                ["ragged_in", *self._key],
                all_masks,
            )
        return df.drop("ticket", "ragged_in")

    def _rows_of(self, deliveries: list[dict]) -> DataFrame:
        """Return the rows of deliveries that were planned together. Only sparse (`ragged`) intervals need bitmasks."""
        df = self._rows.filter(
            id_sets.within(
                self._key[-1], _merge_delivery_intervals(deliveries, "solid")
            )
        )
        if sparse_intervals := _merge_delivery_intervals(deliveries, "ragged"):
            masks = broadcast_if_small(
                self._masks_of(deliveries),
                sum(delivery["masks"] for delivery in deliveries),
            )
            candidates_df = self._rows.filter(
                id_sets.within(self._key[-1], sparse_intervals)
            )
            df = df.union(id_sets.members(candidates_df, self._key, masks))
        return df

    def _masks_of(self, deliveries: list[dict]) -> DataFrame:
        overlaps_sparse = id_sets.overlaps_intervals(
            _merge_delivery_intervals(deliveries, "ragged")
        )
        return self._masks.read().filter(
            F.col("load").between(*deliveries[0]["loads"]) & overlaps_sparse
        )

    def _save(self, **changes: object) -> None:
        self._version, self._state = self._version + 1, {**self._state, **changes}
        self._document.write(self._version, self._state)


def _merge_delivery_intervals(
    deliveries: list[dict], *kinds: str
) -> list[tuple[int, int]]:
    return id_sets.merge_intervals(
        interval
        for delivery in deliveries
        for kind in kinds
        for interval in delivery[kind]
    )


def _partition_spans(spans: list[Span], count: int) -> list[list[Span]]:
    """Partition the spans into up to `count` groups of similar size, splitting each span first if there are too few."""
    if len(spans) < count:
        span_boundaries = [
            [
                span.low + (span.high + 1 - span.low) * i // count
                for i in range(count + 1)
            ]
            for span in spans
        ]
        subranges = (
            (span, low, stop)
            for span, boundaries in zip(spans, span_boundaries)
            for low, stop in zip(boundaries, boundaries[1:])
        )
        spans = [
            span._replace(low=low, high=stop - 1)
            for span, low, stop in subranges
            if low < stop
        ]
    groups = (
        spans[len(spans) * i // count : len(spans) * (i + 1) // count]
        for i in range(count)
    )
    return [group for group in groups if group]
