"""Deduplicated archive of task events that handles redelivered and late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.plans.events.tracking import deduplicate_events
from flowlens.storage.tables import Store


class EventArchive:
    """The `merged_events` table, partitioned by month and clustered by day."""

    def __init__(self, store: Store):
        self.table = store.table("merged_events", partition_by=["log_month"])

    def merge(self, batch: DataFrame) -> None:
        """Append the events in `batch` that are not already archived.

        Redelivered events keep their timestamp, so only the days present in the batch are scanned for duplicates.
        """
        with_dates = batch.withColumn("log_day", F.to_date("log_time")).withColumn(
            "log_month", F.trunc("log_day", "month")
        )
        events = deduplicate_events(with_dates)
        if self.table.exists():
            days, months = with_dates.agg(
                F.collect_set("log_day"), F.collect_set("log_month")
            ).first()
            existing_events = self.table.read().filter(
                F.col("log_month").isin(months) & F.col("log_day").isin(days)
            )
            events = events.join(existing_events, "id", "left_anti")
        self.table.append(
            events.hint("rebalance", "log_day").sortWithinPartitions(
                "log_month", "log_day", "id"
            )
        )

    def daily_summary(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy("log_day", "type")
            .agg(
                F.count("*").alias("events"),
                F.count_distinct("task_id").alias("tasks"),
                F.min("id").alias("first_id"),
                F.max("id").alias("last_id"),
            )
        )
