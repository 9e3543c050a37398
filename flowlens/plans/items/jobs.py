"""Item payloads: load, explode and enrich fetched JSON lists."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import handlers
from flowlens.plans.items import payloads
from flowlens.sources.files import read_payload_files
from flowlens.sources.history import Source, read_table
from flowlens.storage.tables import Store

DOCUMENT_FIELDS = {
    "item_id": {"key": "id", "type": "integer"},
    "title": {"key": "title", "type": "string"},
    "url": {"key": "url", "type": "string"},
    "pages": {"key": "pages", "type": "integer"},
}


def load_items(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    payload_folder: str | None = None,
) -> DataFrame:
    """Parse all fetched payloads, or the files in `payload_folder`, and save the item lists and failed payloads."""
    store = Store(spark, output)
    raw_payloads = (
        _read_fetched_payloads(spark, source)
        if payload_folder is None
        else read_payload_files(spark, payload_folder)
    )
    results = payloads.prepare_for_storage(
        payloads.parse_item_lists(raw_payloads)
    ).withColumn("failed", F.col("error").isNotNull())
    stored = store.save("item_lists", results, partition_by=["failed"])
    store.save(
        "failed_payloads",
        stored.filter("failed").select(*raw_payloads.columns, "error"),
    )
    return stored.drop("body", "items", "failed")


def explode_items(
    spark: SparkSession,
    source: Source,
    fields: Mapping[str, Mapping[str, str]] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Explode each parsed list into one row per item, with its position and typed fields."""
    return payloads.item_rows(
        payloads.parse_item_lists(_read_fetched_payloads(spark, source)),
        "response_id",
        fields,
    )


def enrich_rows(
    spark: SparkSession,
    source: Source,
    handler: Callable[..., Mapping[str, object]] = payloads.fingerprint,
    required: Sequence[str] = ("name",),
    optional: Sequence[str] = ("body",),
    result_schema: str = "body_bytes long, checksum string",
    on_error: str = handlers.RECORD,
) -> DataFrame:
    """Call a work item handler for every fetched payload, and append its results or error as columns."""
    enriched = handlers.enrich_rows(
        _read_fetched_payloads(spark, source),
        handler,
        required,
        result_schema,
        optional,
        on_error,
    )
    return enriched.drop("work_item_id", "body", "error_detail")


def _read_fetched_payloads(spark: SparkSession, source: Source) -> DataFrame:
    responses = read_table(spark, source, "http_response").filter(
        F.col("kind") == "items"
    )
    return responses.select("response_id", "work_item_id", "name", "body")
