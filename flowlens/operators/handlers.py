"""Apply a user-defined work item handler to each row."""

import sys
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD, RAISE = "record", "raise"
MISSING_PARAMETER = "missing_parameter"
HANDLER_FAILED = "handler_failed"
ERROR_FIELDS = [
    StructField("error", StringType()),
    StructField("error_detail", StringType()),
]


def enrich_rows(
    df: DataFrame,
    handler: Callable[..., Mapping[str, object]],
    required: Sequence[str],
    result_schema: StructType | str,
    optional: Sequence[str] = (),
    on_error: str = RECORD,
) -> DataFrame:
    """Append the handler's result columns, `error` and `error_detail` to each row.

    The handler receives the `required` and `optional` columns as keyword arguments and returns a mapping matching
    `result_schema`. It is not called if a required value is null. With `on_error="record"`, a failure is recorded
    in that row's error columns; with `"raise"`, it fails the job. Spark retries tasks after an executor is lost,
    so the handler must be idempotent.

    Only the parameter columns are serialized to Python, in Arrow batches.
    """
    if on_error not in (RECORD, RAISE):
        raise ValueError(f"on_error is {RECORD!r} or {RAISE!r}, not {on_error!r}")
    parameters = [*required, *optional]
    if not parameters or not set(parameters) <= set(df.columns):
        raise ValueError(
            f"the parameters {parameters} must be one or more of the columns {df.columns}"
        )
    parsed_schema = (
        DataType.fromDDL(result_schema)
        if isinstance(result_schema, str)
        else result_schema
    )
    output_schema = StructType([*parsed_schema.toNullable(), *ERROR_FIELDS])
    conflicting_columns = sorted(set(output_schema.names) & set(df.columns))
    if conflicting_columns:
        raise ValueError(
            f"the rows already have the result columns {conflicting_columns}"
        )
    arrow_type = to_arrow_type(output_schema)

    def handle_error(error: str, detail: str) -> dict:
        if on_error == RAISE:
            raise RuntimeError(f"{error}: {detail}")
        return {"error": error, "error_detail": detail}

    def call_handler(arguments: dict) -> dict:
        missing = [name for name in required if arguments[name] is None]
        if missing:
            return handle_error(MISSING_PARAMETER, ", ".join(missing))
        try:
            return {**handler(**arguments), "error": None, "error_detail": None}
        except Exception as error:
            return handle_error(HANDLER_FAILED, repr(error))

    def validate_result(result: dict) -> dict:
        try:
            pa.scalar(result, arrow_type)
        except (pa.ArrowException, OverflowError, UnicodeError) as error:
            return handle_error(
                HANDLER_FAILED, f"the result does not fit its schema: {error!r}"
            )
        return result

    @F.arrow_udf(output_schema)
    def handle(batch: pa.Array) -> pa.Array:
        results = [call_handler(arguments) for arguments in batch.to_pylist()]
        try:
            return pa.array(results, arrow_type)
        except (pa.ArrowException, OverflowError, UnicodeError):
            return pa.array([validate_result(result) for result in results], arrow_type)

    # Mark the UDF as nondeterministic so that the optimizer never duplicates the call in a downstream filter.
    result_column = handle.asNondeterministic()(F.struct(*parameters))
    return df.withColumn("_outcome", result_column).select(*df.columns, "_outcome.*")
