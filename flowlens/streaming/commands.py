"""Process a stream of task commands and record their outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowlens.plans.commands.ledger import CommandLedger
from flowlens.storage.tables import Store
from flowlens.streaming import runner
from flowlens.streaming.runner import Lookup

LEDGER_TABLE = "streamed_command_outcomes"


class CommandOutcomeSink:
    """Appends each batch's outcomes to a command ledger, which persists task statuses across batches."""

    def __init__(
        self, store: Store, task: Lookup, potential_owner: Lookup, membership: Lookup
    ):
        self._store = store
        self._ledger = CommandLedger(store, LEDGER_TABLE)
        self._lookups = task, potential_owner, membership

    def start(self, commands: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query. An out-of-order command causes later commands for the same task to be reprocessed."""
        return runner.start(commands, self._store, LEDGER_TABLE, self._answer, interval)

    def read(self) -> DataFrame:
        return self._ledger.outcomes().select(
            "seq", "task_id", "action", "outcome", "new_status"
        )

    def _answer(self, commands: DataFrame, tag: str) -> None:
        self._ledger.apply(commands, *(lookup() for lookup in self._lookups))
