"""Append-only ledger of evaluated commands, from which current task statuses are derived.

Outcomes and new statuses share the same rows and are written in one atomic append, so an interrupted run never
leaves a command partially applied. Processing is idempotent: commands whose `seq` is already recorded are skipped.

An out-of-order command triggers a replay of its task only: commands with a higher `seq` are re-evaluated after it.
If a decision changes, the same append retracts the old entry and adds the new one. Nothing is overwritten,
so clients that received the old outcome can be notified.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import broadcast_if_small, skew_join
from flowlens.operators.latest import latest_rows
from flowlens.plans.commands.decisions import ACTIONS, OK, evaluate_commands
from flowlens.storage.scratch import Workspace
from flowlens.storage.tables import WRITTEN_IN_COLUMN, Store, UpsertTable

DECISION_COLUMNS = ["seq", "outcome", "new_status"]


def get_task_copy_table(store: Store, name: str) -> UpsertTable:
    """Return the copy of the task table maintained by `CommandLedger.update_copy`."""
    return store.upsert_table(
        name, partial(latest_rows, keys=["id"], order=WRITTEN_IN_COLUMN)
    )


class CommandLedger:
    """A ledger backed by the table `name`. Each entry has the `revision` that added it and a `retraction` flag.

    A ledger represents one history of the tasks, starting from their stored statuses, so each job has its own.
    """

    def __init__(self, store: Store, name: str):
        self._store = store
        self._table = store.table(name, partition_by=["retraction", "outcome"])

    def apply(
        self,
        commands: DataFrame,
        task: DataFrame,
        potential_owner: DataFrame,
        membership: DataFrame,
    ) -> None:
        """Evaluate and record commands not yet in the ledger, as if all commands had arrived in `seq` order."""
        if not self._table.exists():
            self._append(evaluate_commands(commands, task, potential_owner, membership))
            return
        with Workspace() as workspace:
            # Materialize the new commands so Spark sees their small size and filters scans to their tasks and users.
            new_commands = workspace.store(
                self._undecided(commands.filter(F.col("action").isin(ACTIONS)))
            )
            if new_commands.isEmpty():
                return
            first_new_seqs = new_commands.groupBy("task_id").agg(
                F.min("seq").alias("first_new")
            )
            needs_replay = F.col("seq") > F.col("first_new")
            history = workspace.store(
                skew_join(self.outcomes(), first_new_seqs, "task_id").filter(
                    needs_replay | (F.col("outcome") == OK)
                )
            )
            to_replay = history.filter(needs_replay).drop("first_new")
            pending_commands = new_commands.union(
                to_replay.select(new_commands.columns)
            )

            tasks = task.join(
                first_new_seqs.select(F.col("task_id").alias("id")), "id", "left_semi"
            )
            tasks = _apply_status_updates(
                tasks, _summarize_task_progress(history.filter(~needs_replay))
            )
            members = skew_join(
                membership,
                pending_commands.select("user_id").distinct(),
                "user_id",
                "left_semi",
            )
            decisions = evaluate_commands(
                pending_commands, tasks, potential_owner, members
            )
            if to_replay.isEmpty():
                self._append(decisions)
            else:
                decisions = workspace.store(decisions)
                self._append(
                    _find_changed_decisions(decisions, to_replay),
                    retracted=workspace.store(
                        _find_changed_decisions(to_replay, decisions)
                    ),
                )

    def outcomes(self) -> DataFrame:
        """Return the current decision for each command, with `outcome` and `new_status`."""
        manifest = self._table.manifest()
        entries = self._table.read(manifest.version)
        decisions = entries.filter(~F.col("retraction")).drop("retraction")
        if not manifest.notes["retractions"]:
            return decisions
        retractions = entries.filter("retraction").selectExpr(
            "seq AS undone_seq", "revision AS undone_in"
        )
        is_retracted = (F.col("seq") == F.col("undone_seq")) & (
            F.col("revision") < F.col("undone_in")
        )
        return decisions.join(
            broadcast_if_small(retractions, manifest.notes["retractions"]),
            is_retracted,
            "left_anti",
        )

    def retractions(self) -> DataFrame:
        """Return decisions retracted by late-arriving commands, each with the `revision` that retracted it."""
        return self._table.read().filter("retraction").drop("retraction")

    def rejected(self) -> DataFrame:
        """Return rejected commands, with the first failed check as their `outcome`."""
        return self.outcomes().filter(F.col("outcome") != OK)

    def update_copy(
        self, name: str, task: DataFrame, task_fingerprint: str | None
    ) -> None:
        """Sync the table `name` with the task table, applying all accepted commands.

        If `task_fingerprint` is set and unchanged, only tasks with status changes are upserted.
        """
        copy_table = get_task_copy_table(self._store, name)
        revision = self._table.manifest().version
        previous_notes = copy_table.manifest().notes
        notes = {"edition": task_fingerprint, "revision": revision}
        accepted = self.outcomes().filter(F.col("outcome") == OK)
        if (
            task_fingerprint is None
            or previous_notes.get("edition") != task_fingerprint
        ):
            copy_table.replace(
                _apply_status_updates(task, _summarize_task_progress(accepted)), notes
            )
        elif previous_notes["revision"] < revision:
            status_changes = self._table.read().filter(
                (F.col("outcome") == OK)
                & (F.col("revision") > previous_notes["revision"])
            )
            with Workspace() as workspace:
                changed_ids = workspace.store(
                    status_changes.select("task_id").distinct()
                )
                progress = _summarize_task_progress(
                    accepted.join(changed_ids, "task_id", "left_semi")
                )
                copy_table.upsert(
                    _apply_status_updates(
                        task.join(changed_ids.toDF("id"), "id", "left_semi"), progress
                    ),
                    notes=notes,
                )

    def task_summary(self, task: DataFrame) -> DataFrame:
        """Return each task's initial and current status, with counts of accepted and rejected commands for its id."""
        tasks = task.selectExpr("id AS task_id", "status AS old_status")
        with_counts = tasks.join(
            _summarize_task_progress(self.outcomes()), "task_id", "left"
        ).fillna({"accepted": 0, "rejected": 0})
        status = F.coalesce("new_status", "old_status").alias("status")
        return with_counts.select(
            "task_id", "old_status", status, "accepted", "rejected"
        )

    def _undecided(self, commands: DataFrame) -> DataFrame:
        # The lower bound lets the scan use file statistics to skip files from earlier batches.
        min_seq = commands.agg(F.min("seq")).first()[0]
        return commands.join(
            self._table.read().filter(F.col("seq") >= F.lit(min_seq)),
            "seq",
            "left_anti",
        )

    def _append(self, decisions: DataFrame, retracted: DataFrame | None = None) -> None:
        manifest = self._table.manifest()
        entries = decisions.withColumn("retraction", F.lit(False))
        retraction_count = manifest.notes.get("retractions", 0)
        if retracted is not None:
            entries = entries.unionByName(
                retracted.drop("revision").withColumn("retraction", F.lit(True))
            )
            retraction_count += retracted.count()
        revision = F.lit(manifest.version + 1).cast("long")
        self._table.append(
            entries.withColumn("revision", revision),
            notes={"retractions": retraction_count},
        )


def _find_changed_decisions(decisions: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the decisions that are missing or different in `baseline`."""
    baseline_decisions = baseline.select(F.struct(DECISION_COLUMNS).alias("theirs"))
    return decisions.join(
        baseline_decisions, F.struct(DECISION_COLUMNS) == F.col("theirs"), "left_anti"
    )


def _summarize_task_progress(outcomes: DataFrame) -> DataFrame:
    """Return each task's command counts and the `new_status` from its latest accepted command, if any."""
    is_accepted = F.col("outcome") == OK
    return outcomes.groupBy("task_id").agg(
        F.max_by("new_status", F.when(is_accepted, F.col("seq"))).alias("new_status"),
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(~is_accepted).alias("rejected"),
    )


def _apply_status_updates(task: DataFrame, progress: DataFrame) -> DataFrame:
    joined = task.join(
        progress.select(F.col("task_id").alias("id"), "new_status"), "id", "left"
    )
    return joined.withColumn("status", F.coalesce("new_status", "status")).select(
        task.columns
    )
