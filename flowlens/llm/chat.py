"""Convert reply trees into training conversations using only DataFrame functions.

Each message's path to its root is built by pointer doubling with self-joins, so a tree of depth d takes log2(d) passes
over ids and scores. Leaves are then ranked by the score of their full path. The selected paths are expanded through
the same passes, and only then are the texts attached. A task collects only a tree's selected paths, never the tree.

A path drops out of the passes once it reaches its root, and enters the expansion at the first pass that it needs. The
extra passes for one deep conversation therefore write and shuffle only that conversation.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.blocks import text_or_empty
from flowlens.llm.templates import ChatTemplate
from flowlens.operators.joins import MAX_BROADCAST_KEYS, skew_join
from flowlens.operators.paging import top_per_key
from flowlens.storage.scratch import Workspace

MESSAGE_KEY = ["conv_id", "message_id"]
BRANCH_KEY = ["conv_id", "branch"]
# Path tables grow with the message count, but compress so well that Spark would consider them small enough to broadcast.
NO_BROADCAST_HINT = "merge"
LAST_TURN = 2**63 - 1


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows as linear trees in which each turn replies to the previous one.

    The output matches `format_reply_trees`. Paths are derived from the turn numbers alone, so texts are shuffled only
    once. Null turns sort last. Rows with the same turn, including duplicates, are all kept and ordered by role and
    text. Rows with a null `conv_id` are dropped.
    """
    message_id = F.coalesce(F.col("turn").cast("long"), F.lit(LAST_TURN)).alias(
        "message_id"
    )
    contents = turns.dropna(subset="conv_id").select(
        "conv_id", message_id, _content_struct().alias("content")
    )
    parent_id = F.lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    replies = (
        contents.select(*MESSAGE_KEY)
        .distinct()
        .withColumns({"parent_id": parent_id, "score": F.lit(0.0)})
    )
    return _format_paths(select_best_paths(replies), contents, template)


def format_reply_trees(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), branches: int = 1
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of each tree.

    The input columns are `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`.

    The output has `conv_id`, `branch` (zero-based rank), `score`, `n_turns`, the formatted `text` and `loss_spans`,
    which locates the escaped texts of the trained roles by zero-based code point offset. A null role or text is
    treated as empty. Other columns are ignored, and empty input produces empty output. See `select_best_paths` for
    other edge cases. Very long texts are not truncated, but each path must fit in a row.
    """
    paths = select_best_paths(messages, branches)
    contents = messages.groupBy(*MESSAGE_KEY).agg(
        F.max(_content_struct()).alias("content")
    )
    return _format_paths(
        paths,
        contents.join(paths.hint(NO_BROADCAST_HINT), MESSAGE_KEY, "left_semi"),
        template,
    )


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return `(conv_id, branch, score, place, message_id)` for each message on each tree's best root-to-leaf paths.

    A path's score is the mean of its message scores, treating null and NaN as 0. Ties go to the longer path and then
    to the lower leaf id. A message whose parent is null or missing is a root. Messages that lead into a cycle have no
    root and are dropped, as are rows with a null `conv_id` or `message_id`. Messages are deduplicated by keeping the
    row with the highest score.
    """
    with Workspace() as workspace:
        passes = _double_paths(_init_paths(messages), workspace)
        parents = (
            passes[0].select("conv_id", F.col("above").alias("message_id")).distinct()
        )
        leaves = _union_finished_paths(passes).join(
            parents.hint(NO_BROADCAST_HINT), MESSAGE_KEY, "left_anti"
        )
        scored = leaves.withColumn("score", F.col("total") / F.col("length"))
        best = top_per_key(
            scored,
            ["conv_id"],
            [F.desc("score"), F.desc("length"), F.asc("message_id")],
            branches,
        )
        leaf_steps = best.selectExpr(
            "conv_id",
            "position AS branch",
            "score",
            "length - 1 AS place",
            "message_id",
        )
        return workspace.keep(
            workspace.store(_expand_paths(workspace.store(leaf_steps), passes))
        )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums for reconciling them with their source.

    `turns_sha256` covers each turn's role and text, each followed by a line feed. `loss_chars` and `loss_sha256`
    cover the unescaped text under the loss mask.
    """
    parsed = formatted.select(
        *BRANCH_KEY,
        template.read_turns(F.col("text")).alias("turns"),
        template.read_trained_text(F.col("text"), F.col("loss_spans")).alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "branch",
    )


def _content_struct() -> Column:
    return F.struct(
        text_or_empty("role").alias("role"), text_or_empty("text").alias("text")
    )


def _format_paths(
    paths: DataFrame, contents: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Render one conversation per path from the `content` of its messages."""
    turns = _assign_contents_to_paths(paths, contents).withColumns(
        {
            "header": template.header(F.col("content.role")),
            "body": template.escape(F.col("content.text")),
        }
    )
    running_window = (
        Window.partitionBy(*BRANCH_KEY)
        .orderBy("place", "tie")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turn = F.concat("header", "body", F.lit(template.turn_end))
    start = (
        F.sum(F.length(turn)).over(running_window)
        - len(template.turn_end)
        - F.length("body")
    )
    span = F.struct(start.cast("int").alias("start"), F.length("body").alias("length"))
    turns_with_spans = turns.withColumn(
        "trained", F.col("content.role").isin(*template.trained_roles)
    ).select(
        *BRANCH_KEY,
        "score",
        "place",
        "tie",
        turn.alias("turn"),
        F.when(F.col("trained"), span).alias("span"),
    )
    return turns_with_spans.groupBy(*BRANCH_KEY, "score").agg(
        F.count("*").alias("n_turns"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("place", "tie", "turn")))["turn"], ""
        ).alias("text"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def _assign_contents_to_paths(paths: DataFrame, contents: DataFrame) -> DataFrame:
    """Emit each content row once per path through its message. `tie` orders the contents of the same message.

    A join would partition the texts by message and require a second shuffle to group them into conversations.
    Instead, both sides are unioned and partitioned by conversation up front.
    """
    steps = paths.select(
        *MESSAGE_KEY, F.struct("branch", "score", "place").alias("step")
    )
    combined = contents.unionByName(steps, allowMissingColumns=True).repartition(
        "conv_id"
    )
    message_window = Window.partitionBy(*MESSAGE_KEY).orderBy("content")
    unbounded_window = message_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_steps = combined.withColumns(
        {
            "steps": F.collect_list("step").over(unbounded_window),
            "tie": F.row_number().over(message_window),
        }
    )
    return with_steps.filter(F.col("content").isNotNull()).select(
        "conv_id", "content", "tie", F.inline("steps")
    )


def _init_paths(messages: DataFrame) -> DataFrame:
    """Initialize each message as a path of `length` 1, with its score in `total` and its parent id in `above`."""
    score = F.nanvl(F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    link = F.max(
        F.struct(score.alias("total"), F.col("parent_id").alias("above"))
    ).alias("link")
    links = messages.dropna(subset=MESSAGE_KEY).groupBy(*MESSAGE_KEY).agg(link)
    return links.select(
        *MESSAGE_KEY, "link.above", "link.total", F.lit(1).cast("long").alias("length")
    )


def _filter_open_paths(paths: DataFrame) -> DataFrame:
    return paths.filter(F.col("above").isNotNull())


def _union_finished_paths(passes: Sequence[DataFrame]) -> DataFrame:
    """Union the paths that have reached a root. Each appears only in the pass that finished it."""
    return reduce(DataFrame.union, passes).filter(F.col("above").isNull())


def _double_paths(links: DataFrame, workspace: Workspace) -> list[DataFrame]:
    """Extend paths towards their roots by pointer doubling and return the result of each pass.

    Pass `n` contains the paths that were open before it, each now of length `2**n` unless it has reached a root.
    """
    passes = [workspace.store(links)]
    prev_open_count = None
    while True:
        open_paths = _filter_open_paths(passes[-1])
        open_count = open_paths.count()
        # Each pass finishes some paths while any still lead to a root, so an unchanged count means only cycles remain.
        if open_count in (0, prev_open_count):
            return passes
        finished = _union_finished_paths(passes)
        if open_count <= MAX_BROADCAST_KEYS:
            finished = finished.join(
                F.broadcast(open_paths.select("conv_id")), "conv_id", "left_semi"
            )
        ancestors = open_paths.union(finished).toDF(
            "conv_id", "above", "upper_above", "upper_total", "upper_length"
        )
        extended = skew_join(
            open_paths, ancestors.hint(NO_BROADCAST_HINT), ["conv_id", "above"], "left"
        ).select(
            *MESSAGE_KEY,
            "upper_above",
            F.col("total") + F.coalesce("upper_total", F.lit(0.0)),
            F.col("length") + F.coalesce("upper_length", F.lit(0)),
        )
        passes.append(workspace.store(extended.toDF(*links.columns)))
        prev_open_count = open_count


def _expand_paths(leaf_steps: DataFrame, passes: Sequence[DataFrame]) -> DataFrame:
    """Reconstruct every step of the selected paths, starting from their leaves."""
    steps = leaf_steps.limit(0)
    for pass_index in reversed(range(len(passes) - 1)):
        distance = 2**pass_index
        new_leaves = leaf_steps.filter(
            F.col("place").between(distance, 2 * distance - 1)
        )
        steps = _add_ancestors(
            steps.union(new_leaves), _filter_open_paths(passes[pass_index]), distance
        )
    return steps.union(leaf_steps.filter(F.col("place") == 0))


def _add_ancestors(steps: DataFrame, paths: DataFrame, distance: int) -> DataFrame:
    """Add each step's ancestor `distance` levels up, if it has one, by looking it up in `paths`."""
    joined = skew_join(
        steps,
        paths.select(*MESSAGE_KEY, "above").hint(NO_BROADCAST_HINT),
        MESSAGE_KEY,
        "left",
    )
    current = F.struct("place", "message_id")
    ancestor = F.struct(
        (F.col("place") - distance).alias("place"), F.col("above").alias("message_id")
    )
    return joined.select(
        *BRANCH_KEY, "score", F.inline(F.array(current, ancestor))
    ).filter(F.col("place") >= 0)
