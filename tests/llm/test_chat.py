"""All conversations in these tests are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pytest

from flowlens.llm.chat import (
    audit_conversations,
    select_best_paths,
    format_reply_trees,
    format_turns,
)
from flowlens.llm.jobs import formatted_conversations
from flowlens.llm.templates import ChatTemplate
from flowlens.storage.scratch import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    add_clashing_columns,
    load_sample_rows,
    write_tables,
)
from tests.support import get_final_plan, get_sample_folder, collect_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def compute_digests(turns: list[tuple[str | None, str | None]]) -> dict:
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return {
        "n_turns": len(turns),
        "turns_sha256": sha256(
            "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns).encode()
        ).hexdigest(),
        "loss_chars": len(loss_text),
        "loss_sha256": sha256(loss_text.encode()).hexdigest(),
    }


def assert_round_trips(
    formatted_df, conversations: dict[int, list], template=ChatTemplate()
) -> None:
    audited = by_id(audit_conversations(formatted_df, template), "conv_id")
    assert audited.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        assert {
            name: audited[conv_id][name] for name in compute_digests([])
        } == compute_digests(turns)


def test_sample_conversations_round_trip(spark):
    rows = sorted(
        load_sample_rows("conversations"), key=lambda row: (row["conv_id"], row["turn"])
    )
    conversations = groupby(rows, lambda row: row["conv_id"])
    expected = {
        key: [(row["role"], row["text"]) for row in group]
        for key, group in conversations
    }
    formatted_df = formatted_conversations(spark, get_sample_folder("sf0.01"))
    assert_round_trips(formatted_df, expected)
    plan = get_final_plan(formatted_df)
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow"))
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "[:]", "</s>", reserved=("<s>",))],
)
def test_role_and_text_cannot_inject_control_tokens(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        "<",
        "[",
        "\\",
        "$1",
        "😀",
        "\n",
    ]

    def generate_injection() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (
                rng.choice(["assistant", "assistant", generate_injection()]),
                generate_injection(),
            )
            for _ in range(length)
        ]
        for conv_id, length in enumerate([1, 2, 3, 4, 5, 8, 9, 500])
    }
    conversations[-1] = [
        (role, text) for text in EDGE_CASE_TEXTS for role in ("assistant", None)
    ]
    conversations[-2] = [("user", "nothing to learn")]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    formatted_df = format_turns(
        add_clashing_columns(spark.createDataFrame(rows, TURN_SCHEMA)), template
    )
    assert_round_trips(formatted_df, conversations, template)
    for row in formatted_df.collect():
        assert [row.text.count(control) for control in template.controls] == [
            row.n_turns
        ] * 3 + [0] * len(template.reserved)


def test_sorts_null_turns_last_and_keeps_duplicate_rows(spark):
    rows = [
        (1, None, "user", "z"),
        *((1, 5, "user", text) for text in "bba"),
        (None, 0, "user", "x"),
    ]
    formatted_df = format_turns(spark.createDataFrame(rows, TURN_SCHEMA))
    assert_round_trips(formatted_df, {1: [("user", text) for text in "abbz"]})


def test_formats_best_branch_with_loss_mask(spark):
    rows = [
        (1, 10, None, "user", "Hi", 1.0),
        (1, 11, 10, "assistant", "Go away", 0.0),
        (1, 12, 10, "assistant", "Hé</s>", 5.0),
        (1, 12, 10, "assistant", "Hé</s>", 5.0),
    ]
    (best,) = format_reply_trees(
        add_clashing_columns(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    ).collect()
    assert (
        best.text
        == "<|im_start|>user<|im_sep|>Hi<|im_end|><|im_start|>assistant<|im_sep|>Hé<\\/s><|im_end|>"
    )
    assert (best.score, best.n_turns, best.loss_spans) == (3.0, 2, [(69, 7)])


def test_branches_share_ancestor_messages(spark):
    rows = [
        (1, 30, None, "user", "Hi", 0.0),
        (1, 20, 30, "assistant", "Hello", 4.0),
        (1, 10, 20, "user", "Bye", 5.0),
        (1, 21, 30, "assistant", "Yes?", 2.0),
        (1, 22, 30, "assistant", "Go away", 0.0),
    ]
    formatted_df = format_reply_trees(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), branches=2
    )
    parsed_df = formatted_df.select(
        "branch", ChatTemplate().read_turns(formatted_df["text"])["text"]
    )
    assert dict(parsed_df.collect()) == {0: ["Hi", "Hello", "Bye"], 1: ["Hi", "Yes?"]}


def test_path_ranking_matches_leaf_to_root_traversal(spark):
    rng, rows, expected = random.Random(3), [], []
    for conv_id in range(25):
        ids = rng.sample(range(1000), rng.randrange(1, 60))
        parents = {
            node: rng.choice(ids[max(0, index - 3) : index] or [None, 5000])
            for index, node in enumerate(ids)
        }
        scores = {node: rng.choice([None, 0.0, 1.0, 2.0]) for node in ids}
        rows += [
            (conv_id, node, parents[node], "user", "", scores[node]) for node in ids
        ]
        paths = [[leaf] for leaf in set(ids) - set(parents.values())]
        for path in paths:
            while parents[path[0]] in parents:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[node] or 0 for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (conv_id, rank, *step)
            for rank, path in enumerate(paths[:3])
            for step in enumerate(path)
        ]
    best_paths_df = select_best_paths(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), branches=3
    )
    assert (
        collect_tuples(best_paths_df, "conv_id", "branch", "place", "message_id")
        == expected
    )


def test_excludes_cycles(spark):
    parents = {1: 1, 2: 3, 3: 4, 4: 2, 5: 4, 6: None, 7: 6, None: 7}
    rows = [
        (1, node, parent, "user", "", float("nan")) for node, parent in parents.items()
    ]
    assert collect_tuples(
        select_best_paths(spark.createDataFrame(rows, MESSAGE_SCHEMA), 9),
        "message_id",
        "score",
    ) == [(6, 0.0), (7, 0.0)]


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_conversations(
            format_turns(spark.createDataFrame([], TURN_SCHEMA))
        ).collect()
        == []
    )


def test_rejects_unparseable_templates():
    for markers in [
        ("<a>", "\n", "<b>"),
        ("<a>", "<b<c>", "<d>"),
        ("<a>", "<a>b", "<c>"),
        ("<a>", "<a>", "<b>"),
    ]:
        with pytest.raises(ValueError, match="control string"):
            ChatTemplate(*markers, reserved=())


def test_job_formats_best_branch_with_very_long_text(spark, tmp_path):
    # These turns are synthetic.
    answer = "a good answer " * 100_000
    turns = [
        (0, None, "user", "why?", None),
        (1, 0, "assistant", "poor", 0.1),
        (2, 0, "assistant", answer, 0.9),
    ]
    schema = (
        "conv_id long, turn int, parent_id int, role string, text string, score double"
    )
    source = write_tables(
        tmp_path,
        conversations=spark.createDataFrame([(1, *turn) for turn in turns], schema),
    )
    (row,) = formatted_conversations(spark, source).collect()
    assert row.n_turns == 2 and answer in row.text and "poor" not in row.text


@pytest.mark.parametrize("max_broadcast_keys", [0, 1000])
def test_deep_conversation_does_not_reprocess_shallow_conversations(
    spark, monkeypatch, max_broadcast_keys
):
    row_counts, original_store = [], Workspace.store

    def store_and_count(workspace: Workspace, df):
        row_counts.append((stored_df := original_store(workspace, df)).count())
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_and_count)
    monkeypatch.setattr("flowlens.llm.chat.MAX_BROADCAST_KEYS", max_broadcast_keys)
    turns = [
        (conv_id, turn)
        for conv_id, length in enumerate([17, *[2] * 200, 1])
        for turn in range(length)
    ]
    rows = [
        (conv_id, turn, turn - 1 if turn else None, "user", "", 0.0)
        for conv_id, turn in turns
    ]
    best_paths_df = select_best_paths(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    assert collect_tuples(best_paths_df, "conv_id", "place", "message_id") == [
        (conv_id, turn, turn) for conv_id, turn in turns
    ]
    assert row_counts[:6] == [418, 216, 15, 13, 9, 1]
