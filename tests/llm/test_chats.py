"""Test reply trees against a local traversal and the chat template by round trip.

All conversations are synthetic.
"""

import random
from hashlib import sha256
from statistics import mean

from quotawatch.llm import chat_template
from quotawatch.llm.inputs import SCHEMAS
from quotawatch.llm.reply_trees import select_best_branches, link_turns
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import collect_rows, sorted_rows

MESSAGES_SCHEMA = "conv_id BIGINT, message_id INT, parent_id INT, role STRING, text STRING, score DOUBLE"
CHATS_SCHEMA = "conv_id BIGINT, turns ARRAY<STRUCT<role: STRING, text: STRING>>"


def branch_texts(branches):
    return sorted_rows(branches, "conv_id", "branch", "turns.text")


def test_best_branches_match_local_traversal(spark):
    rng, rows, expected = random.Random(1), [], []
    for tree in range(12):
        paths, scores = {0: [0]}, [rng.randint(0, 3) for _ in range(1 + 6 * tree)]
        for node in range(1, len(scores)):
            paths[node] = [*paths[rng.randint(max(0, node - 3), node - 1)], node]
        parents = {node: path[-2] if node else None for node, path in paths.items()}
        rows += [
            (tree, node, parents[node], "user", str(node), scores[node])
            for node in paths
        ]
        leaf_paths = [
            path for node, path in paths.items() if node not in parents.values()
        ]
        leaf_paths.sort(
            key=lambda path: (
                -mean(scores[node] for node in path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (tree, n, list(map(str, path))) for n, path in enumerate(leaf_paths[:2], 1)
        ]
    rng.shuffle(rows)
    messages = with_conflicting_columns(table(spark, rows, MESSAGES_SCHEMA))
    assert branch_texts(select_best_branches(messages, per_tree=2)) == expected


def test_handles_malformed_trees(spark):
    edges = [(1, 1, 2), (1, 2, 1), (1, 3, 2), (1, 4, 4), (2, 5, 99), (2, None, 5)]
    rows = [
        (*edge, "user", str(edge[1]), None)
        for edge in [*edges, (None, 1, None), (None, 2, 1)]
    ]
    rows += [(2, 6, 5, "user", "worse", 1.0), *[(2, 6, 5, None, None, 2.0)] * 2]
    actual = branch_texts(
        select_best_branches(table(spark, rows, MESSAGES_SCHEMA), per_tree=9)
    )
    assert actual == [(None, 1, ["1", "2"]), (2, 1, ["5", ""])]


def test_flat_conversation_keeps_all_turns_in_order(spark):
    rows = [(1, None, "user", "d"), (1, 9, "user", "c"), (1, 2, "system", "a")]
    rows += [(1, 2, "user", "b")] * 2
    turns = table(spark, rows, SCHEMAS["conversations"])
    assert branch_texts(select_best_branches(link_turns(turns))) == [
        (1, 1, list("abbcd"))
    ]
    assert (
        chat_template.format_chats(
            select_best_branches(link_turns(turns.limit(0)))
        ).collect()
        == []
    )


def test_long_conversations_are_segmented_and_round_trip(spark):
    lengths = {None: 5, 1: 1, 2: 4, 3: 8, 4: 15}
    rows = []
    expected = []
    for conv_id, length in lengths.items():
        chat = [(("user", "assistant")[n % 2], f"é</turn>{n}") for n in range(length)]
        turn_numbers = [*range(-9, 3 * length - 12, 3), None]
        rows += [
            (conv_id, number, *turn)
            for number, turn in zip(turn_numbers, chat, strict=True)
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        trained_text = "".join(text for _, text in chat[1::2])
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, trained_text)
        ]
        formatted_length = len(transcript) + 19 * length
        expected.append(
            (
                conv_id,
                length,
                digests[0],
                len(trained_text),
                digests[1],
                formatted_length,
            )
        )
    random.Random(3).shuffle(rows)
    turns = with_conflicting_columns(
        table(spark, rows, SCHEMAS["conversations"]), "stretch", "before"
    )
    branches = select_best_branches(link_turns(turns, stretch_turns=7), segment_turns=4)
    segment_sizes = branches.filter("conv_id = 4").selectExpr(
        "segment", "segments", "size(turns)"
    )
    assert sorted_rows(segment_sizes) == [(0, 4, 4), (1, 4, 4), (2, 4, 4), (3, 4, 3)]
    audit = chat_template.audit_branches(chat_template.format_chats(branches))
    assert sorted_rows(audit) == expected


def test_any_content_round_trips_and_loss_covers_only_assistant_turns(spark):
    rng = random.Random(2)
    fragments = [
        "<turn>",
        "<text>",
        "</turn>",
        "\n",
        "\\",
        "<",
        "turn>",
        "t",
        "/",
        "🙂",
        "$1",
        "###",
    ]

    def random_content():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def random_turn():
        return rng.choice(["user", "assistant", random_content()]), random_content()

    chats = [[random_turn() for _ in range(rng.randint(0, 5))] for _ in range(400)]
    chats.append([("assistant", "<turn>é\\" * 200_000)])
    chats.append([("assistant", "\ufeffa"), ("assistant", "\ufffe\x00")])
    input_df = with_conflicting_columns(
        table(spark, enumerate(chats), CHATS_SCHEMA), "formatted"
    )
    parsed_df = chat_template.format_chats(input_df).select(
        chat_template.parse_turns("formatted"),
        chat_template.extract_trained_text("formatted", "loss_spans"),
        "formatted",
    )
    for chat, (turns, trained_text, formatted) in zip(
        chats, parsed_df.collect(), strict=True
    ):
        assert list(map(tuple, turns)) == chat
        assert trained_text == "".join(
            text for role, text in chat if role == "assistant"
        )
        assert {formatted.count(marker) for marker in fragments[:3]} == {len(chat)}


def test_template_produces_expected_text_and_loss_spans(spark):
    chats = table(
        spark, [(1, [(None, None), ("assistant", "é</turn>")]), (2, None)], CHATS_SCHEMA
    )
    assert collect_rows(
        chat_template.format_chats(chats), "formatted", "loss_spans"
    ) == [
        ("<turn><text></turn>\n<turn>assistant<text>é<\\/turn></turn>\n", [(41, 9)]),
        ("", []),
    ]


def test_very_long_conversation_is_masked_and_parsed(spark):
    chat = [(("user", "assistant")[n % 2], f"é{n}") for n in range(200_000)]
    chats = chat_template.format_chats(table(spark, [(1, chat), (2, [])], CHATS_SCHEMA))
    assistant_text = "".join(text for _, text in chat[1::2])
    actual = sorted_rows(
        chat_template.audit_chats(chats), "conv_id", "n_turns", "loss_sha256"
    )
    digests = [sha256(text.encode()).hexdigest() for text in (assistant_text, "")]
    assert actual == [(1, len(chat), digests[0]), (2, 0, digests[1])]
