"""Tests for quote-based threading against hand-computed results. All messages are synthetic."""

from tellermart.llm.quotations import build_conversations, link_quotations, parse_quotes
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

THREAD = [
    "Shall we meet on Monday\nor on Tuesday?\n\nBring the maps.",
    "Does anyone have a ladder?",
    "Kim wrote:\n> shall we  meet on\n> Monday or on TUESDAY?\n\nMonday suits me.",
    "> Does anyone have a ladder?\nI do.",
    "> > Shall we meet on Monday\n>> or on Tuesday?\n> Monday suits me.\nMe too.",
    "> Bring the maps.\r\nWhich ones?",
    "> Nobody wrote this.\n> Written later.\nOdd.",
    "Written later.",
]


def messages(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def collect_in_order(linked_df, *columns):
    return [
        tuple(row)
        for row in linked_df.orderBy("conv_id", "position").select(*columns).collect()
    ]


def test_links_replies_to_quoted_messages_and_strips_quotes(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(THREAD)]
    rows.append((2, 9, "user", "> Bring the maps.\nAnother conversation."))
    linked_df = link_quotations(with_conflicting_columns(messages(spark, rows[::-1])))
    assert collect_in_order(
        linked_df, "position", "turn", "reply_to", "depth", "quote_levels", "text"
    ) == [
        (0, 0, None, 0, 0, THREAD[0]),
        (1, 2, 0, 1, 1, "Monday suits me."),
        (2, 5, 0, 1, 1, "Which ones?"),
        (3, 4, 2, 2, 2, "Me too."),
        (4, 1, None, 0, 0, THREAD[1]),
        (5, 3, 1, 1, 1, "I do."),
        (6, 6, None, 0, 1, "Odd."),
        (7, 7, None, 0, 0, "Written later."),
        (0, 9, None, 0, 1, "Another conversation."),
    ]


def test_long_reply_chain_is_reconstructed_and_split_into_parts(spark):
    texts = [generate_text(turn, 50_000 if turn == 5 else 8) for turn in range(70)]
    thread = [
        texts[0],
        *(f"> {previous}\n{text}" for previous, text in zip(texts, texts[1:])),
    ]
    linked_df = link_quotations(
        messages(spark, [(1, n, "user", x) for n, x in enumerate(thread)])
    )
    parts = (
        build_conversations(linked_df, messages_per_part=32).orderBy("part").collect()
    )
    assert [(part.n_messages, part.n_replies) for part in parts] == [
        (32, 31),
        (32, 32),
        (6, 6),
    ]
    assert [message.depth for part in parts for message in part.messages] == list(
        range(70)
    )
    assert "".join(part.chat for part in parts) == "".join(
        f"<|user|>\n{x}\n" for x in texts
    )


def test_handles_nulls_tied_turns_duplicate_rows_and_empty_input(spark):
    rows = [(None, 1, None, "hello there"), (None, None, "user", "> hello there\nhi")]
    rows += [
        (1, 0, "user", None),
        (1, 0, "user", None),
        (2, 0, "a", "x"),
        (2, 0, "b", "x"),
    ]
    conversations = (
        build_conversations(link_quotations(messages(spark, rows)))
        .orderBy("conv_id")
        .collect()
    )
    assert [(row.n_messages, row.n_replies) for row in conversations] == [
        (2, 1),
        (1, 0),
        (2, 0),
    ]
    assert conversations[0].chat == "<|unknown|>\nhello there\n<|user|>\nhi\n"
    assert build_conversations(link_quotations(messages(spark, []))).count() == 0


def test_parse_quotes_preserves_unquoted_text():
    for text in [*filter(None, EDGE_CASE_TEXTS), "3 > 2, as Kim wrote:\nand it holds"]:
        parsed = parse_quotes(text)
        assert (parsed["body"], parsed["quotes"]) == (text.strip("\r\n"), [])
