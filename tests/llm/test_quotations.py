"""Tests for quote-based message threading. All messages are synthetic."""

import datetime
import random
import textwrap

from reelmill.llm.quotations import format_chats, thread_messages
from reelmill.sources.tables import create_local_table
from tests.comparing import assert_same_rows
from tests.llm.samples import collect_by_key, random_text, with_conflicting_columns
from tests.watching import PYTHON_OPERATORS, written_plans

COLUMNS = "message_id string, venue string, sent long, role string, text string"

# Pairs of input message and expected (parent, conversation, turn, text). An expected text of None means unchanged.
THREAD_CASES = [
    (
        ("ask", "v", 1, "user", "Is the bridge open? I cross it daily."),
        (None, "ask", 0, None),
    ),
    (
        (
            "yes",
            "v",
            2,
            "guide",
            "On Monday, Ann wrote:\r\n\r\n> IS THE\r\n> bridge, open?\r\n\r\nYes, since noon.",
        ),
        ("ask", "ask", 1, "Yes, since noon."),
    ),
    (
        (
            "thanks",
            "v",
            3,
            "user",
            "Thanks!\n\nBo wrote:\n > Ann wrote:\n > > I cross it daily.\n > Yes, since noon.",
        ),
        ("yes", "ask", 2, "Thanks!"),
    ),
    (
        ("fork", "v", 4, None, "> I cross it daily.\nSo do I.\n> Unknown.\nOften."),
        ("ask", "fork", 0, "So do I.\nOften."),
    ),
    (
        ("gap", "v", 5, "user", "> A lost message.\n>> Thanks!\nWelcome."),
        ("thanks", "ask", 3, "Welcome."),
    ),
    (("again", "v", 6, "user", "Thanks!"), (None, "again", 0, None)),
    (("latest", "v", 7, "user", "> Thanks!\n1 > 0"), ("again", "again", 1, "1 > 0")),
    (("elsewhere", "w", 8, "user", "> Thanks!"), (None, "elsewhere", 0, "")),
    (("too early", "v", 1, "user", "> I cross it daily."), (None, "too early", 0, "")),
    (
        ("timeless", "v", None, "user", "> Thanks!\nWhen?"),
        (None, "timeless", 0, "When?"),
    ),
    (("silent", None, 1, None, None), (None, "silent", 0, "")),
    (
        ("long", None, 2, "user", "On and on\n" * 30_000 + "The end."),
        (None, "long", 0, None),
    ),
    (
        ("echo", None, 3, "user", "> On and on\n" * 30_000 + "> The end.\nPhew."),
        ("long", "long", 1, "Phew."),
    ),
]


def test_threads_nested_quotes_forks_gaps_and_edge_cases_without_python_operators(
    spark,
):
    rows = [message for message, _ in THREAD_CASES]
    messages_df = create_local_table(
        spark, [*rows, *rows[:2], (None, "v", 9, "user", "No id.")], COLUMNS
    )
    with written_plans() as plans:
        threaded_df = thread_messages(
            with_conflicting_columns(
                messages_df, "turn", "parent_id", "content", "depth"
            )
        )
    assert plans and not [
        operator for operator in PYTHON_OPERATORS for plan in plans if operator in plan
    ]
    expected = [
        (row[0], *position, row[3], row[4] if text is None else text)
        for row, (*position, text) in THREAD_CASES
    ]
    assert_same_rows(threaded_df, expected)

    chats_df = format_chats(
        threaded_df.filter("conversation_id IN ('ask', 'fork')"), "%s: %s|", max_turns=3
    )
    first_chat_text = "user: Is the bridge open? I cross it daily.|guide: Yes, since noon.|user: Thanks!|"
    other_chats = [
        ("ask", 1, "thanks", 1, "user: Welcome.|"),
        ("fork", 0, "ask", 1, "unknown: So do I.\nOften.|"),
    ]
    assert_same_rows(chats_df, [("ask", 0, None, 3, first_chat_text), *other_chats])


def test_reconstructs_reply_trees_from_quotes(spark, nothing_is_small):
    rng = random.Random(1)
    bodies = []
    full_texts = []
    expected = {}
    seen_parents = set()
    for message_id in range(150):
        parent = (
            None
            if message_id % 50 == 0
            else message_id - 1 if message_id < 40 else rng.randrange(message_id)
        )
        bodies.append(f"Hello all. {random_text(rng, 12)}. {random_text(rng, 9)}?")
        quote = (
            ""
            if parent is None
            else textwrap.fill(bodies[parent], 30)
            + full_texts[parent].removeprefix(bodies[parent])
        )
        full_texts.append(f"{bodies[-1]}\n{textwrap.indent(quote, '> ')}")
        is_first_turn = parent is None or parent in seen_parents
        expected[message_id] = (
            parent,
            *(
                (message_id, 0)
                if is_first_turn
                else (expected[parent][1], expected[parent][2] + 1)
            ),
        )
        seen_parents.add(parent)
    start = datetime.datetime(2024, 1, 1)
    rows = [
        (n, "list", start + datetime.timedelta(hours=n), "user", text)
        for n, text in enumerate(full_texts)
    ]
    messages_df = create_local_table(
        spark,
        rows,
        "message_id long, venue string, sent timestamp, role string, text string",
    )
    actual = collect_by_key(thread_messages(messages_df), "message_id")
    assert {n: (*row[1:4], row.text) for n, row in actual.items()} == {
        n: (*expected[n], bodies[n]) for n in expected
    }


def test_handles_empty_input(spark):
    assert format_chats(
        thread_messages(create_local_table(spark, [], COLUMNS))
    ).isEmpty()
