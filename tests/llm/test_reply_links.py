"""Replies with nested quotes; the messages are made up for the test."""

from marquee.llm.quotations import link_replies

FIRST, SECOND = "Shall we meet on Monday?\nThe hall is free.", "Monday suits me."


def test_replies_follow_what_they_quote(spark):
    rows = [
        (1, 0, "a", FIRST),
        (1, 1, "b", f"> Shall we  MEET on Monday?\n> The hall is free.\n{SECOND}"),
        (1, 2, "a", f"> > Shall we meet on Monday?\n> > The hall is free.\n> {SECOND}\nGood."),
        (1, 3, "c", "> nobody said this\nA new topic"),
        (1, 4, "c", "> The hall is free.\nUntil when?"),
        (2, 0, "a", "> Monday suits me.\nAnother conversation"),
        (3, 0, None, None), (None, 1, "a", FIRST), (1, None, "a", f"> {SECOND}"), (4, 0, "a", ""),
    ]
    table = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn int, role string, text string, thread int")
    found = {(r.conv_id, r.turn): (r.thread, r.reply_to, r.text) for r in link_replies(table).collect()}
    assert len(found) == len(rows)
    assert found[1, 1] == (0, 0, SECOND)
    assert found[1, 2] == (0, 1, "Good.")
    assert found[1, 3] == (3, None, "A new topic")
    assert found[1, 4] == (0, 0, "Until when?")
    assert found[2, 0] == (0, None, "Another conversation")
    assert found[3, 0] == (0, None, None)
    assert link_replies(table.limit(0)).count() == 0


def test_some_lines_of_a_longer_message(spark):
    rows = [
        (1, 0, "a", "Hello,\nwho brings the chairs?"),
        (1, 1, "b", "Hello,\nthe hall is free.\nIt has a stage."),
        (1, 2, "c", "> Hello,\n> the hall is free.\nGood."),
        (1, 3, "c", "> the hall is free.\n> It has a stage.\nHow large?"),
        (1, 4, "c", "> Hello,\n> never said\n> nor this\nWhat?"),
        (1, 5, "c", "> Hello,\n> said elsewhere\nWho?"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert {r.turn: r.reply_to for r in link_replies(table).collect()} == {0: None, 1: None, 2: 1, 3: 1, 4: None, 5: None}
