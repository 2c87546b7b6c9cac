"""Preference formatting. All turns are made up for the test."""

from __future__ import annotations

from churnlens.llm.preference_chat import conversation_turns, format_preferences

PAIR = "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, prompt string"


def test_prompt_is_shared_and_completions_are_masked(spark):
    start = [("system", "Be brief."), ("user", "Two and two?")]
    pair = (1, [*start, ("assistant", "Four."), ("user", "Thanks")], [*start, ("assistant", "Five.")], "x")
    row = format_preferences(spark.createDataFrame([pair], PAIR)).first()
    assert row.prompt == "<|system|>\nBe brief.\n<|end|>\n<|user|>\nTwo and two?\n<|end|>\n"
    assert row.prompt_turns == 2 and row.usable
    assert [tuple(s) for s in row.chosen] == [
        ("<|assistant|>\n", False), ("Four.\n<|end|>\n", True), ("<|user|>\n", False), ("Thanks\n<|end|>\n", False),
    ]
    assert [tuple(s) for s in row.rejected] == [("<|assistant|>\n", False), ("Five.\n<|end|>\n", True)]


def test_odd_rows(spark):
    a, b = ("assistant", "A" * 100_000), ("user", None)
    pairs = [
        (1, [b, a], [b, a], None), (2, None, [a], None), (3, [], [], None), (None, [(None, "x"), a], [(None, "x"), ("assistant", "B")], "y"),
        (4, [a], [a, b], None), (4, [a], [a, b], None), (5, [None, a], [None, ("assistant", "")], None),
    ]
    got = format_preferences(spark.createDataFrame(pairs, PAIR)).collect()
    assert [(r.pair_id, r.prompt_turns, r.usable) for r in got] == [
        (1, 2, False), (2, 0, False), (3, 0, False), (None, 1, True), (4, 1, False), (4, 1, False), (5, 1, True),
    ]
    for (_, chosen, rejected, _), r in zip(pairs, got):
        for side, segments in ((chosen, r.chosen), (rejected, r.rejected)):
            whole = r.prompt + "".join(s.text for s in segments)
            turns = [t or (None, None) for t in side or []]
            assert whole == "".join(f"<|{role or 'unknown'}|>\n{text or ''}\n<|end|>\n" for role, text in turns)
    assert format_preferences(spark.createDataFrame([], PAIR)).collect() == []


def test_turns_in_order(spark):
    rows = [(1, 1, "assistant", "b", 0), (1, 0, "user", "a", 0), (2, None, None, None, 0), (2, 0, "user", "c", 0), (None, 0, "user", "lost", 0)]
    got = conversation_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns int")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == {1: [("user", "a"), ("assistant", "b")], 2: [(None, None), ("user", "c")]}
