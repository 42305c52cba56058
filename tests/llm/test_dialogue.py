"""Every speaker's view of a dialogue; the turns are made up for the test."""

from waypoint.llm.dialogue import END, rotate_perspectives

# Made-up chat turns.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|assistant|>"), (1, 2, "bob b", "Hé, Ann."), (1, 3, "ann", None),
    (1, 3, "ann", None), (1, 4, None, "Who am I?"), (1, None, "bob b", "late"), (2, 0, "system", "nobody speaks"),
    (3, 1023, "ann", "one"), (3, 1024, "ann", "two"),
]


def test_each_speaker_is_the_assistant_once(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = {(r.conv_id, r.part, r.speaker): r for r in rotate_perspectives(turns).collect()}
    assert set(rows) == {(1, 0, "ann"), (1, 0, "bob b"), (3, 1, "ann"), (3, 2, "ann")}
    ann = rows[1, 0, "ann"]
    assert ann.text == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi < |assistant|><|end|>\n"
                        "<|user bob_b|>\nHé, Ann.<|end|>\n<|assistant|>\n<|end|>\n<|user unknown|>\nWho am I?<|end|>\n"
                        "<|user bob_b|>\nlate<|end|>\n")
    assert [ann.text[m.start:m.end] for m in ann.mask] == ["Hi < |assistant|>" + END, END]
    bob = rows[1, 0, "bob b"]
    assert [bob.text[m.start:m.end] for m in bob.mask] == ["Hé, Ann." + END, "late" + END]
    assert "<|user ann|>" in bob.text and (bob.n_messages, bob.n_learned) == (6, 2)
    assert rotate_perspectives(turns.limit(0)).count() == 0


def test_every_speaker_gets_every_part_with_the_system_messages(spark):
    # Made-up chat turns.
    said = [(0, "system", "Be kind."), (1, "ann", "one"), (2, "bob", "two"), (5, "ann", "three"), (6, "system", "Be brief."),
            (9, "bob", "four"), (None, "system", "The end."), (None, None, "Bye")]
    turns = spark.createDataFrame([(1, *t) for t in said] + [(2, None, "ann", "alone")],
                                  "conv_id long, turn long, role string, text string")
    rows = {(r.conv_id, r.part, r.speaker): r for r in rotate_perspectives(turns, part_turns=4).collect()}
    assert set(rows) == {(1, part, who) for part in (0, 1, 2) for who in ("ann", "bob")} | {(2, 0, "ann")}
    assert rows[1, 1, "bob"].text == ("<|system|>\nBe kind.<|end|>\n<|user ann|>\nthree<|end|>\n"
                                      "<|system|>\nBe brief.<|end|>\n")
    assert rows[1, 1, "bob"].mask == []
    assert rows[1, 2, "ann"].text == (
        "<|system|>\nBe kind.<|end|>\n<|system|>\nBe brief.<|end|>\n<|user bob|>\nfour<|end|>\n"
        "<|user unknown|>\nBye<|end|>\n<|system|>\nThe end.<|end|>\n")


def test_output_stays_in_proportion_with_many_system_messages(spark):
    # Made-up chat turns: every fourth is from the system, and a thousand have no turn number.
    said = [(1, t if t < 4000 else None, "system" if t % 4 == 0 else ("ann", "bob")[t % 2], f"m{t}") for t in range(5000)]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    rows = rotate_perspectives(turns, part_turns=100).collect()
    assert {r.speaker for r in rows} == {"ann", "bob"}
    assert max(r.n_messages for r in rows) < 300
    parts = len(rows) // 2
    assert sum(r.n_messages for r in rows) <= 2 * (5000 + 2 * parts)
    assert {m for r in rows for m in r.text.split() if m[0] == "m"} == {f"m{t}<|end|>" for t in range(5000)}
    tenth = next(r for r in rows if r.part == 10)
    assert tenth.text.startswith("<|system|>\nm0<|end|>\n<|system|>\nm996<|end|>\n<|system|>\nm1000<|end|>\n")
