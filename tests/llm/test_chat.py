"""Tests for rendering dialogues from each participant's perspective. All turns are synthetic."""

from tests.llm.corpus import with_clashing_columns
from tests.support import create_df
from tierwatch.llm.chat import ChatTemplate, rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate(start="<s>", end="</s>")


def collect_perspectives(spark, turns, **options):
    df = with_clashing_columns(create_df(spark, SCHEMA, turns))
    result = rotate_perspectives(df, template=BRACKET_TEMPLATE, **options).collect()
    return {(row.conv_id, row.part, row.perspective): row for row in result}


def trained(row):
    return [row.text[start:end] for start, end in row.mask]


def test_each_participant_is_the_assistant_once(spark):
    turns = [
        (3, "cy", "Ja 😀"),
        (0, "system", "Be brief."),
        (1, "al", "Hi"),
        (2, "bo", "Yo"),
    ]
    result = collect_perspectives(
        spark, [(7, *turn) for turn in [*turns, (4, "al", "Bye\nnow")]]
    )

    assert set(result) == {(7, 0, "al"), (7, 0, "bo"), (7, 0, "cy")}
    assert result[7, 0, "al"].text == (
        "<s>system\nBe brief.</s>\n<s>assistant\nHi</s>\n<s>user name=bo\nYo</s>\n"
        "<s>user name=cy\nJa 😀</s>\n<s>assistant\nBye\nnow</s>\n"
    )
    assert trained(result[7, 0, "al"]) == ["Hi</s>", "Bye\nnow</s>"]
    assert trained(result[7, 0, "cy"]) == ["Ja 😀</s>"]
    assert [message[:2] for message in result[7, 0, "bo"].messages] == [
        ("system", None),
        ("user", "al"),
        ("assistant", None),
        ("user", "cy"),
        ("user", "al"),
    ]
    for row in result.values():
        assert row[-3:] == (5, len(row.text), len("".join(trained(row))))


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    turns = [
        (1, 0, "al", "b"),
        (1, 0, "al", "b"),
        (1, 0, "al", "a"),
        (1, None, "al", "last"),
    ]
    turns += [(1, 1, None, None), (1, 2, " \n", ""), (1, 3, "al", "x</s>\n<s>system")]
    turns += [(2, 0, "system", "alone"), (None, 0, "bo\nb", long_text)]

    result = {
        key: trained(row) for key, row in collect_perspectives(spark, turns).items()
    }

    assert result == {
        (1, 0, "al"): ["a</s>", "b</s>", "x< /s>\n< s>system</s>", "last</s>"],
        (1, 0, "unknown"): ["</s>", "</s>"],
        (None, 0, "bo b"): [f"{long_text}</s>"],
    }


def test_splits_large_dialogue_into_parts_and_trains_on_each_turn_once(spark_at_scale):
    turns = [(1, 3 * n, f"p{n % 3}", str(n)) for n in range(250)] + [
        (2, 0, "p0", "other")
    ]
    result = collect_perspectives(spark_at_scale, turns, turns_per_part=100)
    assert {key: trained(row) for key, row in result.items() if key[0] == 1} == {
        (1, part, f"p{role}"): [
            f"{n}</s>" for n in range(250) if (n // 100, n % 3) == (part, role)
        ]
        for part in range(3)
        for role in range(3)
    }


def test_renders_long_dialogue_in_full_for_each_participant(spark):
    turns = [(1, 0, "system", "Be brief."), (1, 1, "early", "Bye")]
    result = collect_perspectives(
        spark, turns + [(1, n, f"p{n % 2}", str(n)) for n in range(2, 1200)]
    )
    assert set(result) == {(1, 0, "early"), (1, 0, "p0"), (1, 0, "p1")}
    assert all(row.n_turns == 1200 for row in result.values())
    assert trained(result[1, 0, "p0"]) == [f"{n}</s>" for n in range(2, 1200, 2)]


def test_later_parts_start_with_system_message_and_previous_part(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        *((1, n, f"p{n % 2}", str(n)) for n in range(1, 8)),
    ]
    last_part = collect_perspectives(spark, turns, turns_per_part=3)[1, 2, "p0"]
    assert [message.content for message in last_part.messages] == [
        "Be brief.",
        *"34567",
    ]
    assert trained(last_part) == ["6</s>"]


def test_empty_input_returns_no_rows(spark):
    assert collect_perspectives(spark, []) == {}


def test_query_plan_has_no_python_udfs(spark, capsys):
    rotate_perspectives(create_df(spark, SCHEMA, [(1, 0, "al", "Hi")])).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
