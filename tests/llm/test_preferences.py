"""Test preference pair formatting against a pure Python reference on synthetic conversations."""

from random import Random

import pytest

from shelfgap.llm.preferences import SIDES, ChatTemplate, format_preferences
from shelfgap.sources.tables import create_small_table
from tests.support.tables import physical_plan


def turns(spark, rows):
    schema = "conv_id long, side string, turn long, role string, text string"
    df = create_small_table(spark, rows, schema)
    return df.selectExpr("*", "'own' AS prompt", "'own' AS part", "'own' AS chosen")


def masked_spans(row, side: str) -> list[str]:
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_shared_prefix_is_rendered_once_and_loss_mask_covers_only_responses(spark):
    prefix = [("user", "Hi"), ("assistant", "Hello"), ("user", "2+2?")]
    chosen = [*prefix, ("assistant", "😀 4"), ("user", "Sure?"), ("assistant", "Yes")]
    sides = zip(SIDES, [chosen, [*prefix, ("assistant", "5")]])
    rows = [
        (1, side, n, *message)
        for side, messages in sides
        for n, message in enumerate(messages)
    ]

    result_df = format_preferences(turns(spark, rows), ChatTemplate("[", "]", "$", " "))

    (row,) = result_df.collect()
    assert row.prompt == "[user]Hi$ [assistant]Hello$ [user]2+2?$ "
    assert row.chosen == "[assistant]😀 4$ [user]Sure?$ [assistant]Yes$ "
    assert [masked_spans(row, side) for side in SIDES] == [["😀 4$", "Yes$"], ["5$"]]
    assert (row.n_prompt_turns, row.usable) == (3, True)
    assert "Python" not in physical_plan(result_df)


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_handles_nulls_duplicates_and_missing_sides(spark, turns_per_part):
    rng = Random(12)
    roles = ["user", "assistant", "assistant", None]
    texts = ["a", "b", "", None, "long " * 3000]

    def generate_messages(n: int) -> list[tuple]:
        return [(rng.choice(roles), rng.choice(texts)) for _ in range(n)]

    def render(messages: list[tuple]) -> str:
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
        )

    rows = [(None, "chosen", 0, "user", "x"), (999, None, 0, "user", "x")]
    expected = {}
    for conv_id in range(80):
        prefix = generate_messages(conv_id % 5)
        sides = [
            prefix + generate_messages(rng.randint(min_turns, 3))
            for min_turns in (not prefix, 0)
        ]
        for side, messages in zip(SIDES, sides):
            rows += [
                (conv_id, side, n or None, *message)
                for n, message in enumerate(messages)
            ]
        a, b = (
            [(role or "unknown", text or "") for role, text in messages]
            for messages in sides
        )
        n = max(n for n in range(min(len(a), len(b)) + 1) if a[:n] == b[:n])
        loss_spans = [
            [f"{t}<|im_end|>" for role, t in s[n:] if role == "assistant"]
            for s in (a, b)
        ]
        expected[conv_id] = [
            render(a[:n]),
            render(a[n:]),
            render(b[n:]),
            *loss_spans,
            {all(loss_spans)},
        ]

    result_df = format_preferences(
        turns(spark, rows + rows[::3]), turns_per_part=turns_per_part
    )

    actual = {}
    for row in sorted(result_df.collect()):
        merged = actual.setdefault(row.conv_id, ["", "", "", [], [], set()])
        parts = [
            row.prompt,
            row.chosen,
            row.rejected,
            *[masked_spans(row, side) for side in SIDES],
        ]
        merged[:5] = [acc + part for acc, part in zip(merged, parts)]
        merged[5].add(row.usable)
    assert actual == expected


def test_tied_turns_are_kept_in_deterministic_order_and_empty_input_yields_no_pairs(
    spark,
):
    rows = [
        (1, side, 0, "user", t)
        for side, texts in zip(SIDES, ["abc", "cab"])
        for t in texts
    ]

    (row,) = format_preferences(turns(spark, rows)).collect()

    assert (row.n_prompt_turns, row.chosen, row.rejected, row.usable) == (
        3,
        "",
        "",
        False,
    )
    assert format_preferences(turns(spark, [])).count() == 0


def test_hot_key_is_split_into_bounded_parts(spark, as_if_huge):
    rows = [(1, side, n % 2, "user", f"t{n}") for side in SIDES for n in range(200)]

    parts = format_preferences(turns(spark, rows), turns_per_part=50).collect()

    assert sorted((row.part, row.n_prompt_turns) for row in parts) == [
        (n, 50) for n in range(4)
    ]
