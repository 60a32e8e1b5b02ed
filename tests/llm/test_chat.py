"""Test that conversation prefixes and copies are deduplicated to the longest version. All turns are synthetic."""

from __future__ import annotations

from itertools import groupby

from tests.llm.support import with_conflicting_columns
from tests.support import rows_of
from weighbridge.llm.chat import ChatTemplate, format_conversations


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def render_chatml(conversation):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
    )


def test_maximal_conversations_match_brute_force(spark, random):
    def generate_conversation(length):
        return tuple(
            (random.choice(["user", "assistant"]), random.choice(["hi", "yes"]))
            for _ in range(length)
        )

    logs = [generate_conversation(random.randint(1, 4)) for _ in range(150)]
    logs += [
        long_log := generate_conversation(400),
        long_log[:399],
        long_log[:-1] + (("user", "no"),),
        long_log,
    ]
    # Vary the start and step of the turn numbers across logs.
    rows = [
        (n, n + position * (1 + n % 3), *turn)
        for n, log in enumerate(logs)
        for position, turn in enumerate(log)
    ]
    random.shuffle(rows)

    parts = rows_of(
        format_conversations(turns(spark, rows), turns_per_part=64),
        "conv_id",
        "n_copies",
        "part",
        "text",
    )
    actual = {
        key: "".join(text for *_, text in group)
        for key, group in groupby(parts, key=lambda row: row[:2])
    }
    maximal_logs = {
        log
        for log in logs
        if not any(len(other) > len(log) and other[: len(log)] == log for other in logs)
    }
    assert actual == {
        (logs.index(log), logs.count(log)): render_chatml(log) for log in maximal_logs
    }
    assert max(text.count("<|im_start|>") for *_, text in parts) <= 64


def test_splits_at_exchange_boundaries_and_reports_part_count(spark):
    roles = ["system", *["user", "assistant", "tool", "assistant"] * 12]
    rows = [
        (1, position, role, str(position)) for position, role in enumerate(roles)
    ] + [(2, 0, "user", "short")]
    parts = rows_of(
        format_conversations(turns(spark, rows), turns_per_part=24),
        "conv_id",
        "part",
        "n_parts",
        "text",
    )
    assert [row[:3] for row in parts] == [
        *[(1, part, 4) for part in range(4)],
        (2, 0, 1),
    ]
    assert all(text.startswith("<|im_start|>user") for *_, text in parts[1:])


def test_drops_prefixes_before_aggregating_texts(spark):
    plan = (
        format_conversations(turns(spark, [(1, 0, "user", "hi")]))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "Join" in plan.partition("collect_set")[2]
    assert "Join" not in plan.partition("collect_set")[0]


def test_trained_spans_cover_assistant_replies(spark):
    rows = [
        (1, 0, "user", "😀?"),
        (1, 1, "bot", "é"),
        (1, 2, "user", "and"),
        (1, 3, "bot", ""),
    ]
    [row] = format_conversations(
        turns(spark, rows), ChatTemplate("[", "] ", ";", "bot")
    ).collect()
    assert row.text == "[user] 😀?;[bot] é;[user] and;[bot] ;"
    assert [row.text[span.start : span.end] for span in row.trained_spans] == [
        "é;",
        ";",
    ]


def test_handles_nulls_ties_and_duplicates(spark):
    long_text = "x" * 300_000
    rows = [
        (1, None, None, "last"),
        (1, 0, "assistant", None),
        (1, 0, "assistant", ""),
        *[(1, 0, "user", long_text)] * 2,
        (2, 7, "user", long_text),
        (None, 0, "user", "nobody's"),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(turns(spark, rows), "position", "digest", "part")
    )
    expected = render_chatml(
        [("user", long_text), ("assistant", ""), ("unknown", "last")]
    )
    assert rows_of(formatted_df, "conv_id", "n_turns", "text") == [(1, 3, expected)]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(turns(spark, [])).isEmpty()
