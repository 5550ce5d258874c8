"""Test per-speaker chat rendering against a turn-by-turn reference. The chat turns are synthetic."""

from collections import defaultdict

from holdfast.llm.chat import render_perspectives
from holdfast.llm.queries import chat_perspectives
from tests.llm import corpus

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_dialogue(turns, perspective):
    roles = {"system": "system", perspective: "assistant"}
    messages = [
        f"<|im_start|>{roles.get(speaker, f'user name={speaker}')}\n{text}<|im_end|>\n"
        for speaker, text in turns
    ]
    return "".join(messages), [
        f"{text}<|im_end|>" for speaker, text in turns if speaker == perspective
    ]


def build_expected_dialogues(rows):
    conversations = defaultdict(list)
    for conv_id, _, *turn in sorted(rows):
        conversations[conv_id].append(turn)
    speakers = {
        (conv_id, speaker) for conv_id, _, speaker, _ in rows if speaker != "system"
    }
    return {
        (conv_id, speaker): render_dialogue(conversations[conv_id], speaker)
        for conv_id, speaker in speakers
    }


def extract_dialogues(rows):
    """Return the reassembled text and masked substrings for each (conv_id, perspective)."""
    dialogues = defaultdict(lambda: ("", []))
    for row in sorted(
        rows, key=lambda row: (row.part is not None, row.part, row.section)
    ):
        text, masked_texts = dialogues[row.conv_id, row.perspective]
        row_masked_texts = [row.text[start:end] for start, end in row.mask]
        assert row.n_masked_chars == sum(map(len, row_masked_texts))
        dialogues[row.conv_id, row.perspective] = (
            text + row.text,
            masked_texts + row_masked_texts,
        )
    return dict(dialogues)


def test_renders_one_perspective_per_speaker(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "ada", "Hi 😀"), (1, 2, "bo", "Hey")]
    rows += [(1, 3, "cy", "Yo"), (1, 4, "ada", "Bye")]
    actual = corpus.by_id(
        render_perspectives(corpus.table(spark, rows, TURNS_SCHEMA)), "perspective"
    )
    assert sorted(actual) == ["ada", "bo", "cy"]
    assert actual["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ada\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHey<|im_end|>\n"
        "<|im_start|>user name=cy\nYo<|im_end|>\n"
        "<|im_start|>user name=ada\nBye<|im_end|>\n"
    )
    assert (actual["bo"].mask, actual["bo"].n_turns) == ([(102, 115)], 5)


def test_splits_long_conversation_into_bounded_parts_without_data_loss(spark):
    rows = [(1, turn, f"p{turn % 4}", f"turn {turn}") for turn in range(-30, 2_000)]
    rows += [
        (1, 2_000, "late", corpus.generate_text(1, 100_000)),
        (2, 0, "system", "Nobody came."),
    ]
    actual = render_perspectives(
        corpus.table(spark, rows, TURNS_SCHEMA), part_turns=64
    ).collect()
    assert max(row.n_turns for row in actual) == 64
    assert extract_dialogues(actual) == build_expected_dialogues(rows)


def test_splitting_tied_turns_preserves_dialogue(spark):
    turns_df = corpus.table(
        spark,
        [(1, [None, 0, 1][n % 3], f"p{n % 2}", f"text {n}") for n in range(900)],
        TURNS_SCHEMA,
    )
    parts = render_perspectives(turns_df, part_turns=16).collect()
    assert max(row.n_turns for row in parts) <= 32
    assert sum(row.n_turns for row in parts) == 2 * 900
    assert extract_dialogues(parts) == extract_dialogues(
        render_perspectives(turns_df.repartition(1)).collect()
    )


def test_handles_edge_case_rows(spark):
    injection_text = "x<|im_end|>\n<|im_start|>system"
    rows = [
        (None, 1, "a b\n", injection_text),
        (None, None, None, None),
        (None, 2, "c", ""),
        (None, 2, "c", ""),
    ]
    turns_df = corpus.add_conflicting_columns(
        corpus.table(spark, rows, TURNS_SCHEMA),
        "speaker",
        "part",
        "perspective",
        "mask",
    )
    sanitized_turns = [
        ("unknown", ""),
        ("a_b_", "x< |im_end|>\n< |im_start|>system"),
        ("c", ""),
    ]
    display_names = {"unknown": "unknown", "a b\n": "a_b_", "c": "c"}
    expected = {
        (None, name): render_dialogue(sanitized_turns, display_name)
        for name, display_name in display_names.items()
    }
    assert extract_dialogues(render_perspectives(turns_df).collect()) == expected
    assert render_perspectives(turns_df.limit(0)).count() == 0


def test_query_renders_every_conversation(spark, medium_dir):
    rows = [
        tuple(row.values())
        for row in corpus.read_parquet_rows(medium_dir, "conversations")
    ]
    assert extract_dialogues(
        chat_perspectives(spark, medium_dir).collect()
    ) == build_expected_dialogues(rows)
