"""Tests for conversation formatting and decoding. All turns are synthetic, including the injection attempts."""

import base64
import itertools
import random

import pytest
from tokenizers import Tokenizer

from spendtrail.llm.chat import (
    TURN_END,
    TURN_START,
    format_conversations,
    decode_conversations,
)
from spendtrail.llm.jobs import get_tokenizer_path
from spendtrail.sources.literal import create_literal_df
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path("byte_bpe_50k.tiktoken")


def read_back(formatted_df, vocabulary):
    """Return each conversation's decoded turns and loss text, concatenated across its parts."""
    conversations = {}
    for row in decode_conversations(formatted_df, vocabulary).orderBy("part").collect():
        turns, loss_text = conversations.get(row.conv_id, ([], ""))
        conversations[row.conv_id] = (
            turns + [tuple(turn) for turn in row.turns],
            loss_text + row.loss_text,
        )
    return conversations


@pytest.mark.parametrize("train_on_end", [False, True])
def test_segments_are_encoded_separately_and_loss_covers_only_assistant_tokens(
    spark, vocabulary, train_on_end
):
    turns_df = create_literal_df(
        spark, [(1, 1, "assistant", "\nFine."), (1, 0, "user", "How are you?")], SCHEMA
    )
    row = format_conversations(turns_df, vocabulary, train_on_end=train_on_end).first()
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    start_id = 50257
    end_id = 50258
    segments = [
        start_id,
        "user",
        "\n",
        "How are you?",
        end_id,
        "\n",
        start_id,
        "assistant",
        "\n",
        "\nFine.",
        end_id,
        "\n",
    ]
    token_ids = [
        [segment] if segment in (start_id, end_id) else tokenizer.encode(segment).ids
        for segment in segments
    ]
    assert (
        row.text
        == "<|im_start|>user\nHow are you?<|im_end|>\n<|im_start|>assistant\n\nFine.<|im_end|>\n"
    )
    assert row.input_ids == list(itertools.chain(*token_ids))
    assert list(itertools.compress(row.input_ids, row.loss_mask)) == token_ids[
        9
    ] + train_on_end * [end_id]


def test_content_round_trips_without_injecting_special_tokens(spark, vocabulary):
    rng = random.Random(0)
    fragments = [
        TURN_START,
        TURN_END,
        "<|endoftext|>",
        "<",
        "|",
        "\\",
        "\n",
        "%0A",
        "%",
        "$1",
        " é",
        "🎁",
        "\x00",
    ]

    def random_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            i // 4,
            i,
            rng.choice(["assistant", random_adversarial_text()]),
            random_adversarial_text(),
        )
        for i in range(800)
    ]
    formatted_df = format_conversations(
        create_literal_df(spark, rows, SCHEMA), vocabulary
    )
    for row in formatted_df.collect():
        assert (
            row.text.count("<|") == 8
            and sum(token_id >= 50256 for token_id in row.input_ids) == 8
        )
    for conv_id, (turns, loss_text) in read_back(formatted_df, vocabulary).items():
        assert turns == [row[2:] for row in rows[4 * conv_id : 4 * conv_id + 4]]
        assert loss_text == "".join(text for role, text in turns if role == "assistant")


def test_handles_nulls_ties_and_duplicates(spark, vocabulary):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += 2 * [(None, 0, "assistant", "twice")]
    formatted_df = format_conversations(
        with_conflicting_columns(create_literal_df(spark, rows, SCHEMA)), vocabulary
    )
    assert read_back(formatted_df, vocabulary) == {
        1: ([("", ""), ("user", "a"), ("user", "b"), ("user", "last")], ""),
        None: (2 * [("assistant", "twice")], "twicetwice"),
    }


def test_oversized_conversation_is_split_at_turn_boundaries(spark, vocabulary):
    texts = [f"answer {turn}" for turn in range(500)] + ["long " * 50_000, "end"]
    rows = [(None, turn, "assistant", text) for turn, text in enumerate(texts)] + [
        (2, 0, "user", "short")
    ]
    formatted_df = format_conversations(
        create_literal_df(spark, rows, SCHEMA), vocabulary, part_bytes=1_000
    )
    assert sorted(len(row.text) for row in formatted_df.collect())[-2] < 1_100
    assert read_back(formatted_df, vocabulary) == {
        None: ([("assistant", text) for text in texts], "".join(texts)),
        2: ([("user", "short")], ""),
    }


def test_very_long_words_and_whitespace_runs_round_trip(spark, vocabulary):
    text = "é" * 1_000_000 + " " * 2_000_000 + "<" + "\\" * 100_000 + "|"
    formatted_df = format_conversations(
        create_literal_df(spark, [(1, 0, "assistant", text)], SCHEMA), vocabulary
    )
    assert read_back(formatted_df, vocabulary) == {1: ([("assistant", text)], text)}


def test_token_ids_for_long_runs_match_reference_tokenizer(spark, vocabulary):
    # Synthetic inputs: minified JSON, base64 of random bytes, unspaced Japanese, very long words and whitespace runs.
    texts = [
        "["
        + ",".join(
            f'{{"number":{number},"state":"delivered"}}' for number in range(1_000)
        )
        + "]",
        base64.b64encode(random.Random(0).randbytes(30_000)).decode(),
        "雑貨店の猫はサーティワンにいます" * 2_000,
        "an " + "international" * 90_000 + "'s end",
        "gap" + "\n" * 1_200_001 + " then" + "\u00a0" * 8_193 + "end" + "\n" * 8_194,
        *(
            "a" + "\n" * length + suffix
            for length in (1_024, 4_095, 4_096, 4_097, 4_098)
            for suffix in ("", "b", "\x1c")
        ),
    ]
    turns_df = create_literal_df(
        spark,
        [(conv_id, 0, "assistant", text) for conv_id, text in enumerate(texts)],
        SCHEMA,
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    for row, text in zip(
        format_conversations(turns_df, vocabulary).orderBy("conv_id").collect(),
        texts,
        strict=True,
    ):
        assert (
            list(itertools.compress(row.input_ids, row.loss_mask))
            == tokenizer.encode(text).ids
        )


def test_empty_input(spark, vocabulary):
    assert (
        read_back(
            format_conversations(create_literal_df(spark, [], SCHEMA), vocabulary),
            vocabulary,
        )
        == {}
    )
