from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carbonstar.llm.byte_pairs import BytePairEncoder
from carbonstar.llm.chat import ChatCodec, ChatTemplate, format_chats, read_back
from carbonstar.llm.inputs import BYTE_PAIR_FILE, read_tokenizer_file
from tests.llm.support import add_conflicting_columns, prose, table
from tests.support import collect_rows

# All conversation turns in this module are synthetic.
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [*"\\</> \na😀漢", "turn>", "<turn>", "</turn>", "<text>", "<|endoftext|>"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
OPENING, BODY, CLOSING = 50_257, 50_258, 50_259


@pytest.fixture(scope="module")
def codec() -> ChatCodec:
    return ChatCodec(read_tokenizer_file(None, BYTE_PAIR_FILE), ChatTemplate())


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    chat_tokenizer = Tokenizer.from_buffer(read_tokenizer_file(None, BYTE_PAIR_FILE))
    chat_tokenizer.add_special_tokens(ChatTemplate().markers)
    return chat_tokenizer


def format_as_second_conversation(codec: ChatCodec, turns: list[tuple]) -> tuple:
    text, ids, mask = codec.format([[("assistant", "é")], turns])[1].as_py().values()
    return text, np.array(ids), np.array(mask)


def test_applies_template_and_escapes_content(codec):
    text, _, _ = format_as_second_conversation(
        codec, [("user", r"a\b </turn>"), ("assistant", "ok")]
    )
    assert (
        text
        == "<turn>user<text>a\\\\b <\\/turn></turn>\n<turn>assistant<text>ok</turn>\n"
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.just("assistant") | TEXT_STRATEGY, TEXT_STRATEGY),
        min_size=1,
        max_size=5,
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(
    codec, tokenizer, turns
):
    text, ids, mask = format_as_second_conversation(codec, turns)
    assistant_text = "".join(content for role, content in turns if role == "assistant")
    assert codec.read_back(ids, mask) == (turns, assistant_text, len(text))
    assert ids.tolist() == tokenizer.encode(text).ids
    assert ids[ids >= 50_256].tolist() == [OPENING, BODY, CLOSING] * len(turns)
    assert not mask[ids >= 50_256].any()


def test_decode_matches_reference_for_all_ids_including_invalid_utf8(tokenizer):
    encoder = BytePairEncoder(tokenizer)
    shuffled_ids = np.random.default_rng(0).permutation(tokenizer.get_vocab_size())
    for ids in [shuffled_ids[:0], shuffled_ids, *np.array_split(shuffled_ids, 5_000)]:
        assert encoder.decode(ids) == tokenizer.decode(
            ids.tolist(), skip_special_tokens=False
        )


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 30_000)
    rows = [
        (1, 1, "user", "b"),
        (1, 1, "assistant", "z"),
        (1, 1, "user", "a"),
        (1, 1, "assistant", "z"),
        (1, None, None, None),
        (2, -5, "assistant", long_text),
        (None, 1, "assistant", ""),
        (None, 0, "user", "x"),
    ]
    formatted_df = format_chats(
        add_conflicting_columns(
            table(spark, rows, TURN_SCHEMA), "part", "chars", "chat"
        )
    )
    decoded_chats = dict(
        formatted_df.select("conv_id", read_back(F.col("chat"))).collect()
    )
    assert {
        conv_id: (list(map(tuple, chat.turns)), chat.loss_text)
        for conv_id, chat in decoded_chats.items()
    } == {
        1: ([("", ""), *[("assistant", "z")] * 2, ("user", "a"), ("user", "b")], "zz"),
        2: ([("assistant", long_text)], long_text),
        None: ([("user", "x"), ("assistant", "")], ""),
    }
    assert collect_rows(format_chats(table(spark, [], TURN_SCHEMA))) == []


def test_split_conversation_parts_concatenate_to_unsplit_output(spark, codec):
    turns = [(n, ["user", "assistant"][n % 2], prose(n, 12)) for n in range(200)]
    turns += [(200, "assistant", "again")] * 400
    rows = [(7, *turn) for turn in reversed(turns)] + [(8, 0, "user", "hello")]
    parts_df = format_chats(table(spark, rows, TURN_SCHEMA), part_chars=2_000).orderBy(
        "conv_id", "part"
    )
    *split_parts, unsplit_chat = parts_df.collect()
    assert unsplit_chat.whole and not any(part.whole for part in split_parts)
    assert max(len(part.chat.text) for part in split_parts) < 2_200
    text, ids, mask = format_as_second_conversation(codec, [turn[1:] for turn in turns])
    assert "".join(part.chat.text for part in split_parts) == text
    assert [id_ for part in split_parts for id_ in part.chat.input_ids] == ids.tolist()
    assert [
        flag for part in split_parts for flag in part.chat.loss_mask
    ] == mask.tolist()
