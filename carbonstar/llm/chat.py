"""Tokenize conversations and build a loss mask over the assistant's messages.

Each conversation is rendered in full and encoded once. A binary search over the token offsets finds
the tokens in each turn that is trained on. The template's markers are special tokens, so no token
crosses a turn boundary and the mask is exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carbonstar.llm.batches import ddl_to_arrow_type
from carbonstar.llm.byte_pairs import BytePairEncoder
from carbonstar.llm.expressions import text_or_empty
from carbonstar.llm.inputs import BYTE_PAIR_FILE, read_tokenizer_file
from carbonstar.operators.lookup import null_safe_join
from carbonstar.operators.running import add_range_buckets, add_running_totals
from carbonstar.plans.lineage import materialize_to_parquet

PART_CHARS = 500_000

_FORMATTED_SCHEMA = "text string, input_ids array<int>, loss_mask array<boolean>"
_DECODED_SCHEMA = (
    "turns array<struct<role: string, text: string>>, loss_text string, chars bigint"
)
_ROWS_PER_BATCH = 200


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, the role, ``body``, the text, ``closing`` and a newline.

    The three markers are appended to the tokenizer's vocabulary unless already present.
    """

    opening: str = "<turn>"
    body: str = "<text>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    @property
    def markers(self) -> list[str]:
        return [self.opening, self.body, self.closing]


class ChatCodec:
    """Encodes and decodes conversations with a byte-level tokenizer.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of every marker or other special token, so only the template can produce a special token.
    """

    def __init__(self, tokenizer_json: bytes, template: ChatTemplate) -> None:
        self._template = template
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.add_special_tokens(template.markers)
        self._encoder = BytePairEncoder(tokenizer)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        special_tokens = [token.content for token in added_tokens if token.special]
        if any(len(token) < 2 or "\\" in token for token in special_tokens):
            raise ValueError(
                "special tokens need two characters or more, and no backslash"
            )
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        )
        self._to_escape = re.compile("|".join([r"\\", *patterns]))
        self._turn = re.compile(
            "(.*?)".join(map(re.escape, template.markers)), re.DOTALL
        )

    def format(self, chats: Iterable[Iterable[tuple[str, str]]]) -> pa.StructArray:
        """Return ``text``, ``input_ids`` and ``loss_mask`` for chats of ``(role, text)`` turns.

        Spans are byte offsets across all conversations, so one search covers the whole batch.
        """
        opening, body, closing = self._template.markers
        rendered, span_offsets, offset = [], [], 0
        for turns in chats:
            rendered_turns = []
            for role, text in turns:
                header = f"{opening}{self._escaped(role)}{body}".encode()
                content = self._escaped(text).encode()
                if role in self._template.trained_roles:
                    span_offsets += [
                        offset + len(header),
                        offset + len(header) + len(content),
                    ]
                rendered_turns.append(header + content + f"{closing}\n".encode())
                offset += len(rendered_turns[-1])
            rendered.append(b"".join(rendered_turns))

        texts = pa.array(rendered, pa.string())
        ids = self._encoder.encode(texts).cast(pa.list_(pa.int32()))
        token_indices = np.searchsorted(
            self._encoder.offsets(ids.values.to_numpy()), span_offsets
        )
        # These indices delimit runs that are alternately excluded from and included in the loss.
        run_lengths = np.diff(token_indices, prepend=0, append=len(ids.values))
        mask = pa.ListArray.from_arrays(
            ids.offsets, np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        )
        return pa.StructArray.from_arrays(
            [texts, ids, mask], ["text", "input_ids", "loss_mask"]
        )

    def read_back(
        self, ids: np.ndarray, mask: np.ndarray
    ) -> tuple[list[tuple], str, int]:
        """Decode the turns and the loss text, both unescaped, along with the rendered length."""
        rendered = self._encoder.decode(ids)
        loss_text = self._encoder.decode(ids[mask])
        turns = [
            (_unescape(role), _unescape(text))
            for role, text in self._turn.findall(rendered)
        ]
        return turns, _unescape(loss_text), len(rendered)

    def _escaped(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)


def format_chats(
    turns_df: DataFrame,
    tokenizer_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Apply the chat template to conversations and tokenize them.

    Returns ``conv_id, part, whole`` and ``chat``, a struct of ``text, input_ids, loss_mask``.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Each conversation produces one row unless it renders to more than ``part_chars`` characters. In
    that case ``whole`` is false and it is split at turn boundaries for parallel encoding.
    Concatenating the texts, ids and masks in ``part`` order gives exactly the unsplit result.

    Turns are sorted by number, nulls first, with ties broken by role and then text. Duplicate rows
    are kept as repeated turns. Null roles and texts are treated as empty strings, and all rows with
    a null id form one conversation.
    """
    tokenizer_json = read_tokenizer_file(tokenizer_path, BYTE_PAIR_FILE)

    def format_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        codec = ChatCodec(tokenizer_json, template)
        for roles, texts in batches:
            for rows in _iter_batch_slices(len(roles)):
                yield codec.format(
                    map(zip, roles[rows].to_pylist(), texts[rows].to_pylist())
                )

    normalized_df = turns_df.select(
        "conv_id", "turn", *(text_or_empty(c).alias(c) for c in ("role", "text"))
    )
    chars = F.length("role") + F.length("text") + len("".join(template.markers)) + 1
    parts_df = (
        _split_conversations(normalized_df.withColumn("chars", chars), part_chars)
        .groupBy("conv_id", "part", "whole")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
                "turns"
            )
        )
    )
    chat = F.arrow_udf(format_batches, _FORMATTED_SCHEMA)("turns.role", "turns.text")
    return parts_df.withColumn("chat", chat).drop("turns")


def read_back(
    chat: Column,
    tokenizer_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
) -> Column:
    """Decode ``chat`` into its ``turns``, ``loss_text`` and length in ``chars``.

    Only the token ids and loss mask are used, so the result reflects what a model would see.
    """
    tokenizer_json = read_tokenizer_file(tokenizer_path, BYTE_PAIR_FILE)
    return_type = ddl_to_arrow_type(_DECODED_SCHEMA)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ChatCodec(tokenizer_json, template)
        for chats in batches:
            for rows in _iter_batch_slices(len(chats)):
                pairs = zip(
                    chats[rows].field("input_ids"), chats[rows].field("loss_mask")
                )
                decoded = [
                    codec.read_back(np.array(ids.values), np.array(mask.values))
                    for ids, mask in pairs
                ]
                yield pa.array(decoded, return_type)

    return F.arrow_udf(decode_batches, _DECODED_SCHEMA)(chat)


def _split_conversations(turns_df: DataFrame, part_chars: int) -> DataFrame:
    """Add ``part`` and ``whole``. Only long conversations are range-bucketed and sorted."""
    totals_df = turns_df.groupBy("conv_id").agg(F.sum("chars").alias("chars"))
    long_ids_df = materialize_to_parquet(
        totals_df.filter(F.col("chars") > part_chars).select("conv_id"), "long-chats"
    )
    short_df = null_safe_join(turns_df, long_ids_df, ["conv_id"], "left_anti")
    short_df = short_df.selectExpr("*", "0L AS part", "true AS whole")
    if long_ids_df.isEmpty():
        return short_df

    # A unique tiebreaker lets a range boundary fall within any run of duplicate rows.
    order = [F.col(name) for name in ("conv_id", "turn", "role", "text", "serial")]
    numbered_df = null_safe_join(
        turns_df, long_ids_df, ["conv_id"], "left_semi"
    ).withColumn("serial", F.monotonically_increasing_id())
    bucketed_df = add_range_buckets(
        materialize_to_parquet(numbered_df, "long-turns"), order
    )
    cumulative_df = add_running_totals(
        bucketed_df, ["chars"], order=order, block=F.col("block"), within=["conv_id"]
    )
    part_expr = f"(running_chars - chars) div {part_chars} AS part"
    return short_df.unionByName(
        cumulative_df.selectExpr(*turns_df.columns, part_expr, "false AS whole")
    )


def _iter_batch_slices(row_count: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, row_count, _ROWS_PER_BATCH)
    )


def _unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)
