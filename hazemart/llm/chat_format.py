"""Format conversations as token ids with a loss mask, built from separately tokenized segments.

The format is ``<s>[INST]role[/INST]text</s>[INST]role[/INST]text</s>...``. Roles and texts are
tokenized separately and control tokens are inserted as reserved ids, so no token crosses a segment
boundary and the mask can be derived from segment lengths. Control strings that appear in the
content are escaped, so the decoded text is also unambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemart.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    is_run_start,
    slice_by_bytes,
)
from hazemart.llm.frames import stored, text_or_empty
from hazemart.llm.tokenizer import SharedTokenizer

# A part is split further if it averages more than this many rows per turn number.
MAX_TIED_TURNS = 16
_PART_FIELDS = "conv_id long, part int, n_parts long"
FORMATTED_SCHEMA = f"{_PART_FIELDS}, input_ids array<int>, loss_mask array<boolean>"
PARSED_SCHEMA = f"{_PART_FIELDS}, turns array<struct<role string, text string>>, loss_text string, text string"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings of the chat format. Their ids follow the tokenizer's ids, in field order.

    Attributes:
        escape_char: inserted after the first character of any control string in the content, and
            after itself. Control strings must have at least two characters and must not contain it.
        trained_roles: roles whose texts are included in the loss.
        train_on_end: whether the end-of-turn token of those roles is also included in the loss, so
            that the model learns to stop.
    """

    begin: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    escape_char: str = "\N{SYMBOL FOR ESCAPE}"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or self.escape_char in control for control in self.controls
        ):
            raise ValueError("these control strings cannot be escaped")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, in token id order."""
        return self.begin, self.role_start, self.role_end, self.turn_end

    def escape(self, content: str) -> str:
        """Escape all control strings and escape characters in the content."""
        return self._needs_escape.sub(
            lambda match: match[0] + self.escape_char, content
        )

    def unescape(self, content: str) -> str:
        """Undo :meth:`escape`."""
        return re.sub(
            re.escape(self.escape_char) + "(.)", r"\1", content, flags=re.DOTALL
        )

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        first_char_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return re.compile("|".join([re.escape(self.escape_char), *first_char_patterns]))


def format_conversations(
    turns_df: DataFrame,
    tokenizer: SharedTokenizer,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Assemble rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Load the tokenizer without ``match_special_tokens``, so that content cannot inject the
    tokenizer's own special tokens either.

    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows are kept. Null
    roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation.
    Texts are never truncated. Empty input gives an empty result, and other columns are ignored. If
    a turn number is heavily skewed, its rows are hash-partitioned across consecutive parts and
    sorted within each part.

    Returns:
        ``conv_id``, ``part``, ``n_parts``, ``input_ids`` and ``loss_mask``. A part covers at most
        ``turns_per_part`` turn numbers, so very long conversations are distributed across tasks.
        Other conversations have a single part, numbered 0. Concatenating the parts in order gives
        the full conversation.
    """

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.ListArray.from_arrays(
                batch["turns"].offsets, batch["turns"].values.field(2)
            )
            for row_slice in slice_by_bytes(pc.binary_join(texts, "")):
                yield _assemble_examples(batch[row_slice], tokenizer, template)

    turn_number = F.col("turn").cast("long")
    section = F.struct(
        "conv_id", F.floor(turn_number / turns_per_part).alias("range")
    ).alias("section")
    sort_key = F.struct(
        turn_number.isNull().alias("is_last"), turn_number.alias("number")
    )
    turn = F.struct(
        sort_key.alias("moment"), F.coalesce("role", F.lit("")), text_or_empty()
    )
    keyed_df = _split_oversized_sections(
        turns_df.select(section, turn.alias("turn")), turns_per_part
    )
    parts_df = keyed_df.groupBy("section").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    conv_window = Window.partitionBy("section.conv_id")
    ordered_window = conv_window.orderBy(F.asc_nulls_last("section.range"), "section")
    part_cols = {
        "part": F.rank().over(ordered_window) - 1,
        "n_parts": F.count("*").over(conv_window),
    }
    part_numbers_df = keyed_df.select("section").distinct().withColumns(part_cols)
    numbered_parts_df = parts_df.join(part_numbers_df, "section")
    return numbered_parts_df.selectExpr(
        "CAST(section.conv_id AS long) AS conv_id", "part", "n_parts", "turns"
    ).mapInArrow(assemble_batches, FORMATTED_SCHEMA)


def parse_conversations(
    formatted_df: DataFrame,
    tokenizer: SharedTokenizer,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode each part back into turns using only its token ids and loss mask.

    Returns:
        ``conv_id``, ``part``, ``n_parts``, the parsed ``turns``, the unescaped ``loss_text``
        selected by the mask, and the decoded ``text``. With a lossless tokenizer, the turns
        round-trip exactly.
    """
    first_reserved_id = tokenizer.n_ids
    role_start, role_end, turn_end = map(re.escape, template.controls[1:])
    turn_pattern = re.compile(f"{role_start}(.*?){role_end}(.*?){turn_end}", re.DOTALL)
    turns_type = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))

    def decode(ids: np.ndarray) -> str:
        tokens, segments, start = ids.tolist(), [], 0
        for pos in np.flatnonzero(ids >= first_reserved_id).tolist():
            segments.append(tokenizer.decode(tokens[start:pos]))
            segments.append(template.controls[tokens[pos] - first_reserved_id])
            start = pos + 1
        return "".join(segments) + tokenizer.decode(tokens[start:])

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, loss_texts, texts = [], [], []
            for ids, mask in zip(batch["input_ids"], batch["loss_mask"], strict=True):
                texts.append(decode(ids.values.to_numpy()))
                loss_ids = ids.values.filter(mask.values).to_numpy()
                loss_texts.append(template.unescape(decode(loss_ids)))
                matches = turn_pattern.findall(texts[-1])
                turns.append([tuple(map(template.unescape, turn)) for turn in matches])
            yield (
                batch.select(["conv_id", "part", "n_parts"])
                .append_column("turns", pa.array(turns, turns_type))
                .append_column("loss_text", pa.array(loss_texts, pa.string()))
                .append_column("text", pa.array(texts, pa.string()))
            )

    return formatted_df.mapInArrow(parse_batches, PARSED_SCHEMA)


def _split_oversized_sections(df: DataFrame, target_rows: int) -> DataFrame:
    """Salt the key of each oversized section, using a salt that preserves turn order.

    Each turn number in such a section is split into groups of about ``target_rows`` rows: distinct
    rows are bucketed by hash, and exact duplicates are split into fixed-size chunks.
    """
    counts_df = df.groupBy("section").count()
    oversized_df = stored(
        counts_df.filter(F.col("count") > MAX_TIED_TURNS * target_rows), "crowded-turns"
    )
    if oversized_df.isEmpty():
        return df
    turn_counts_df = (
        df.join(oversized_df, "section", "left_semi").groupBy("section", "turn").count()
    )
    turn_counts_df = stored(turn_counts_df.select("*", "turn.moment"), "tied-turns")
    buckets_df = turn_counts_df.groupBy("section", "moment").agg(
        F.expr(f"ceil(count(*) / {target_rows}) AS n")
    )
    # Materialize so that both sides of the join are shuffled and a skewed turn number can be split.
    chunks_df = turn_counts_df.join(
        stored(buckets_df, "turn-buckets"), ["section", "moment"]
    ).withColumn("first", F.explode(F.expr(f"sequence(0, count - 1, {target_rows})")))
    salt = F.expr("struct(moment, pmod(xxhash64(turn), n) AS bucket, first)")
    repeated_turns = F.expr(
        f"array_repeat(turn, int(least(count - first, {target_rows})))"
    )
    salted_df = (
        chunks_df.withColumn("share", salt)
        .repartition("section", "share")
        .select("section", F.explode(repeated_turns).alias("turn"), "share")
    )
    unsalted_df = df.join(oversized_df, "section", "left_anti").withColumn(
        "share", F.lit(None)
    )
    salted_section = F.col("section").withField("share", F.col("share"))
    return unsalted_df.unionByName(salted_df).select(
        salted_section.alias("section"), "turn"
    )


def _assemble_examples(
    batch: pa.RecordBatch, tokenizer: SharedTokenizer, template: ChatTemplate
) -> pa.RecordBatch:
    """Build ``input_ids`` and ``loss_mask`` from six segments of control and content ids per turn."""
    _, roles, texts = batch["turns"].flatten().flatten()
    escaped_content = [
        template.escape(text) for text in roles.to_pylist() + texts.to_pylist()
    ]
    content_ids, offsets = tokenizer.encode(pa.array(escaped_content, pa.string()))
    n_controls = len(template.controls)
    token_buffer = np.concatenate(
        [tokenizer.n_ids + np.arange(n_controls), content_ids], dtype=np.int32
    )
    role_starts, text_starts = np.split(n_controls + offsets[:-1], 2)
    role_lengths, text_lengths = np.split(np.diff(offsets), 2)
    n_turns = list_lengths(batch["turns"])
    row_indices = parent_indices(n_turns)
    is_first_turn = is_run_start(row_indices) & (
        batch["part"].to_numpy()[row_indices] == 0
    )
    is_trained_role = np.asarray(
        pc.is_in(roles, pa.array(template.trained_roles, pa.string()))
    )
    segments = [
        (0, is_first_turn, False),
        (1, 1, False),
        (role_starts, role_lengths, False),
        (2, 1, False),
        (text_starts, text_lengths, is_trained_role),
        (3, 1, is_trained_role & template.train_on_end),
    ]
    starts, lengths, in_loss = (
        np.column_stack(np.broadcast_arrays(*column)).ravel()
        for column in zip(*segments, strict=True)
    )
    segment_offsets = lengths_to_offsets(lengths)
    mask_deltas = np.zeros(segment_offsets[-1] + 1, np.int8)
    np.add.at(mask_deltas, segment_offsets[:-1][in_loss], 1)
    np.add.at(mask_deltas, segment_offsets[1:][in_loss], -1)
    part_offsets = segment_offsets[lengths_to_offsets(n_turns) * len(segments)]
    input_ids = token_buffer[concat_ranges(starts, lengths)]
    loss_mask = np.cumsum(mask_deltas[:-1]) > 0
    return (
        batch.drop_columns("turns")
        .append_column("input_ids", pa.ListArray.from_arrays(part_offsets, input_ids))
        .append_column("loss_mask", pa.ListArray.from_arrays(part_offsets, loss_mask))
    )
