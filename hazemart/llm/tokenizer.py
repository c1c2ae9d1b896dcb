"""Encode text with a pretrained tokenizer loaded from a ``tokenizers`` JSON file.

With a plain byte-level BPE, a text's ids are the concatenated ids of its words, and those are
determined by the token ranks. In that case each distinct word in a batch is encoded only once with
``tiktoken``, which produces the same ids several times faster. Any other tokenizer falls back to
encoding whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hazemart.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    to_binary,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Limit the size because tokenizers are broadcast. The largest public ones are about 35 MB.
MAX_FILE_BYTES = 128 * 1024**2
# The pre-tokenization regex that every byte-level tokenizer applies before merging bytes.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer broadcast to all executors.

    Attributes:
        version: the file's name and a hash of its content.
        n_ids: the highest token id in the file plus one, including special tokens.
        ranked: the equivalent ``tiktoken`` encoding and each token's byte length, or None if there
            is no equivalent.
    """

    version: str
    n_ids: int
    original: Broadcast
    ranked: Broadcast | None

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str | None = None,
        match_special_tokens: bool = True,
    ) -> SharedTokenizer:
        """Load a local tokenizer file, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

        Truncation and padding are disabled. If ``match_special_tokens`` is False, special token
        strings in the input are encoded as ordinary text.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER_FILE
        )
        if file.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{file} is too large to be a tokenizer")
        content = file.read_bytes()
        config = json.loads(content) | {"truncation": None, "padding": None}
        model = Tokenizer.from_str(json.dumps(config))
        n_ids = max(model.get_vocab().values()) + 1
        if not match_special_tokens:
            config["added_tokens"] = []
            model = Tokenizer.from_str(json.dumps(config))
        broadcast = spark.sparkContext.broadcast
        return cls(
            f"{file.stem}@{hashlib.sha256(content).hexdigest()[:12]}",
            n_ids,
            broadcast(model),
            (
                broadcast(_build_tiktoken_encoding(config, n_ids))
                if _is_plain_bpe(config, model)
                else None
            ),
        )

    @property
    def model(self) -> Tokenizer:
        """The underlying ``Tokenizer`` instance."""
        return self.original.value

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uint32 token ids and per-text offsets. Texts must not be null."""
        if self.ranked is None:
            encoded = (
                self.model.encode(t, add_special_tokens=False)
                for t in texts.to_pylist()
            )
            id_lists = pa.array(
                (encoding.ids for encoding in encoded), pa.large_list(pa.uint32())
            )
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        data, text_offsets = from_binary(texts, np.uint8)
        word_offsets = np.sort(
            np.concatenate([_find_word_boundaries(data), text_offsets]), kind="stable"
        )
        word_offsets = word_offsets[is_run_start(word_offsets)]
        words = to_binary(data, word_offsets).view(pa.string()).dictionary_encode()
        codes = words.indices.to_numpy()
        first_words = np.searchsorted(word_offsets, text_offsets)
        inner_bounds = first_words[(first_words > 0) & (first_words < len(codes))]
        split_points = np.concatenate(
            [codes[inner_bounds], codes[first_words[first_words > 0] - 1] + 1]
        )
        ids, offsets = self._encode_words(words.dictionary, split_points)
        lengths = np.diff(offsets)[codes]
        return (
            ids[concat_ranges(offsets[codes], lengths)],
            lengths_to_offsets(lengths)[first_words],
        )

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to text, including special tokens."""
        if self.ranked is None:
            return self.model.decode(ids, skip_special_tokens=False)
        return self.ranked.value[0].decode(ids)

    def _encode_words(
        self, words: pa.Array, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words in concatenated chunks, then locate each word's ids by byte offset.

        Chunks end at ``split_points``, around the first and last words of texts, which could
        otherwise merge with adjacent words.
        """
        encoding, token_lengths = self.ranked.value
        data, offsets = from_binary(words, np.uint8)
        chunks = to_binary(data, offsets[np.sort([0, *split_points, len(words)])]).view(
            pa.string()
        )

        def encode_chunk(chunk: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(chunk, allowed_special="all")
            except ValueError:
                # tiktoken's regex fails on a million consecutive spaces; use the original model.
                return np.array(
                    self.model.encode(chunk, add_special_tokens=False).ids, np.uint32
                )

        ids = np.concatenate([encode_chunk(chunk) for chunk in chunks.to_pylist()])
        return ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Find the spaces and line feeds in UTF-8 data that follow a known non-whitespace character."""
    separators = np.flatnonzero((data == 0x20) | (data == 0x0A))
    separators = separators[separators >= 3]
    prev1 = data[separators - 1]
    prev2 = data[separators - 2]
    prev3 = data[separators - 3]
    # All non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    may_be_space = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    return separators[(prev1 > 0x20) & ~may_be_space]


def _is_plain_bpe(config: dict, model: Tokenizer) -> bool:
    """Check that pre-tokens end before whitespace and that token ids are valid merge ranks.

    The latter holds if ids increase in merge order and every token tokenizes to just itself.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    bpe = config["model"]
    if (pre_tokenizer.get("type"), bpe["type"]) != ("ByteLevel", "BPE") or config.get(
        "normalizer"
    ):
        return False
    merged_ids = [
        bpe["vocab"]["".join(merge).replace(" ", "")] for merge in bpe["merges"]
    ]
    added_tokens = config["added_tokens"]
    special_tokens = sorted(token["content"] for token in added_tokens)
    return (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(map(str.isspace, "".join(special_tokens)))
        and not any(
            next_token.startswith(token)
            for token, next_token in pairwise(special_tokens)
        )
        and merged_ids == sorted(set(merged_ids))
        and len(bpe["vocab"].keys() - special_tokens) == 256 + len(merged_ids)
        and all(
            len(model.model.tokenize(token)) == 1
            for token in bpe["vocab"].keys() - special_tokens
        )
    )


def _build_tiktoken_encoding(
    config: dict, n_ids: int
) -> tuple[tiktoken.Encoding, np.ndarray]:
    # Byte-level vocabularies map visible bytes to themselves and the rest to code points from 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    vocabulary = config["model"]["vocab"]
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    token_lengths = np.zeros(n_ids, np.int64)
    for token, token_id in [
        *ranks.items(),
        *((text.encode(), i) for text, i in special_tokens.items()),
    ]:
        token_lengths[token_id] = len(token)
    encoding = tiktoken.Encoding(
        "ranked",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    return encoding, token_lengths
