"""Count tokens per text without materializing the tokens or triggering a shuffle."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.llm.batches import flatten, map_texts, lengths_to_offsets, sum_segments
from playcast.llm.tokens.merges import END_OF_PIECE, BpeTokenCounter
from playcast.llm.tokens.pieces import PreTokenizer
from playcast.llm.tokens.scan import transduce

# Limits the broadcast vocabulary to tens of megabytes.
MAX_MERGES = 1_000_000


@dataclass(frozen=True)
class ByteLevelBpe:
    """A tokenizer's BPE merges and special tokens. A special token always counts as one token."""

    merges: tuple[tuple[bytes, bytes], ...]
    special_tokens: tuple[str, ...] = ()

    @classmethod
    def from_file(cls, path: str | Path) -> ByteLevelBpe:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` for unsupported tokenizers."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if unsupported := _find_unsupported_features(spec):
            raise ValueError(
                f"Cannot compile a tokenizer with {', '.join(unsupported)}"
            )
        byte_decoder = _bytes_by_character()
        merges = tuple(
            tuple(
                part.translate(byte_decoder).encode("latin-1")
                for part in _parse_merge(merge)
            )
            for merge in spec["model"]["merges"]
        )
        return cls(merges, tuple(token["content"] for token in spec["added_tokens"]))

    def count(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Return the token count of each text. Texts must be valid UTF-8."""
        if not self.special_tokens:
            return self._count_ordinary(texts)
        longest_first = sorted(self.special_tokens, key=len, reverse=True)
        segments = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, longest_first))
        )
        n_segments = pc.list_value_length(segments).to_numpy()
        counts = self._count_ordinary(segments.flatten())
        return sum_segments(counts, lengths_to_offsets(n_segments)) + n_segments - 1

    def _count_ordinary(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        pre_tokenizer, counter = self._transducers
        data, offsets = flatten(texts)
        is_piece_end = np.roll(pre_tokenizer.piece_starts(data, offsets), -1)
        return sum_segments(
            transduce(counter, is_piece_end * np.uint16(END_OF_PIECE) + data), offsets
        )

    @cached_property
    def _transducers(self) -> tuple[PreTokenizer, BpeTokenCounter]:
        """Build the transducers once per worker process, so tasks share compiled transitions."""
        return PreTokenizer(), BpeTokenCounter(self.merges)

    def __reduce__(self) -> tuple:
        return type(self), (self.merges, self.special_tokens)


def count_tokens(
    docs: DataFrame, tokenizer: ByteLevelBpe, text: str = "text", output: str = "tokens"
) -> DataFrame:
    """Add an ``output`` struct with each text's ``n_bytes`` (in UTF-8) and ``n_tokens``.

    No BOS/EOS tokens are added and no truncation is applied. Null and empty texts have zero tokens.
    Invalid UTF-8 bytes are counted as replacement characters.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch(texts: pa.LargeBinaryArray) -> pa.Array:
        columns = [
            pc.binary_length(texts),
            pa.array(broadcast_tokenizer.value.count(texts)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_bytes", "n_tokens"])

    valid_text = F.make_valid_utf8(F.col(text).cast("string"))
    counts = map_texts(
        docs.sparkSession, valid_text, count_batch, "n_bytes bigint, n_tokens bigint"
    )
    return docs.withColumn(output, counts)


def _parse_merge(merge: str | list[str]) -> list[str]:
    return merge.split(" ") if isinstance(merge, str) else merge


def _bytes_by_character() -> dict[int, int]:
    """Map vocabulary code points from U+0100 up to bytes. Printable bytes need no mapping."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, 256))


def _find_unsupported_features(spec: dict) -> list[str]:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    features = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        f"over {MAX_MERGES:,} merges": len(model.get("merges", ())) > MAX_MERGES,
        "a normalizer": spec["normalizer"],
        "another pattern": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{name: model.get(name) for name in model_options},
        **{
            name: any(token[name] for token in spec["added_tokens"])
            for name in token_options
        },
    }
    return [name for name, is_present in features.items() if is_present]
