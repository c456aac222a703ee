"""Token counts per field or section, from a single encoding of the full document.

Tokens can merge across section boundaries, so encoding sections separately would not count the
tokens a model actually sees. Instead, each token's character span is joined to the sections it
overlaps, and an attribution rule allocates tokens that span multiple sections.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.batches import (
    apply_arrow_kernel,
    to_bytes_list,
    utf8_char_start_mask,
    to_utf8_bytes,
)
from roadledger.llm.inputs import read_table, resolve_vocabulary_path

VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Patterns whose matches cover a text without gaps. Each section includes its trailing whitespace.
SECTION_PATTERNS = {
    "paragraph": r"(?!\z)[^\n]*+\n*+",
    "sentence": r"(?!\z)[^.!?\n]*+[.!?]*+\s*+",
}
ATTRIBUTION_RULES = ("first", "last", "majority", "proportional")

_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, section_tokens array<double>, other_tokens double"
)
# Detect whitespace runs (as ``SPLIT_PATTERN`` defines them) that would overflow the regex stack.
_LONG_RUN_THRESHOLD = 100_000
_WHITESPACE_RUN = re.compile(r"[^\S\x1c-\x1f]{2,}")


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    section: str = "sentence",
    rule: str = "majority",
    vocabulary: str = VOCABULARY,
) -> DataFrame:
    """Count tokens per document and per sentence or paragraph."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sections_df = docs.withColumn(
        "section_chars", split_sections(SECTION_PATTERNS[section])
    )
    return attribute_tokens(sections_df, OffsetEncoder(vocabulary), rule).drop("text")


class OffsetEncoder:
    """A byte-level BPE tokenizer, loaded from a ranks file, that returns token offsets."""

    def __init__(self, vocabulary: str = VOCABULARY, pattern: str = SPLIT_PATTERN):
        lines = Path(resolve_vocabulary_path(vocabulary)).read_bytes().splitlines()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.encoding = tiktoken.Encoding(
            vocabulary, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._ranks = ranks
        self._has_usual_pattern = pattern == SPLIT_PATTERN
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's half-open character span. Tokens that split a character share it."""
        sizes = self._token_bytes[np.concatenate(list(self._encode(text)))]
        stops = np.cumsum(sizes)
        cumulative_chars = np.cumsum(
            utf8_char_start_mask(np.frombuffer(text.encode(), np.uint8))
        )
        return cumulative_chars[stops - sizes] - 1, cumulative_chars[stops - 1]

    def _encode(self, text: str) -> Iterator[np.ndarray]:
        """Yield token ids for the full text. Very long whitespace runs bypass pre-tokenization.

        As with the split pattern, such a run is encoded as one piece, excluding its last character
        if more text follows.
        """
        offset = 0
        if len(text) > _LONG_RUN_THRESHOLD and self._has_usual_pattern:
            for start, stop in map(re.Match.span, _WHITESPACE_RUN.finditer(text)):
                if stop - start > _LONG_RUN_THRESHOLD:
                    yield self.encoding.encode_to_numpy(
                        text[offset:start], disallowed_special=()
                    )
                    offset = stop - (stop < len(text))
                    yield self._as_one_piece.encode_to_numpy(text[start:offset])
        yield self.encoding.encode_to_numpy(text[offset:], disallowed_special=())

    @cached_property
    def _as_one_piece(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "one piece",
            pat_str="(?s).+",
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def split_sections(pattern: str) -> Column:
    """Return the length of each match of ``pattern`` in ``text``. Matches must be contiguous."""
    return F.transform(
        F.regexp_extract_all("text", F.lit(pattern), 0), lambda part: F.length(part)
    )


def join_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and store their lengths in ``section_chars``.

    Each separator counts towards the preceding field. Null fields are treated as empty.
    """
    suffixes = [separator] * (len(fields) - 1) + [""]
    parts = [
        F.concat_ws("", field, F.lit(suffix)) for field, suffix in zip(fields, suffixes)
    ]
    lengths = F.array(*map(F.length, parts))
    return df.withColumns({"text": F.concat(*parts), "section_chars": lengths})


def attribute_tokens(
    docs: DataFrame, encoder: OffsetEncoder, rule: str = "majority"
) -> DataFrame:
    """Count tokens in consecutive sections of ``text``, whose lengths are in ``section_chars``.

    Adds ``n_tokens``, ``n_crossing`` (tokens spanning multiple sections), ``section_tokens`` and
    ``other_tokens`` (text after the last section). The last two sum to ``n_tokens``. Depending on
    ``rule``, a crossing token is attributed to its ``first`` or ``last`` section, to the one with
    the ``majority`` of its characters (earliest on ties), or to all in ``proportional`` parts.

    Rows are counted independently, without truncation. Null texts and null section arrays are
    treated as empty, and null or negative lengths as 0. Empty input returns an empty result. Other
    columns are preserved unless an output column has the same name.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")

    def count_row_tokens(text: bytes, lengths: list[int]) -> tuple:
        starts, stops = encoder.spans(text.decode(errors="replace"))
        counts, n_crossing = allocate_tokens(
            starts, stops, np.array(lengths, np.int64), rule
        )
        return len(starts), n_crossing, counts[:-1], counts[-1]

    def kernel(texts, sections):
        return list(map(count_row_tokens, to_bytes_list(texts), sections.to_pylist()))

    lengths = F.transform("section_chars", lambda length: F.greatest(length, F.lit(0)))
    return apply_arrow_kernel(
        docs, kernel, _COUNTS_SCHEMA, to_utf8_bytes(), F.coalesce(lengths, F.array())
    )


def allocate_tokens(
    starts: np.ndarray, stops: np.ndarray, lengths: np.ndarray, rule: str
) -> tuple[np.ndarray, int]:
    """Return token counts per section (plus trailing text) and the number of crossing tokens."""
    boundaries = np.concatenate([[0], np.cumsum(lengths), [np.iinfo(np.int64).max]])
    first = np.searchsorted(boundaries, starts, "right") - 1
    last = np.searchsorted(boundaries, stops, "left") - 1
    is_crossing = first < last
    counts = np.bincount(first[~is_crossing], minlength=len(boundaries) - 1).astype(
        float
    )

    # Explode each crossing token into one entry per section it spans.
    starts, stops, first, last = (
        values[is_crossing] for values in (starts, stops, first, last)
    )
    fan_out = last - first + 1
    group_offsets = np.cumsum(fan_out) - fan_out
    token = np.repeat(np.arange(len(first)), fan_out)
    section = np.arange(len(token)) - group_offsets[token] + first[token]
    section_start = boundaries[section]
    section_stop = boundaries[section + 1]
    overlap = np.minimum(stops[token], section_stop) - np.maximum(
        starts[token], section_start
    )

    if rule == "proportional":
        np.add.at(counts, section, overlap / (stops - starts)[token])
    elif rule == "majority":
        np.add.at(counts, section[np.lexsort((-overlap, token))[group_offsets]], 1.0)
    else:
        np.add.at(counts, first if rule == "first" else last, 1.0)
    return counts, len(first)
