"""Subword tokenization with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken

from tickbars.llm.arrays import lengths_to_offsets, concat_ranges
from tickbars.llm.words import TokenizedTexts

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Matches a word with its leading space. BPE merging is quadratic in word length, so very long words are chunked.
_PRETOKENIZE_PATTERN = " [^ ]{0,127}|[^ ]{1,128}"


class SubwordTokenizer:
    """Byte-level BPE tokenizer over ``pieces`` in rank order. The id after the last piece is the end-of-text token."""

    def __init__(self, pieces: list[bytes]):
        self.pieces, self.end = pieces, len(pieces)

    def __reduce__(self) -> tuple:
        return SubwordTokenizer, (self.pieces,)

    @classmethod
    def load(cls, path: str | None = None) -> SubwordTokenizer:
        """Load a tiktoken rank file, defaulting to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        ranked_pieces = sorted(
            (int(rank), piece) for piece, rank in map(bytes.split, lines)
        )
        return cls([base64.b64decode(piece) for _, piece in ranked_pieces])

    @cached_property
    def opens_word(self) -> np.ndarray:
        """Boolean mask over token ids, true for word-initial tokens and the end-of-text token."""
        return np.array([piece.startswith(b" ") for piece in self.pieces] + [True])

    def spell(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``words``, each with a leading space, and return the flat token ids and per-word token counts."""
        ids = self._encoding.encode_to_numpy(
            b" ".join([b"", *words]).decode(errors="replace")
        ).view(np.int32)
        return ids, np.diff(np.flatnonzero(self.opens_word[ids]), append=len(ids))

    def encode(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of all texts, each followed by the end-of-text token, and the text offsets."""
        ids, lengths = self.spell(words.spellings())
        ids = np.append(ids, np.int32(self.end))
        lengths = np.append(lengths, 1)
        word_ids_with_eot = np.insert(words.ids, words.bounds[1:], len(lengths) - 1)
        token_counts = lengths.take(word_ids_with_eot)
        text_offsets = lengths_to_offsets(token_counts)[
            words.bounds + np.arange(len(words.bounds))
        ]
        return (
            ids.take(
                concat_ranges(
                    lengths_to_offsets(lengths).take(word_ids_with_eot), token_counts
                )
            ),
            text_offsets,
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {piece: rank for rank, piece in enumerate(self.pieces)}
        # tiktoken needs a special token to search for. A newline is safe because it never occurs within a word.
        return tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={"\n": self.end},
        )
