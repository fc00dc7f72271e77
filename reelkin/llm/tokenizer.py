"""Public tokenizers loaded from vocabulary files. The file contents are serialized with the tasks that use them."""

from __future__ import annotations

import base64
import os
import re
from abc import ABC, abstractmethod
from itertools import pairwise
from pathlib import Path
from typing import Any

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column

from reelkin.functions.arrays import list_lengths
from reelkin.llm.documents import compute_text_columns

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex that byte-level BPE rank files expect to be applied before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_RUN_LENGTH = 500_000


class Tokenizer(ABC):
    """Encodes texts as token ids. Special token strings are treated as ordinary text."""

    def __init__(self, vocabulary: bytes) -> None:
        self._vocabulary = vocabulary
        self._loaded: Any = None

    def __reduce__(self) -> tuple:
        return type(self), (self._vocabulary,)

    @property
    def _model(self) -> Any:
        if self._loaded is None:
            self._loaded = self._load()
        return self._loaded

    @abstractmethod
    def _load(self) -> Any:
        """Build the underlying library's tokenizer from the vocabulary."""

    @abstractmethod
    def end_id(self) -> int:
        """Return the end-of-document token id."""

    @abstractmethod
    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""

    def token_ids(self) -> Column:
        """Return the token ids of the ``text`` column."""
        return compute_text_columns(
            lambda texts: {"ids": self.encode(texts)}, "ids array<int>"
        )["ids"]

    def token_count(self) -> Column:
        """Return the token count of the ``text`` column."""
        return compute_text_columns(
            lambda texts: {"n": list_lengths(self.encode(texts))}, "n bigint"
        )["n"]


class RankFileTokenizer(Tokenizer):
    """Byte-level BPE tokenizer loaded from a ``.tiktoken`` file.

    The split regex overflows its stack on very long runs, so a run of more than ``MAX_RUN_LENGTH`` consecutive
    whitespace or non-whitespace characters is encoded in chunks of that length.
    """

    def _load(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._vocabulary.splitlines())
        }
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def end_id(self) -> int:
        return self._model.n_vocab

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))

    def _ids(self, text: str) -> list[int]:
        if len(text) <= MAX_RUN_LENGTH:
            return self._model.encode_ordinary(text)
        runs = (run.span() for run in re.finditer(r"\s+|\S+", text))
        bounds = [
            0,
            *(
                i
                for start, end in runs
                for i in range(start + MAX_RUN_LENGTH, end, MAX_RUN_LENGTH)
            ),
            len(text),
        ]
        return [
            token
            for start, end in pairwise(bounds)
            for token in self._model.encode_ordinary(text[start:end])
        ]


class JsonTokenizer(Tokenizer):
    """Tokenizer loaded from a Hugging Face ``tokenizers`` ``.json`` file."""

    def _load(self) -> tokenizers.Tokenizer:
        model = tokenizers.Tokenizer.from_buffer(self._vocabulary)
        model.encode_special_tokens = True
        model.no_truncation()
        model.no_padding()
        return model

    def end_id(self) -> int:
        eos_id = self._model.token_to_id("<|endoftext|>")
        return self._model.get_vocab_size() if eos_id is None else eos_id

    def encode(self, texts: pa.Array) -> pa.Array:
        ids = [
            self._model.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))


class SentencePieceTokenizer(Tokenizer):
    """Tokenizer loaded from a SentencePiece ``.model`` file."""

    def _load(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._vocabulary)

    def end_id(self) -> int:
        return self._model.eos_id()

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self._model.encode(texts.to_pylist(), num_threads=1), pa.list_(pa.int32())
        )


_TOKENIZERS_BY_SUFFIX = {
    ".tiktoken": RankFileTokenizer,
    ".json": JsonTokenizer,
    ".model": SentencePieceTokenizer,
}


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a local file, defaulting to ``DEFAULT_VOCABULARY`` in the TOKENIZER_DIR directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a vocabulary file, or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    if file.suffix not in _TOKENIZERS_BY_SUFFIX:
        raise ValueError(
            f"A vocabulary file ends in one of {', '.join(_TOKENIZERS_BY_SUFFIX)}, unlike {file}"
        )
    return _TOKENIZERS_BY_SUFFIX[file.suffix](file.read_bytes())
