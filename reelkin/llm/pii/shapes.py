"""Word shape features for the PII tagger. Word identity is used only for a few cue words."""

from __future__ import annotations

import ipaddress
import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.kernels.words import (
    Words,
    split_at_offsets,
    flatten_bytes,
    flatten_lines,
    factorize_values,
)
from reelkin.llm.pii.patterns import extract_digits, is_card_number

# Words that introduce a phone number or another kind of number, or replace "@" and "." in an obfuscated email address.
CUES = {
    "phone": "tel phone telephone call fax mobile cell telefon tél téléphone portable teléfono móvil",
    "number": "isbn order invoice ref serial id version",
    "at": "at",
    "dot": "dot",
}
_CUE_OF_WORD = {word: cue for cue, words in CUES.items() for word in words.split()}

_MASK_LETTERS = re.sub(
    rb"[a-z\x80-\xFF]", b"x", re.sub(rb"[A-Z]", b"X", bytes(range(256)))
)
_CORE_PATTERN = re.compile(r"(?:[+(]{1,2}(?=[0-9]))?[^\W_](?:.*[^\W_])?", re.DOTALL)
_OBFUSCATED_SYMBOL_PATTERN = re.compile(r"[\[({](at|dot)[\])}]", re.IGNORECASE)
_MAX_SHAPE_LENGTH = 16


def find_core_span(text: str) -> tuple[int, int]:
    """Return the span of the text without surrounding punctuation. A number keeps its leading + or parenthesis."""
    match = _CORE_PATTERN.search(text)
    return match.span() if match else (0, 0)


def is_ip_address(text: str) -> bool:
    try:
        ipaddress.ip_address(text)
    except ValueError:
        return False
    return True


def deobfuscate_email(text: str) -> str:
    """Replace obfuscated email symbols, such as ``[at]`` and ``(dot)``, with ``@`` and ``.``."""
    return _OBFUSCATED_SYMBOL_PATTERN.sub(
        lambda match: "@" if match[1].lower() == "at" else ".", text
    )


def is_email_address(text: str) -> bool:
    local_part, _, domain = deobfuscate_email(text).partition("@")
    return bool(local_part) and "@" not in domain and "." in domain.strip(" .")


def shape_features(word: str) -> list[str]:
    start, end = find_core_span(word)
    core = word[start:end]
    masked = re.sub(r"[^\W0-9_]+", "x", deobfuscate_email(core))
    flags = {
        "card": is_card_number(core),
        "ip": is_ip_address(core),
        "address": is_email_address(core),
        "spelled_sign": _OBFUSCATED_SYMBOL_PATTERN.search(word),
    }
    return [
        "word",
        "outline=" + re.sub("[0-9]+", "9", masked)[:_MAX_SHAPE_LENGTH],
        "shape="
        + re.sub("[0-9]+", lambda match: str(min(len(match[0]), 20)), masked)[
            :_MAX_SHAPE_LENGTH
        ],
        f"digits={min(len(extract_digits(core)), 20)}",
        f"opens={word[:start][-1:]}",
        f"closes={word[end:][:1]}",
        f"cue={_CUE_OF_WORD.get(core.lower())}",
        *(flag for flag, is_set in flags.items() if is_set),
    ]


class TokenizedLines(NamedTuple):
    """A batch of texts tokenized into words and grouped by line. Word i has the features ``features[forms[i]]``."""

    data: bytes
    offsets: np.ndarray
    words: Words
    lengths: np.ndarray
    forms: np.ndarray
    features: list[list[str]]

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedLines:
        """Tokenize and featurize texts, first masking letters in plain words to reduce the number of distinct forms."""
        (data, offsets), words = flatten_lines(texts), Words.of(texts)
        word_ids, vocab = words.numbered()
        vocab_bytes, vocab_offsets = flatten_bytes(vocab)
        normalized = pc.utf8_lower(pc.ascii_trim(vocab, string.punctuation))
        is_cue = pc.is_in(normalized, pa.array(list(_CUE_OF_WORD), normalized.type))
        keep_unmasked = pc.or_(is_cue, pc.match_substring_regex(vocab, r"[0-9@\[({]"))
        masked = split_at_offsets(vocab_bytes.translate(_MASK_LETTERS), vocab_offsets)
        form_ids, forms = factorize_values(pc.if_else(keep_unmasked, vocab, masked))
        line_ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
        lengths = np.diff(np.searchsorted(words.starts, line_ends), prepend=0)
        features = [*map(shape_features, forms.to_pylist()), ["edge"]]
        return cls(
            data,
            offsets,
            words,
            lengths[lengths > 0],
            form_ids[word_ids].astype(np.int32),
            features,
        )

    def contexts(self) -> list[np.ndarray]:
        """Return the previous, current and next form ID for each word. The last form ID marks a line boundary."""
        prev_forms = np.roll(self.forms, 1)
        next_forms = np.roll(self.forms, -1)
        line_ends = np.cumsum(self.lengths)
        prev_forms[line_ends - self.lengths] = next_forms[line_ends - 1] = (
            len(self.features) - 1
        )
        return [prev_forms, self.forms, next_forms]
