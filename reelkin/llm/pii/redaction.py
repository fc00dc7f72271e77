"""Finding and masking personal data in whole documents, in one pass and without a shuffle."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.documents import Columns, compute_text_columns
from reelkin.llm.pii.crf import ShapeTagger
from reelkin.llm.pii.patterns import (
    SPANS_TYPE,
    Span,
    extract_digits,
    sort_spans,
    is_card_number,
    pattern_spans,
)
from reelkin.llm.pii.shapes import is_email_address, is_ip_address

# What a tagged span must satisfy as a whole, which the shapes of its single words cannot show.
_VALIDATORS = {
    "email": is_email_address,
    "ip": is_ip_address,
    "card": is_card_number,
    "phone": lambda content: 7 <= len(extract_digits(content)) <= 15,
}
# Decoding takes up to a few thousand steps for a chunk of any size, so larger chunks share that cost better.
_CHUNK_BYTES = 4 << 20


def _pii_columns(tagger: ShapeTagger) -> dict[str, Column]:
    def find(batch: pa.Array) -> Columns:
        texts = batch.to_pylist()
        by_pattern = [pattern_spans(text) for text in texts]
        spans = [set(of_text) for of_text in by_pattern]
        for owner, span, content in tagger.spans(batch):
            if _VALIDATORS[span.kind](content):
                spans[owner].add(span)
        return {
            "pattern_spans": by_pattern,
            "spans": [sort_spans(list(of_text)) for of_text in spans],
            "masked": [
                _mask_spans(text, of_text) if of_text else None
                for text, of_text in zip(texts, spans)
            ],
        }

    columns = compute_text_columns(
        find,
        f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}, masked string",
        _CHUNK_BYTES,
    )
    return columns | {"masked": F.coalesce(columns["masked"], F.col("text"))}


def _mask_spans(text: str, spans: set[Span]) -> str:
    parts, done = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span.start, -span.end, span.kind)
    ):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def detect_pii(docs: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Add ``pattern_spans``, all ``spans`` (those and the tagger's), and the ``masked`` text.

    Spans have a ``kind``, ``start`` and ``end`` in code points, are ordered by kind and start, and may overlap.
    Masking puts a marker such as ``[EMAIL]`` in the place of each stretch of overlapping spans. A text without spans,
    a null one too, stays as it is.
    """
    return docs.withColumns(_pii_columns(tagger))


def redact(docs: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """``docs`` with each ``text`` masked, and all else unchanged."""
    return docs.withColumn("text", _pii_columns(tagger)["masked"])
