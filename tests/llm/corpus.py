"""Small test corpora. All texts, including any personal data in them, are synthetic."""

from __future__ import annotations

import random
import re
import string
from functools import cache

import pyarrow.parquet as pq

from reelkin.sources.tables import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it".split(),
    "de": "sch ung keit ber ver ge ü ä ö ß tz pf lich ein ach zu".split(),
    "ru": "ст но то на ен ов ни ра во ко ро по".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "row Row_ runs findings score kept spans fingerprint label id n bucket original a.b".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_TO_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng, n_words, lang="en"):
    """Generate random text with punctuation and line breaks. About a third of the words are short and frequent."""
    syllables = SYLLABLES[lang]
    words = [
        (
            rng.choice(syllables[:6])
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
    ).strip()


@cache
def make_edge_case_rows():
    """Build rows with nulls in every column, blank and very long texts, non-Latin scripts, and duplicate rows and IDs."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 60)
    long_text = generate_text(rng, 170_000)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "Two WORDS\n",
        "12345 !!!",
        "ÉCOLE Straße İstanbul nbsp line \x00nul \x1c é 😀 漢字 " * 8,
        "a" * 201,
        "ab" * 3000,
        "same line\n" * 30 + "\n \n \nsame line\r\n",
        long_text,
        long_text[-900:],
    ]
    rows = [(i - 3, text, "en") for i, text in enumerate(texts)]
    rows += [(2**62, duplicate_text, "en")] * 3 + [
        (None, generate_text(rng, 50), None),
        (None, generate_text(rng, 50, "de"), "de"),
    ]
    return rows + [
        (None, None, None),
        (77, generate_text(rng, 50, "ru"), "ru"),
        (77, generate_text(rng, 50), None),
    ]


def make_documents(spark, rows):
    """Create a DataFrame from (doc_id, text, lang) tuples or from plain texts, which are assigned IDs from 0."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row, "en")
        for doc_id, row in enumerate(rows)
    ]
    return create_local_df(spark, records, DOCUMENT_SCHEMA).coalesce(3)


def make_documents_with_conflicting_columns(spark, rows):
    """Call ``make_documents`` and add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return make_documents(spark, rows).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def read_stored_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
