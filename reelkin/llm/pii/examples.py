"""A small, fully synthetic training set for the PII tagger, for use when no hand-labeled data is available.

Each line mixes filler words with values generated from the templates below. The tagger only uses word shapes, so the
filler need not be real language. To support another format, add a template here or fit the tagger on your own data.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from reelkin.llm.pii.patterns import SPANS_TYPE, Span, is_card_number
from reelkin.llm.pii.shapes import CUES
from reelkin.settings import SEED
from reelkin.sources.tables import create_local_df

# Templates, separated by "|". N is a digit, B a number below 256, H a hex digit and W a word. P and R are cue words
# that precede a phone number or another kind of number, respectively; cues are not part of the span.
PII_TEMPLATES = {
    "email": "W@W.W|W.W@W.W|W.NN@WN.W.W|W_WNN@W-W.W|W+W@W.W.W|W[at]W.W|W.W(at)W(dot)W|W [at] W.W|W.W (at) W.W.W|"
    "W [at] W [dot] W|WNN (at) W (dot) W|W.W {at} W {dot} W {dot} W",
    "ip": "B.B.B.B|B.B.B.B|2HHH:HHHH:HHH:HHHH:HH:HHHH:HHHH:HHHH|2HHH:HHH::HHHH:H|fe80::HHHH:HHHH:HHHH:HHH",
    "card": "NNNNNNNNNNNNNNNN|NNNNNNNNNNNNNNN|NNNN NNNN NNNN NNNN|NNNN-NNNN-NNNN-NNNN|NNNN.NNNN.NNNN.NNNN|"
    "NNNN/NNNN/NNNN/NNNN|NNNN NNNNNN NNNNN",
    "phone": "+1 (NNN) NNN-NNNN|+1-NNN-NNN-NNNN|+NN NN NNNN NNNN|+NN N NN NN NN NN|+NNNNNNNNNNN|(+NN) NNN NNN NNN|"
    "(NNN) NNN-NNNN|(NNN)NNN-NNNN|NNN-NNN-NNNN|NNN.NNN.NNNN|(0NN) NNNN NNNN|0N.NN.NN.NN.NN|P NNN-NNNN|P 0NN/NNNNNNN|"
    "P 0NNN NNNNNNN|P NNNNNNNNNN|P NNN NNN NNN|P 0N NN NN NN NN|P (NNN) NNN-NNNN",
}
# Hard negatives: formats that resemble PII but are not.
NON_PII_TEMPLATES = (
    "N|NN|NNN|NNNN|NNNNN|NNNNNNN|NNNNNNNNNN|NNNNNNNNNNNN|NNNNNNNNNNNNNNNN|N.N|NN.NN|N.NN.N|vN.N.N|N,NNN|N,NNN,NNN.NN|"
    "N NNN NNN|NNN NNN NNN|$NN.NN|NN%|+NN|+N.N|(NNN)|(NNNN)|[NN]|NN-NN|NNN-NNN|NNN-NNNN|NNNN-NNNN|NNNN NNNN|"
    "NNNN-NN-NN|NN.NN.NNNN|NN/NN/NNNN|NN:NN|NN:NN:NN|NNNN-NN-NN NN:NN:NN|N NN NN NNN|NN NN NN NN NN|9NN.B.3NN.B|"
    "B.B.B.B.B|R NNNNNNNNNN|R NNN-NNNNNNN|R NNN-N-NN-NNNNNN-N|R NNN-NNN-NNNN|NNNN-NNNN-NNNN-NNNN|W-NNNN|WNN|@W|W@W|"
    "W.W|W.W.W|W @ NN|W at W.W|W dot W|(W)|[W]|(at W)|https://W.W/W/NNN|P W|P NN W|"
    f'{"H" * 8}|W={"H" * 18}|W = "{"H" * 40}"'
)

_SUFFIXES = [""] * 12 + [",", ",", ".", ".", ";", ":", "?", "!!", "***", "%%%"]


def generate_synthetic_examples(
    spark: SparkSession, n_lines: int = 1500, seed: int = SEED
) -> DataFrame:
    """Generate lines of ``text`` labeled with their PII ``spans``."""
    rng = random.Random(seed)
    return create_local_df(
        spark,
        (_generate_line(rng) for _ in range(n_lines)),
        f"text string, spans {SPANS_TYPE}",
    )


def _generate_line(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 14)):
        sample = rng.random()
        if sample < 0.12:
            kind = rng.choice([*PII_TEMPLATES, "email", "phone", "phone"])
            template = rng.choice(PII_TEMPLATES[kind].split("|"))
            text += _fill_template("P ", rng) if template.startswith("P ") else ""
            value = _generate_value(template.removeprefix("P "), kind == "card", rng)
            spans.append(Span(kind, len(text), len(text) + len(value)))
        else:
            value = _generate_value(
                rng.choice(NON_PII_TEMPLATES.split("|")) if sample < 0.32 else "W",
                False,
                rng,
            )
        text += value + rng.choice(_SUFFIXES) + " "
    return text.rstrip(), spans


def _generate_value(template: str, is_card: bool, rng: random.Random) -> str:
    """Generate a value from the template that is a valid card number if and only if ``is_card`` is true."""
    value = _fill_template(template, rng)
    while is_card_number(value) != is_card:
        value = _fill_template(template, rng)
    return value


def _fill_template(template: str, rng: random.Random) -> str:
    def randomize_case(word: str) -> str:
        return rng.choice([word, word, word, word.title(), word.upper()])

    generators = {
        "N": lambda: rng.choice(string.digits),
        "B": lambda: str(rng.randrange(256)),
        "H": lambda: rng.choice("0123456789abcdef"),
        "W": lambda: randomize_case(
            "".join(rng.choices(string.ascii_lowercase + "éü", k=rng.randint(2, 8)))
        ),
        "P": lambda: randomize_case(rng.choice(CUES["phone"].split()))
        + rng.choice(["", ":", "."]),
        "R": lambda: randomize_case(rng.choice(CUES["number"].split()))
        + rng.choice(["", ":"]),
    }
    return re.sub("[NBHWPR]", lambda match: generators[match[0]](), template)
