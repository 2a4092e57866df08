"""Synthetic labelled sentences for training the default detector when a corpus has no labelled spans.

They contain PII in many formats, plus hard negatives such as dates, prices, versions and order numbers. All values
are randomly generated; none come from real people.
"""

import json
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from taktline.llm.pii.patterns import (
    CARD,
    NEGATIVE_KEYWORDS,
    CONTEXT_KEYWORDS,
    EMAIL,
    IP,
    PII_KINDS,
    PHONE,
)

# Placeholders: # is a digit, N a digit 2-9, H a hex digit, O an octet (0-255), W a word and T a top-level domain.
_PII_TEMPLATES = {
    EMAIL: [
        "W@W.T",
        "W.W@W.T",
        "W.##@W#.W.T",
        "W_W+W@W-W.W",
        "W @ W.T",
        "Wé@Wü.T",
        "W [at] W [dot] T",
        "W(at)W.T",
        "W.W{at}W{dot}T",
        "W at W dot T",
        "W@W dot T",
        "W[at]W.W.T",
    ],
    IP: [
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "2HHH:HHH:HHHH:H:HH:HHHH:HHH:HHHH",
        "2HHH:HHH::HHHH:H",
        "2HHH:HHH::H",
        "fe80::HHHH:HHHH:HHHH:HHHH",
        "HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
    ],
    CARD: [
        "4###############",
        "5###############",
        "37#############",
        "6011############",
        "4### #### #### ####",
        "5###-####-####-####",
        "37## ###### #####",
        "4###.####.####.####",
        "5###/####/####/####",
        "4### - #### - #### - ####",
    ],
    PHONE: [
        "+1 (N##) ###-####",
        "(N##) ###-####",
        "N##-###-####",
        "N##.###.####",
        "1-N##-###-####",
        "+1-N##-###-####",
        "+N# ## #### ####",
        "+N# # ## ## ## ##",
        "+N##########",
        "0# ## ## ## ##",
        "0## #### ####",
        "0###/#######",
        "00N# ### ######",
        "(0##) #### ####",
        "+N# ### ### ###",
    ],
}
# These are labelled as phone numbers only when preceded by a phone keyword.
_AMBIGUOUS_TEMPLATES = [
    "N#########",
    "0##########",
    "N## ### ###",
    "N##-####",
    "N## ### ####",
    "N#######",
]
_HARD_NEGATIVE_TEMPLATES = [
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/1#/20##",
    "20##-0#-2# 1#:##",
    "19##-20##",
    "1#:##:##",
    "HH:HH:HH:HH:HH:HH",
    "978-#-###-#####-#",
    "978##########",
    "17###########",
    "################",
    "#### #### #### ####",
    "##################",
    "19## 19## 20## 20##",
    "N.###.###.###",
    "# ### ###",
    "$## ### ###",
    "## ### ### units",
    "##.######",
    "#.#########",
    "#.#.#.#.#",
    "v#.##.#.###",
    "9##.O.O.O",
    "O.O.O.8##",
    "#####-####",
    "###-##-####",
    "## ## ## ## ##",
    "#.## #.## #.##",
    "###.## ###.##",
    "W @W",
    "W@W",
    "W@#.##.#",
    "# @ #.##",
    "W at W.W",
    "W at W dot W",
    "Face::add",
    "W/##########/W",
    "W=4###############",
    "W-###-###-####",
    "HHHHHHHHHHHHHHHHHHHH",
]


def generate_labelled_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and its PII ``spans``, each with a ``kind``, ``start`` and ``end``."""
    rng = random.Random(seed)
    rows_json = json.dumps([_random_sentence(rng) for _ in range(count)])
    schema = "array<struct<text string, spans array<struct<kind string, start int, end int>>>>"
    return spark.range(0, 1, 1, 1).select(inline(from_json(lit(rows_json), schema)))


def _random_sentence(rng: random.Random) -> dict:
    text, spans = _random_words(rng), []
    for _ in range(rng.choice([1, 1, 2])):
        keyword, value, kind = _random_item(rng)
        if keyword:
            text += rng.choice([keyword, keyword.title()]) + rng.choice(
                [" ", ": ", f" {_random_word(rng)} ", f" {_random_word(rng)}: "]
            )
        if kind is not None:
            spans.append(
                {
                    "kind": PII_KINDS[kind],
                    "start": len(text),
                    "end": len(text) + len(value),
                }
            )
        text += value + rng.choice([" ", " ", ", ", ". ", "\n"]) + _random_words(rng)
    return {"text": text.rstrip(), "spans": spans}


def _random_item(rng: random.Random) -> tuple[str | None, str, int | None]:
    """Return an optional leading keyword, a value, and its PII kind (``None`` if it is not PII in that context)."""
    kind = rng.randrange(len(PII_KINDS))
    draw = rng.random()
    value = _fill_template(rng, rng.choice(_PII_TEMPLATES[kind]))
    value = _with_check_digit(value) if kind == CARD else value
    if draw < 0.45:
        return rng.choice([None, rng.choice(CONTEXT_KEYWORDS[kind])]), value, kind
    if draw < 0.5:
        return (
            rng.choice(CONTEXT_KEYWORDS[PHONE]),
            _fill_template(rng, rng.choice(_AMBIGUOUS_TEMPLATES)),
            PHONE,
        )
    if draw < 0.6 and set(value) <= set(string.digits + " .-"):
        return rng.choice(NEGATIVE_KEYWORDS), value, None
    return (
        rng.choice([None, None, rng.choice(NEGATIVE_KEYWORDS)]),
        _fill_template(
            rng, rng.choice(_AMBIGUOUS_TEMPLATES + _HARD_NEGATIVE_TEMPLATES)
        ),
        None,
    )


def _fill_template(rng: random.Random, template: str) -> str:
    choices = {
        "#": string.digits,
        "N": string.digits[2:],
        "H": string.hexdigits[:16],
        "O": range(256),
        "T": ["com", "org", "net", "de", "fr", "es", "io"],
    }
    return "".join(
        _random_word(rng) if char == "W" else str(rng.choice(choices.get(char, char)))
        for char in template
    )


def _with_check_digit(number: str) -> str:
    digits = [
        int(character) for character in reversed(number[:-1]) if character.isdigit()
    ]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2])
    return number[:-1] + str(-total % 10)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))


def _random_words(rng: random.Random) -> str:
    return "".join(_random_word(rng) + " " for _ in range(rng.randrange(4)))
