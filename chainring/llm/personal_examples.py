"""Default synthetic training data for the PII tagger.

Real PII cannot be shipped with a library, so all values here are generated. Half of the examples
are hard negatives, such as dates, versions and headings, which keep the tagger from flagging
every number and capital letter. Add labelled lines from your own corpus for better recall.
"""

from __future__ import annotations

import re
from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chainring.llm.personal_patterns import is_card

# Templates are separated by |. Placeholders: # is a digit, % a number up to 255, ^ a hex digit, ~ a
# lowercase word, & a capitalised word and ` an uppercase word. Each PII kind maps to a pair of
# (value templates, prefix templates).
_PII_TEMPLATES = {
    "email": (
        "~@~.com|~.~@~.org|~##@~.~.net|~.##@~#.~.com|~ [at] ~ [dot] com|~(at)~(dot)org",
        "||write to |email: |mail |contact ",
    ),
    "ip": ("%.%.%.%|^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^", "||from |host |ip "),
    "card": (
        "#### #### #### ####|####-####-####-####|################",
        "card |card no. |visa ",
    ),
    "phone": (
        "+# (###) ###-####|+## ### #######|(###) ###-####|###-###-####|###.###.####|0## #### ####",
        "||call |phone: |tel. |fax |call me on ",
    ),
    "name": (
        "& &|& &|&|& &-&",
        "Mr |Mr. |Mrs. |Ms |Ms. |Dr. |Dr |Prof. |Dear |my name is |Name: |signed by |Herr |Frau "
        "|Monsieur |Madame |Señor |Señora ",
    ),
    "address": (
        "## & Street|### & Road|#### & Avenue|# & Lane|### & & Drive|## & St|#### & Blvd",
        "|lives at |address: |ship to |at ",
    ),
    "ssn": ("###-##-####", "|SSN |ssn: |social security number "),
}
_HARD_NEGATIVE_TEMPLATES = (
    "& &|& & &|&, &|&. & &|the & & &|is &|by & &|&: &|`|` `|` `-` #.#|`!! `!!|&-&|~-~|~'s|(~)"
    "|#|##|###|####|in ####|####-##-##|##/##/####|##.##.####|##:##|##:##:##|#.#|#.#.#|version #"
    "|$#,###.##|## ~|### ~ ~|#### & &|## & ####|page ##|###-###|order ########|id ################"
    '|ISBN ###-#-##-######-#|~ = "^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^"|"~"|~_~|~.~()|www.~.com|@~'
    "|https://~.org/~/###|~*** ~$$$|~ / ~|[~]|~ at ~|call ~|name ~|dear ~|the street|card ~"
    "|How To & At The &|St & &|& & & & & & & &"
)
# These look like an honorific followed by a name, so only the honorific itself distinguishes them.
_NAME_NEGATIVE_TEMPLATES = "&. &|&. & ~|~. &. &|&. & &|& &|&: &|~ is &"
_FILLER_TEMPLATES = "~|~|~|~|~|~,|~. &|the|of|and|to|in|is|at|on|by|from|de|la|der|und"
# Some negatives simulate keyword stuffing: repeating a cue word must not be enough to yield a span.
_STUFFING = "~|~.|~,|~.~|to|at|by|is|on|st|road|name|dear"
_STUFFED_SHARE = 0.1
_TRAILING_PUNCTUATION = "||||.|,|!|;|)|!!|***"


def _fill_template(template: str, rng: Random) -> str:
    def random_word() -> str:
        return "".join(rng.choices(ascii_lowercase + "é", k=rng.randint(1, 9)))

    generators = {
        "#": lambda: str(rng.randrange(10)),
        "%": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "^": lambda: f"{rng.randrange(16):x}",
        "~": random_word,
        "&": lambda: rng.choice(ascii_lowercase).upper() + random_word(),
        "`": lambda: random_word().upper(),
    }
    return re.sub("[#%^~&`]", lambda match: generators[match[0]](), template)


def _generate_example(kind: str | None, rng: Random) -> dict:
    def sample_text(templates: str) -> str:
        return _fill_template(rng.choice(templates.split("|")), rng)

    def sample_padding() -> list[str]:
        sources = rng.choices(
            [_FILLER_TEMPLATES, _HARD_NEGATIVE_TEMPLATES], [2, 1], k=rng.randrange(5)
        )
        return list(map(sample_text, sources))

    if kind is None and rng.random() < _STUFFED_SHARE:
        return {
            "text": " ".join([sample_text(_STUFFING).title()] * rng.randint(4, 24)),
            "spans": [],
        }
    if kind is None:
        negative = sample_text(
            rng.choice(
                [
                    _HARD_NEGATIVE_TEMPLATES,
                    _HARD_NEGATIVE_TEMPLATES,
                    _NAME_NEGATIVE_TEMPLATES,
                ]
            )
        )
        words = [
            *sample_padding(),
            negative + sample_text(_TRAILING_PUNCTUATION),
            *sample_padding(),
        ]
        return {"text": " ".join(words), "spans": []}
    value_templates, prefix_templates = _PII_TEMPLATES[kind]
    prefix = " ".join([*sample_padding(), sample_text(prefix_templates)])
    value = sample_text(value_templates)
    while kind == "card" and not is_card(value):
        value = sample_text(value_templates)
    span = {"kind": kind, "start": len(prefix), "end": len(prefix + value)}
    return {
        "text": " ".join(
            [prefix + value + sample_text(_TRAILING_PUNCTUATION), *sample_padding()]
        ),
        "spans": [span],
    }


def generate_synthetic_examples(
    spark: SparkSession, per_kind: int = 200, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ``spans`` rows: ``per_kind`` per PII kind, and as many negatives."""
    rng = Random(seed)
    kinds = [*_PII_TEMPLATES, *[None] * len(_PII_TEMPLATES)] * per_kind
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(kind, rng) for kind in kinds])
    )
