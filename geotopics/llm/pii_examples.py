"""Generate PII training data for an unannotated corpus by injecting synthetic values into excerpts of it.

PII values are labelled with their spans. Hard negatives, such as dates, versions and checksums, are unlabelled.
All values are randomly generated rather than taken from real people.
"""

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, lit, regexp_replace, substring
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from geotopics.llm.columns import row_key, text_or_empty, uniform, with_struct_fields
from geotopics.llm.pii_spans import (
    CUES,
    HARMLESS_CUES,
    KINDS,
    iban_remainder,
    luhn_remainder,
)
from geotopics.llm.training import bottom_k_sample

# The character set for each template placeholder. Any other character is a literal.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
    "?": string.ascii_lowercase,
    "&": string.ascii_uppercase,
}
# Formats that are PII regardless of context.
_PII_TEMPLATES = {
    "email": (
        "?????.????@??????.com",
        "????##@mail.?????.org",
        "????é?@???ü??.de",
        "?????? [at] ????? [dot] net",
        "????.???(at)???????.fr",
        "????? at ?????? dot com",
        "???_??? @ ?????.es",
        "???? at ???????(dot)com",
    ),
    "ip": (
        "%#.1##.##.#",
        "1##.##.1##.1##",
        "2~~~:~~~:~~~~::~~~~:~~",
        "2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
    ),
    "card": (
        "4###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "5###.####.####.####",
        "37#############",
        "34## ###### #####",
        "36## ###### ####",
    ),
    "phone": (
        "+1 (%##) %##-####",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-%##-%##-####",
        "+%##########",
        "+44 %# #### ####",
        "+33 % ## ## ## ##",
        "0% ## ## ## ##",
        "0%# %######",
        "0%##/%#####",
        "+34 %## ### ###",
    ),
    "national_id": ("1##-%#-%###", "4##-%#-%###", "5## %# %###"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "ES00####################",
        "FR00 #### #### #### #### #### ###",
    ),
    "secret": ("AKIA" + "^" * 16, "???_" + "*" * 36, "??-" + "*" * 32),
}
# Formats that are PII only when preceded by a cue word for their kind.
_AMBIGUOUS_TEMPLATES = {
    "email": (
        "???? at ???????.com",
        "????????? at ???.??????.org",
        "????? at ?????.??",
    ),
    "phone": ("%#########", "%##-####", "%## ### ###"),
    "national_id": ("%########",),
    "secret": ("~" * 18, "~" * 32, "~" * 40, "~" * 64, "*" * 12, "??????##!"),
}
_NON_PII_TEMPLATES = (
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "19##-20##",
    "1#:3#:0#",
    "20##-0%-1# 1#:4#",
    "#.#.##.%###",
    "%##.%##.%##.%##",
    "% ### ###.##",
    "%.###.###",
    "0.########",
    "##.###### ##.######",
    "978-#-###-#####-#",
    "## ### # ## #### ##",
    "19## 19## 20## 20##",
    "%###########",
    "%###############",
    "%### #### #### ####",
    "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
    "^^## #### #### ####",
    "????_??????_???_?????",
    "?????-????-???????-##",
    "????????",
    "?????.html",
    "https://??????.com/????/####",
    "&" * 16,
    "&" * 20,
    "&" * 27,
    "&&&&_&&&&&&_&&&&&&&",
    "&?????&??????&????",
    "&???????-&?????????",
)

_ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind string, start long, end long>>"
)
_EXCERPT_CHARS = 160
_POSSIBLE_PII_PATTERN = r"\S*[0-9@]\S*"


def generate_synthetic_examples(
    docs: DataFrame,
    *,
    count: int = 8000,
    max_rows: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Generate `count` annotated examples (`text`, `spans`) from short excerpts of at most `max_rows` documents.

    Words containing a digit or an @ are removed from the excerpts, since they may be unlabelled PII.
    If `docs` is empty, the values are generated without a surrounding excerpt.
    """
    key = row_key(id_col, text_col)
    text = text_or_empty(text_col)
    start = 1 + (uniform(key, lit("start")) * length(text)).cast("int")
    candidates = docs.select(
        uniform(key).alias("draw"),
        substring(text, start, lit(_EXCERPT_CHARS)).alias("excerpt"),
    )
    sample, _ = bottom_k_sample(candidates, max_rows, docs.count())
    excerpts = [
        row[0]
        for row in sample.select(
            regexp_replace("excerpt", _POSSIBLE_PII_PATTERN, "")
        ).collect()
    ] or [""]

    schema = StructType.fromDDL(_ANNOTATED_SCHEMA)
    generate_udf = arrow_udf(
        lambda seeds: _generate_example_batch(seeds, excerpts, to_arrow_type(schema)),
        schema,
    )
    return with_struct_fields(docs.sparkSession.range(count), generate_udf("id")).drop(
        "id"
    )


def _generate_example_batch(
    seeds: pa.Array, excerpts: list[str], arrow_type: pa.DataType
) -> pa.Array:
    return pa.array(
        [_generate_example(Random(seed), excerpts) for seed in seeds.to_pylist()],
        arrow_type,
    )


def _generate_example(rng: Random, excerpts: list[str]) -> dict:
    """Insert one or two adjacent synthetic values at a random word boundary in an excerpt."""
    words = rng.choice(excerpts).split()
    insert_idx = rng.randint(0, len(words))
    text, spans = " ".join(words[:insert_idx]), []
    for _ in range(rng.choice([1, 1, 1, 2])):
        kind, prefix, value = (
            _generate_pii_value(rng)
            if rng.random() < 0.5
            else _generate_non_pii_value(rng)
        )
        if rng.random() < 0.05:
            prefix, value = prefix.upper(), value.upper()
        text += rng.choice("   \n") + prefix
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + (
            '"' if prefix.endswith('"') else rng.choice(["", "", "", ",", "."])
        )
    return {"text": " ".join([text, *words[insert_idx:]]), "spans": spans}


def _generate_pii_value(rng: Random) -> tuple[str, str, str]:
    kind = rng.choice([*KINDS, "phone", "secret"])
    template = rng.choice(_PII_TEMPLATES[kind] + _AMBIGUOUS_TEMPLATES.get(kind, ()))
    value = _fill_template(rng, template)
    while kind == "card" and luhn_remainder("".join(filter(str.isdigit, value))):
        value = _fill_template(rng, template)
    if kind == "iban":
        value = (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
        )
    use_cue = template not in _PII_TEMPLATES[kind] or rng.random() < 0.4
    return kind, _generate_cue_prefix(rng, CUES[kind]) if use_cue else "", value


def _generate_non_pii_value(rng: Random) -> tuple[None, str, str]:
    template = rng.choice(sum(_AMBIGUOUS_TEMPLATES.values(), _NON_PII_TEMPLATES))
    value = _fill_template(rng, template)
    while template.count("#") == 15 and not luhn_remainder(
        "".join(filter(str.isdigit, value))
    ):
        value = _fill_template(rng, template)
    prefixes = [
        "",
        _generate_cue_prefix(rng, HARMLESS_CUES),
        _generate_cue_prefix(rng, [_fill_template(rng, "?????")]),
    ]
    return None, rng.choice(prefixes), value


def _fill_template(rng: Random, template: str) -> str:
    return "".join(
        rng.choice(_PLACEHOLDER_CHARSETS.get(char, char)) for char in template
    )


def _generate_cue_prefix(rng: Random, cues: list[str]) -> str:
    return rng.choice(cues) + rng.choice([" ", ": ", "=", ' = "', " is "])
