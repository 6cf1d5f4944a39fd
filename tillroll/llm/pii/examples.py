"""Labelled sentences with synthetic PII and hard negatives, for training a detector without annotated data."""

import json
from collections.abc import Iterator, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    length,
    lit,
    pmod,
    replace,
    split,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.expressions import let, named_struct
from tillroll.llm.pii.candidates import extract_digits, luhn_remainder
from tillroll.llm.pii.features import PII_KEYWORDS, NON_PII_KEYWORDS, UNITS

# Each placeholder in a template is replaced with one of its choices. A trailing = becomes the Luhn check digit.
_PLACEHOLDERS = {
    "#": "0123456789",
    "!": "23456789",
    "~": "0123456789abcdef",
    "*": (
        "al",
        "kim",
        "info",
        "maria",
        "sample",
        "example",
        "mail-box",
        "postmaster",
        "user42",
    ),
}

# Templates that are PII unless the context indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "* [at] * [dot] com",
        "*.*(at)*.org",
        "* dot * at * dot net",
        "* at * dot de",
        "*ü@é*.fr",
        "* @ *.com",
    ),
    "ip": (
        "2001:db8::~~~~:~~",
        "fe80::~~~~:~~~~:~~~:#",
        "2001:db8:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
    ),
    "card": (
        "4### #### #### ###=",
        "5###.####.####.###=",
        "4##############=",
        "37##-######-####=",
    ),
    "phone": (
        "(!##) !##-####",
        "!##-!##-####",
        "!##.!##.####",
        "0! ## ## ## ##",
        "0!# #### ####",
        "+!# !## ####",
    ),
    "ssn": ("!##-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##NWBK##############",
        "ES######################",
    ),
}
# Templates that are PII only when the context indicates it.
_AMBIGUOUS_TEMPLATES = {
    "email": ("*@*",),
    "card": ("4### #### #### ####", "################", "####-####-####-####"),
    "phone": ("!#########", "!##-####", "0!#/#######", "!## ### ###", "0!#########"),
    "ssn": ("!########", "!## ## ####"),
}
# Hard negatives: dates, times, ranges, amounts, lists, codes, hardware or software addresses, and plain prose.
_NON_PII_TEMPLATES = (
    "20##-0!-1#",
    "1#.0!.19##",
    "0!/1#/20##",
    "20##-0!-1# 1#:##:##",
    "1#:##:##",
    "19##-20##",
    "! ### ###",
    "!#.###.###",
    "!.#######",
    "!#####.##",
    "!# !# !# !# !#",
    "978-#-###-#####-#",
    "!##.###.###.###",
    "!#.##.###.#",
    "AB##########",
    "~~:~~:~~:~~:~~:~#",
    "*@!.#.#",
    "* @ !#",
    "* at the dot on",
    "* at a dot in",
    "# # # # # # # # !#",
    "# # # # # # # # # # #",
)
_NEUTRAL_CONTEXTS = (
    ("", ""),
    ("They gave ", " to us."),
    ("It is ", "."),
    ("Details:\n", "\nMore"),
    ("See (", "), too."),
)


def _iter_templates() -> Iterator[tuple[str | None, str, tuple[str, str]]]:
    """Yield (kind, template, context) combinations, where kind is None for negative examples."""
    non_pii_contexts = [
        (f"The {keyword} number is ", ".") for keyword in NON_PII_KEYWORDS[::2]
    ]
    non_pii_contexts += [("About ", f" {unit}.") for unit in UNITS[::4]]
    non_pii_contexts += [("file_", ".txt"), ("/items/", "/view"), ("x", "y")]
    for kind, keywords in PII_KEYWORDS.items():
        pii_contexts = [
            (prefix, " today.")
            for keyword in keywords[:3]
            for prefix in (f"{keyword.title()}: ", f"My {keyword} is ")
        ]
        unambiguous = _UNAMBIGUOUS_TEMPLATES[kind]
        ambiguous = _AMBIGUOUS_TEMPLATES.get(kind, ())
        yield from product([kind], unambiguous, [*pii_contexts, *_NEUTRAL_CONTEXTS])
        yield from product([kind], ambiguous, pii_contexts)
        yield from product([None], ambiguous, [*_NEUTRAL_CONTEXTS, *non_pii_contexts])
        if kind in ("card", "phone", "ssn"):
            yield from product([None], unambiguous, non_pii_contexts)
    yield from product(
        [None], _NON_PII_TEMPLATES, [*_NEUTRAL_CONTEXTS, *non_pii_contexts[::2]]
    )
    yield from product(
        [None],
        _NON_PII_TEMPLATES[:6],
        [("Call us on ", "."), ("The card expired ", ".")],
    )


def _fill_template(template: Column, row_seed: Column) -> Column:
    def fill_placeholder(char: Column, index: Column) -> Column:
        def sample_choice(choices: Sequence[str]) -> Column:
            return lit(list(choices))[pmod(F.hash(row_seed, index), lit(len(choices)))]

        return coalesce(
            *(
                when(char == symbol, sample_choice(choices))
                for symbol, choices in _PLACEHOLDERS.items()
            ),
            char,
        )

    def fill_check_digit(value: Column) -> Column:
        check_digit = pmod(
            -luhn_remainder(concat(extract_digits(value), lit("0"))), lit(10)
        )
        return replace(value, lit("="), check_digit.cast("string"))

    return let(
        array_join(transform(split(template, ""), fill_placeholder), ""),
        fill_check_digit,
    )


def generate_synthetic_examples(
    spark: SparkSession, copies: int = 8, seed: int = 0
) -> DataFrame:
    """Generate `copies` random examples per template and context, as `text` and `spans` (`kind`, `start`, `end`)."""
    templates = [
        dict(kind=kind, form=template, before=prefix, after=suffix)
        for kind, template, (prefix, suffix) in _iter_templates()
    ]
    schema = "array<struct<kind: string, form: string, before: string, after: string>>"
    df = spark.range(copies).select(
        "id", inline(from_json(lit(json.dumps(templates)), schema))
    )
    df = df.withColumn(
        "value",
        _fill_template(
            col("form"), xxhash64(lit(seed), "id", "form", "before", "after")
        ),
    )
    start = length("before")
    span = when(
        col("kind").isNotNull(),
        named_struct(kind=col("kind"), start=start, end=start + length("value")),
    )
    text = concat("before", "value", "after")
    return df.select(text.alias("text"), array_compact(array(span)).alias("spans"))
