"""Generate synthetic training data for the PII model when no hand-labelled spans exist.

Synthetic PII values and similar non-PII strings (hard negatives) are injected into copies of corpus
passages, so the model trains on realistic context without real PII being labelled or stored.
"""

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, substring, xxhash64

from fareledger.llm.corpus import sample_by_hash, valid_utf8_text
from fareledger.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PREFILTER_PATTERN,
    iban_remainder,
    passes_luhn,
)
from fareledger.llm.tasks import Columns, map_slices

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Template placeholders: # is a digit, % a hexadecimal digit, ^ an uppercase letter, * any letter or
# digit, ~ a lowercase word, and $ a capitalized word.
_DATE_TEMPLATES = ("19##-0#-1#", "1#/0#/19##", "2#.0#.20##", "#/#/19##")
_NINE_DIGIT_TEMPLATES = ("#########", "### ## ####")
_DIGEST_TEMPLATES = ("%" * 32, "%" * 40, "%" * 64, "*" * 24, "*" * 32)
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~.~ [at] ~ [dot] com",
        "~(at)~.org",
        "~## @ ~.net",
        "~ at ~ dot com",
        "é~.#@~.~.fr",
    ),
    "ip": ("2001:db8" + ":%%%%" * 6, "2001:db8::%%%%:%%%", "fe80::%%%:%%%%:%%%%:%%%%"),
    "card": (
        "4###.####.####.####",
        "5### #### #### ####",
        "4" + "#" * 15,
        "37" + "#" * 13,
    ),
    "phone": (
        *("(###) ###-####", "###-###-####", "###.###.####", "+1 (###) ###-####"),
        *("0## #### ####", "0###/#######", "0# ## ## ## ##", "+44 ## #### ####"),
    ),
    "iban": ("DE00" + " ####" * 4 + " ##", "GB00^^^^" + "#" * 14, "ES00" + "#" * 20),
    "national_id": ("###-##-####",),
    "secret": ("AKIA^^^^#^^^^^#^^^^^", "ghp_#" + "*" * 35, "sk-#" + "*" * 40),
    "address": ("### $ Street", "## $ $ Road", "#### $ Ave"),
}
_CONTEXT_DEPENDENT_TEMPLATES = {
    "national_id": _NINE_DIGIT_TEMPLATES,
    "birth_date": _DATE_TEMPLATES,
    "secret": (*_DIGEST_TEMPLATES, "$##!", "*" * 10, "~#~"),
}
_NON_PII_TEMPLATES = (
    *_DATE_TEMPLATES,
    *_NINE_DIGIT_TEMPLATES,
    *_DIGEST_TEMPLATES,
    *("#" * 13, "#" * 16, "4" + "#" * 15, "#### #### #### ####", "^^##" + "#" * 12),
    *(
        "1#:##:##",
        "## ### ###",
        "###.###.###",
        "19## 19## 20##",
        "~: ~~",
        "~ = ~_~",
        "~: ######",
    ),
    *("https://~.org/~", "~-~-~-~-##", '~ = "~~"'),
)
_NAME_PREFIXES = ("Mr. ", "Mrs. ", "Dr. ", "Frau ", "Dear ", "my name is ")
_SEPARATORS = (" ", ": ", "=", " is ", ' = "', ": '")
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
_CONTEXT_WORDS = 6
_PASSAGE_CHARACTERS = 600


def _fill_template(template: str, rng: Random) -> str:
    def expand(symbol: str) -> str:
        if symbol in "~$":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
            return word.title() if symbol == "$" else word
        return rng.choice(_PLACEHOLDER_ALPHABETS.get(symbol, symbol))

    return "".join(map(expand, template))


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        payload = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            digit for digit in string.digits if passes_luhn(payload + digit)
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value


def _generate_value(rng: Random) -> tuple[str | None, str, str]:
    """Return a synthetic (kind, context prefix, value), where kind is None for non-PII."""
    draw = rng.random()
    if draw < 0.04:
        return "name", rng.choice(_NAME_PREFIXES), _fill_template("$ $", rng)
    if draw < 0.55:
        templates = (
            _UNAMBIGUOUS_TEMPLATES if draw < 0.4 else _CONTEXT_DEPENDENT_TEMPLATES
        )
        kind = rng.choice(list(templates))
        template = rng.choice(templates[kind])
        use_keyword = draw >= 0.4 or rng.random() < 0.4
    else:
        kind = None
        template = rng.choice(_NON_PII_TEMPLATES)
        use_keyword = rng.random() < 0.3
    keywords = CONTEXT_KEYWORDS.get(kind or "harmless")
    prefix = (
        rng.choice(keywords) + rng.choice(_SEPARATORS)
        if use_keyword and keywords
        else ""
    )
    value = _with_check_digits(kind, _fill_template(template, rng))
    return (
        kind,
        prefix,
        (
            value.upper()
            if template in _DIGEST_TEMPLATES and rng.random() < 0.2
            else value
        ),
    )


def inject_synthetic_value(
    passage: str, rng: Random
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return a passage excerpt with one synthetic value inserted, and its span if it is PII."""
    words = passage.split()
    position = rng.randint(0, len(words))
    kind, prefix, value = _generate_value(rng)
    left_context = " ".join(
        [*words[max(position - _CONTEXT_WORDS, 0) : position], prefix]
    )
    closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
    text = " ".join(
        [
            left_context + value + closing_quote,
            *words[position : position + _CONTEXT_WORDS],
        ]
    )
    return text, (
        [(kind, len(left_context), len(left_context) + len(value))] if kind else []
    )


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 12_000, max_passages: int = 1_000, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text`` and ``spans`` from up to ``max_passages`` passages.

    Passages are sampled by a hash of ``doc_id``, and those that might contain PII are dropped. If
    none remain, the values are generated without surrounding text.
    """
    passage = substring(valid_utf8_text(), 1, _PASSAGE_CHARACTERS).alias("text")
    sample = sample_by_hash(
        docs.select("doc_id", passage), xxhash64("doc_id"), max_passages
    )
    passages = sorted(
        row.text
        for row in sample.filter(~col("text").rlike(PREFILTER_PATTERN)).collect()
    )

    def generate_batch(batch: pa.RecordBatch) -> Columns:
        rngs = [Random(row_seed) for row_seed in batch["name"].to_pylist()]
        examples = [
            inject_synthetic_value(rng.choice(passages or [""]), rng) for rng in rngs
        ]
        return dict(zip(("text", "spans"), zip(*examples, strict=True), strict=True))

    seed_column = concat(lit(f"{seed}/"), "id").alias("name")
    row_seeds = docs.sparkSession.range(n_examples).select(seed_column)
    return map_slices(
        row_seeds, generate_batch, f"text string, spans {SPANS_TYPE}", "name"
    )
