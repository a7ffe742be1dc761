"""Generate training data for an unlabelled corpus by injecting synthetic PII and hard negatives into its text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylens.functions.draws import uniform
from assaylens.llm.pii_patterns import (
    CUES,
    NEGATIVE_CUES,
    iban_remainder,
    luhn_remainder,
)
from assaylens.llm.spans import CONTEXT_BEFORE
from assaylens.llm.texts import sanitised_text

# Templates for each PII kind; the None key holds non-PII numbers and names. Placeholders: # is a digit,
# % a hexadecimal digit, _ a letter, ? a Luhn check digit and == the IBAN check digits.
_FORMATS = {
    "email": (
        "____.____@______.com",
        "_____##@____.___.org",
        "_____ [at] ______ [dot] org",
        "_____(at)______.net",
        "____.___ at ______ dot com",
        "___ at _______ dot __",
        "______[at]____[.]__",
    ),
    "ip": (
        "1##.1##.##.##",
        "##.1##.1##.#",
        "1##[.]##[.]1##[.]##",
        "1## dot ## dot # dot 1##",
        "fe80::%%%%:%%%",
        "2001:%%%::%%%%",
        "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2%%%:%%%:%%%%::%%%%:%%%:%%%%",
    ),
    "card": (
        "4### #### #### ###?",
        "5###-####-####-###?",
        "4###.####.####.###?",
        "4##############?",
        "37## ###### ####?",
    ),
    "phone": (
        "(4##) ###-####",
        "2##-###-####",
        "6##.###.####",
        "7## ### ####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0#### ######",
        "+## ### ### ###",
        "+1 (3##) ###-####",
    ),
    "national_id": ("1##-##-####", "4##-##-####"),
    "iban": (
        "DE== #### #### #### #### ##",
        "FR==#######################",
        "GB== BANK #### #### #### ##",
    ),
    None: (
        "20##-0#-1#",
        "1#.0#.20##",
        "20##-0#-1# 1#:3#",
        "19##-20##",
        "# ### ###",
        "#.###.###",
        "##.7##.###.###",
        "978-#-###-#####-#",
        "19## 19## 20## 20##",
        "#.########",
        "1#:3#:4#",
        "%%:%%:%%:%%:%%:%%",
        "#####-####",
        "#######",
        "#########",
        "##########",
        "#############",
        "1###############",
        "# ## ## ## ##",
        "(look at ______.com)",
        "______@#.#.##",
        "AB##CDEF########",
        "add::face",
    ),
}
# Ambiguous templates that can only be labelled as a PII kind, or as non-PII, when preceded by a matching cue.
_CUED_FORMATS = {
    "card": ("4### #### #### ####", "5###############"),
    "phone": ("##########", "###-####", "### ## ## ##"),
    "national_id": ("2########", "3## ## ####"),
    None: (
        "#.#.#.#",
        "#.##.#.###",
        "2##-###-####",
        "1##-##-####",
        "####-####-####-####",
        "################",
    ),
}
_PLACEHOLDERS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "_": "abcdefghijklmnopqrstuvwxyz",
}
_CUE_SEPARATORS = (" ", ": ", " is ", " number ", " no. ")
# Text appended to a value: usually a separator before more prose, occasionally a number such as an expiry date.
_SUFFIXES = (" ", " ", " ", ". ", ", ", "\n", " 12/27 ")
_SNIPPET_COUNT = 200


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text`` with their ground-truth PII ``spans`` (``kind``, ``start``, ``end``).

    Each text is one synthetic value, often preceded by a cue, between two short snippets from ``docs``.
    """
    formats = [
        (
            kind or "",
            template,
            "cued" if format_map is _CUED_FORMATS else "",
            *(CUES[kind] if kind else NEGATIVE_CUES),
        )
        for format_map in (_FORMATS, _CUED_FORMATS)
        for kind, templates in format_map.items()
        for template in templates
    ]

    def choose(choices: Column, salt: str, *keys: Column) -> Column:
        return choices[
            F.floor(uniform(seed, salt, "id", *keys) * F.size(choices)).cast("int")
        ]

    def fill_placeholder(character: Column, position: Column) -> Column:
        alphabets = F.create_map(
            *[F.lit(part) for entry in _PLACEHOLDERS.items() for part in entry]
        )
        return F.coalesce(
            choose(F.split(alphabets[character], ""), "character", position), character
        )

    sampled_format = F.split(
        choose(F.lit(["|".join(entry) for entry in formats]), "format"), r"\|"
    )
    entry = F.col("entry")
    raw_value = F.col("draft")
    snippets = F.split(F.lit("|".join(_sample_snippets(docs))), r"\|")
    luhn_digit = ((10 - luhn_remainder(F.translate(raw_value, "?", "0"))) % 10).cast(
        "string"
    )
    iban_digits = F.lpad(
        (98 - iban_remainder(F.translate(raw_value, "=", "0"))).cast("string"), 2, "0"
    )
    cue = F.concat(
        choose(F.slice(entry, 4, F.size(entry)), "cue"),
        choose(F.lit(list(_CUE_SEPARATORS)), "link"),
    )
    cue = F.when(
        (entry[2] == "cued") | (uniform(seed, "cued", "id") < 0.5), cue
    ).otherwise("")
    parts_df = (
        docs.sparkSession.range(n_examples)
        .withColumn("entry", sampled_format)
        .withColumn(
            "draft",
            F.array_join(F.transform(F.split(entry[1], ""), fill_placeholder), ""),
        )
        .select(
            entry[0].alias("kind"),
            F.concat(choose(snippets, "lead"), F.lit(" "), cue).alias("lead"),
            F.replace(
                F.replace(raw_value, F.lit("?"), luhn_digit), F.lit("=="), iban_digits
            ).alias("value"),
            F.concat(
                choose(F.lit(list(_SUFFIXES)), "ending"), choose(snippets, "tail")
            ).alias("tail"),
        )
    )
    value_span = F.struct(
        "kind",
        F.length("lead").alias("start"),
        F.length(F.concat("lead", "value")).alias("end"),
    )
    spans = F.filter(F.array(value_span), lambda span: span.kind != "")
    return parts_df.select(
        F.concat("lead", "value", "tail").alias("text"), spans.alias("spans")
    )


def _sample_snippets(docs: DataFrame) -> list[str]:
    """Sample up to ``_SNIPPET_COUNT`` document endings, keeping only words so they contain no supported kind of PII."""
    snippet = F.regexp_replace(
        F.right(sanitised_text(), F.lit(CONTEXT_BEFORE)), r"\P{L}+", " "
    )
    snippets_df = (
        docs.select(snippet.alias("snippet"))
        .orderBy(F.xxhash64("snippet"))
        .limit(_SNIPPET_COUNT)
    )
    return [row.snippet for row in snippets_df.collect()]
