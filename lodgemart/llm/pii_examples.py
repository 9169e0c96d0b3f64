"""Synthetic annotated sentences for training a PII detector when no real examples are available.

Values are generated by filling templates with characters chosen by a seeded hash. Similar-looking
non-PII values serve as hard negatives, so the model has to use both format and context.
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    pmod,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

# The alphabet sampled for each template placeholder. All other characters are literals.
_PLACEHOLDERS = {
    "#": digits,
    "!": "23456789",
    "?": digits + "abcdef",
    "&": digits + "ABCDEF",
    "~": ascii_lowercase,
    "^": ascii_uppercase,
    "*": ascii_letters + digits,
}


class _TemplateGroup(NamedTuple):
    """Pipe-delimited value templates and lead-in phrases. ``kind`` is None for non-PII values."""

    kind: str | None
    forms: str
    leads: str


_TEMPLATE_GROUPS = (
    _TemplateGroup(
        "email",
        "~~~~~.~~~~ [at] ~~~~~~ [dot] com|~~~~##(at)~~~~~.org|~~é~~.~~ü~@~~~~.de|~~~ñ##@~~~.~~~.es",
        "||mail |write to |contact: ",
    ),
    _TemplateGroup(
        "ip",
        "2001:db8:????:???::????|fe80::????:???:????:????|2???:????:????:?:????:???:????:????",
        "||from |client |address ",
    ),
    _TemplateGroup(
        "card",
        "################|#### #### #### ####|####-####-####-####|3##############",
        "|||card |Visa |account number: |Karte |carte |tarjeta ",
    ),
    _TemplateGroup(
        "phone",
        "(!##) !##-####|!##-!##-####|!##.!##.####|0## ### ## ##|0# ## ## ## ##|0### #######"
        "|0## #### ####|+1 (###) ###-####|+!# ## ### ## ##|+!###########",
        "|||call |phone: |Tel. |fax |mobile |reach me on ",
    ),
    _TemplateGroup(
        "phone",
        "!##-####|!#########|0#########|!## ### ###",
        "call |phone: |Tel. |mobile ",
    ),
    _TemplateGroup(
        "national_id", "###-##-####", "||SSN |social security number |tax id: "
    ),
    _TemplateGroup(
        "national_id",
        "#########|### ## ####",
        "SSN |ssn: |social security no. |passport ",
    ),
    _TemplateGroup(
        "iban",
        "DE## #### #### #### #### ##|CH## #### #### #### #### #|GB##^^^^##############"
        "|FR#########################|NL## ^^^^ #### #### ##",
        "||IBAN |account |Konto: ",
    ),
    _TemplateGroup(
        "secret",
        f"{'?' * 32}|{'?' * 40}|{'&' * 40}|{'?' * 64}|#{'*' * 23}|{'*' * 20}#{'*' * 22}=",
        'token = "|API_KEY=|secret: |password=|Bearer |"auth": "|ACCESS_TOKEN = "|key ',
    ),
    _TemplateGroup(
        "secret",
        f"~~~_#{'*' * 35}|~~-#{'*' * 39}|^^^^#^^^^#^^^#^^^^^^|~~_~~~~_#{'*' * 23}",
        "||key |token: ",
    ),
    _TemplateGroup(
        None,
        "20##-0!-1#|1#.0!.20##|0!/1#/19##|19##-20##|19## 19## 20##|20##-0!-1# 1#:3#:0#|0#:2#:4#",
        "|||on |since |from |updated: ",
    ),
    _TemplateGroup(
        None,
        "!#####|!######|!#######|!# ### ###|!.###.###|!## ### ###|##.######|#.##########"
        "|## ## ##|###-###|#.##############",
        "||||about |total |price: |$|€ ",
    ),
    _TemplateGroup(
        None,
        "################|############|!#########|#########|###-#######-#######|!##-!##-####"
        "|^^##########",
        "order |invoice |tracking number |parcel |serial no. |SKU |item #|ticket ",
    ),
    _TemplateGroup(
        None,
        "978-#-####-####-#|978##########|1#########|1############",
        "||ISBN |time: ",
    ),
    _TemplateGroup(
        None, "#.#.!###.##|1#.#.1####.!###|!##.!###.#.##", "||version |build |v"
    ),
    _TemplateGroup(
        None,
        f"{'?' * 32}|{'?' * 40}|{'&' * 40}|{'?' * 64}|????????-????-4???-a???-????????????",
        '||commit |sha256: |md5 |checksum = "|uuid |digest ',
    ),
    _TemplateGroup(
        None,
        "~~~~~-~~~-~~~~~~-~~~~~-20##|org/~~~~/20##/~~~~~~~~-~~~~|~~~~~~_~~~~~~~_~~~~_v#"
        "|^~~~~^~~~~~^~~~~~~^~~~##|~~~~~~~~~~~~~~~~~~~~~#",
        "||see |file |www.example.",
    ),
)
_SENTENCE_PREFIXES = (
    "|Hello, |As noted before, |Das ist |Voici la suite.\n|y la |It was the |Details:\n"
)
_SENTENCE_SUFFIXES = (
    '|.|, thanks.| and so on|" was given.|\nNext line| und mehr|!| pour la suite|)'
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4_000, seed: int = 0
) -> DataFrame:
    """Return ``count`` synthetic sentences as ``text``, each annotated with its PII ``spans``."""

    def sample_element(choices: Column, salt: Column) -> Column:
        return choices[pmod(xxhash64(lit(seed), "id", salt), size(choices))]

    def sample_delimited(choices: Column, salt: str) -> Column:
        return sample_element(split(choices, r"\|"), lit(salt))

    def get_group_field(field: str) -> Column:
        return lit([getattr(group, field) for group in _TEMPLATE_GROUPS])[
            col("id") % len(_TEMPLATE_GROUPS)
        ]

    def fill_placeholder(character: Column, index: Column) -> Column:
        alphabets = map_from_arrays(
            lit([*_PLACEHOLDERS]), lit([*_PLACEHOLDERS.values()])
        )
        alphabet = coalesce(try_element_at(alphabets, character), character)
        return sample_element(split(alphabet, ""), index)

    template_chars = split(sample_delimited(get_group_field("forms"), "form"), "")
    prefix = concat(
        sample_delimited(lit(_SENTENCE_PREFIXES), "opening"),
        sample_delimited(get_group_field("leads"), "lead"),
    )
    parts = struct(
        get_group_field("kind").alias("kind"),
        prefix.alias("lead"),
        array_join(transform(template_chars, fill_placeholder), "").alias("value"),
        sample_delimited(lit(_SENTENCE_SUFFIXES), "closing").alias("closing"),
    )
    start = length("lead")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    sentences = spark.range(count).select(inline(array(parts)))
    return sentences.select(
        concat("lead", "value", "closing").alias("text"),
        array_compact(array(when(isnotnull("kind"), span))).alias("spans"),
    )
