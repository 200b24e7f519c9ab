"""Synthetic annotated sentences for training the :mod:`loadshape.llm.pii` model when no real data is available.

Each sentence contains one PII or lookalike value, preceded by a PII keyword, a non-PII keyword, or neither.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Context keywords for each kind of PII, in English, French, German and Spanish.
PII_KEYWORDS = {
    "email": ("email", "e-mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "host", "client", "logged in from"),
    "card": ("card", "visa", "mastercard", "amex", "carte", "karte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "téléphone",
        "telefon",
        "teléfono",
    ),
    "iban": ("iban", "account", "compte", "konto", "cuenta"),
    "national_id": ("ssn", "social security", "passport", "tax id"),
    "birth_date": ("born", "date of birth", "dob", "né le", "geboren", "nacido"),
    "secret": ("token", "secret", "password", "key", "bearer", "passwort", "clave"),
    "address": (
        "address",
        "lives at",
        "deliver to",
        "adresse",
        "anschrift",
        "dirección",
    ),
}
# Context keywords indicating that the following number or code is not PII.
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "sku",
    "version",
    "build",
    "commit",
    "checksum",
    "total",
    "published",
    "commande",
    "rechnung",
    "pedido",
)

# Each placeholder in a format is replaced with a random character from its alphabet.
PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": string.digits[2:],
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "~": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
}
# Formats that are PII unless preceded by a non-PII keyword.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "????? [at] ?????? [dot] com",
        "???.?????(at)?????.org",
        "?????? at ????? dot net",
        "??é??@??ü???.de",
    ),
    "ip": (
        "2001:~~~:~~~~:~~~~:~~~~:~~~~:~~~:~~~~",
        "fe80::~~~~:~~~:~~~~:~~~~",
        "2a0#:~~~~::~~",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0## #### ####",
        "0% ## ## ## ##",
        "0### #######",
    ),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "FR## #### #### #### #### #### ###",
    ),
    "national_id": ("###-##-####",),
    "secret": ("AKIA^^#^^^^^#^^^^^^^", "ghp_#" + 35 * "*", "sk-#" + 31 * "*"),
    "address": (
        "%## ^???? Street",
        "% ^??? ^?????? Rd",
        "%# rue de la ^???",
        "Calle ^????, %",
        "^?????weg %#",
    ),
}
# Formats that are PII only when preceded by a PII keyword.
AMBIGUOUS_FORMATS = {
    "card": ("4############", "3##############"),
    "phone": ("%#########", "%## ### ###", "%##-####"),
    "national_id": ("#########",),
    "birth_date": ("19##-0%-1#", "200#-0%-2#", "1#/0%/19##", "2#.0%.200#", "%/1#/19##"),
    "secret": (
        "#" + 31 * "~",
        "#" + 39 * "~",
        "#" + 63 * "~",
        "#" + 23 * "*",
        "#" + 42 * "*" + "=",
    ),
}
# Formats that are never PII: amounts, years, ISBNs, times, coordinates, identifiers and URL slugs.
NON_PII_FORMATS = (
    "% ### ###",
    "%#.###.###",
    "%######.## EUR",
    "%## ### ### km",
    "19##-20##",
    "19## 19## 20## 20##",
    "978-#-###-#####-#",
    "978##########",
    "1#:3#:2#",
    "%#.#######",
    "0.################",
    "~~~~~~~~-~~~~-4~~~-a~~~-~~~~~~~~~~~~",
    "?????-???-???????-20##-????",
    "????_??????_????????_v#",
)
_FORMAT_SCHEMA = "struct<shape: string, kind: string, cues: array<string>, needs: int>"
_KEYWORD_SEPARATORS = (" ", ": ", " = ", ' = "', " no. ", " is ", "=")
_SUFFIXES = (
    " ???? ??????.",
    ". ^???? ???",
    ", ??? ?????",
    '" ??????',
    "\n^????",
    "!! ????",
    "",
)


def generate_examples(spark: SparkSession, n_examples: int = 12_000) -> DataFrame:
    """Generate rows of ``text`` with labelled PII ``spans``. Every tenth row is uppercased."""
    formats = [
        F.struct(
            *map(F.lit, (template, kind, list(PII_KEYWORDS[kind]), min_support))
        ).cast(_FORMAT_SCHEMA)
        for min_support, templates_by_kind in enumerate(
            [UNAMBIGUOUS_FORMATS, AMBIGUOUS_FORMATS, {"phone": NON_PII_FORMATS}]
        )
        for kind, templates in templates_by_kind.items()
        for template in templates
    ]
    samples_df = spark.range(n_examples, numPartitions=4).withColumns(
        {
            "format": _choose_by_hash(F.array(*formats), "format"),
            "support": _choose_by_hash(F.lit([-1, 0, 0, 1]), "support"),
        }
    )
    keywords = F.when(F.col("support") > 0, F.col("format.cues")).when(
        F.col("support") < 0, F.lit(list(NON_PII_KEYWORDS))
    )
    keyword = F.coalesce(_choose_by_hash(keywords, "cue"), F.lit("??????"))
    prefix = F.concat(
        F.lit("^??? ????? "),
        keyword,
        _choose_by_hash(F.lit(list(_KEYWORD_SEPARATORS)), "link"),
    )
    text = _fill_template(
        F.concat(
            prefix, "format.shape", _choose_by_hash(F.lit(list(_SUFFIXES)), "ending")
        )
    )
    end = F.length(prefix) + F.length("format.shape")
    span = F.struct("format.kind", F.length(prefix).alias("start"), end.alias("end"))
    spans = F.when(F.col("support") >= F.col("format.needs"), F.array(span)).otherwise(
        F.array()
    )
    cased_text = F.when(F.col("id") % 10 == 0, F.upper(text)).otherwise(text)
    return samples_df.select(cased_text.alias("text"), spans.alias("spans"))


def _choose_by_hash(options: Column, salt: str) -> Column:
    return options[F.pmod(F.hash("id", F.lit(salt)), F.size(options))]


def _fill_template(template: Column) -> Column:
    alphabets = F.map_from_arrays(
        F.lit(list(PLACEHOLDER_ALPHABETS)), F.lit(list(PLACEHOLDER_ALPHABETS.values()))
    )

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabet = alphabets[char]
        return F.coalesce(
            F.substr(
                alphabet,
                F.pmod(F.hash("id", position), F.length(alphabet)) + 1,
                F.lit(1),
            ),
            char,
        )

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")
