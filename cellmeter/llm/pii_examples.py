"""Synthetic training sentences for the PII model, for users without their own labelled data.

All values are randomly generated from format templates with these placeholders: `#` for a digit,
`%` for a hexadecimal digit, `~` for a lowercase letter, `^` for an uppercase letter, `*` for any
alphanumeric character, and `&` for a whole word.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm.columns import nested_literal

_EXAMPLES_SCHEMA = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
_NO_PREFIX = ("",)
_REFERENCE_PREFIXES = (
    "order ",
    "Invoice no. ",
    "tracking ",
    "serial ",
    "item #",
    "ticket ",
    "SKU: ",
)
_ASSIGNMENT_PREFIXES = ("Note: ", "width=", 'name = "', "x=", "value = ", '"title": "')
_SECRET_PREFIXES = (
    "password=",
    "Password: ",
    'token = "',
    "api_key=",
    '"secret": "',
    "key = ",
)

_CARD_FORMATS = (
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
)
_PHONE_FORMATS = (
    "###-###-####",
    "###.###.####",
    "0## #######",
    "0# ## ## ## ##",
    "### ### ###",
)
_IBAN_FORMATS = (
    "DE?? #### #### #### #### ##",
    "GB??^^^^" + "#" * 14,
    "FR??" + "#" * 23,
)
_DATE_FORMATS = ("19##-0#-1#", "1#/0#/19##", "2#.0#.200#", "201#-1#-2#")
_NUMBER_FORMATS = (
    *(
        "#" * 13,
        "#" * 22,
        "#.#############",
        "978-#-###-#####-#",
        "19##-20##",
        "### ### ###",
    ),
    *(
        "# " * 15 + "#",
        "## " * 11 + "##",
        "#### " * 7 + "####",
        "## ## ## ##",
        "#####_#####_#####",
    ),
    *(
        "20##-0#-2# 1#:3#",
        "1#:3#:0#",
        "#:##:##",
        "[::#]",
        "#.#.9##.####",
        "##.4##.7##.###",
    ),
)
_HEX_FORMATS = ("%" * 18, "%" * 24, "%" * 32, "%" * 40, "%" * 64)
_TOKEN_FORMATS = ("*********#" * 2, "#*******" * 4, "*******#" * 5)
_WORD_FORMATS = (
    "&",
    "^&",
    "&&&",
    "&&&&&&&&",
    "^" * 12,
    "######",
    "#.####",
    "^&^&^&",
    "&-&-&-20##",
)
_IDENTIFIER_FORMATS = (
    *(
        "&_&",
        "&.&",
        "&._&_&.&",
        "&.&.^&^&",
        "_^^^^^^_^^^^^_^^^^",
        "^^^^_^^^##_^^^^^^^^",
    ),
    *("&_&#", "&_&##_&", "^&##^&^&", "&##.&##&", "&-#.##.#-&_~##"),
)

# Each case is (PII kind or None for hard negatives, value formats, possible prefixes).
_CASES = (
    ("email", ("&.&@&.com", "&##@mail.&.org"), ("", "email: ", "Contact ")),
    ("email", ("& [at] & [dot] com", "&.&(at)&.org"), ("", "write to ")),
    (
        "ip",
        ("1#.1##.##.1##", "2001:%%%:%%%%::%%%", ":".join(["%%%%"] * 8)),
        ("", "client "),
    ),
    (
        "card",
        _CARD_FORMATS,
        ("card number ", "Visa ", "credit card: ", "carte ", "tarjeta "),
    ),
    (
        "phone",
        ("+1 (###) ###-####", "+44 ## #### ####", "(###) ###-####"),
        ("", "call "),
    ),
    (
        "phone",
        _PHONE_FORMATS,
        ("Phone: ", "call me on ", "Tel. ", "Telefon ", "mobile ", "teléfono "),
    ),
    ("phone", _PHONE_FORMATS[:2], _NO_PREFIX),
    ("iban", _IBAN_FORMATS, ("", "IBAN ")),
    (
        "ssn",
        ("1##-##-####", "4## ## ####", "5########"),
        ("SSN ", "social security number: "),
    ),
    ("ssn", ("2##-##-####",), _NO_PREFIX),
    (
        "birthdate",
        _DATE_FORMATS,
        ("born on ", "DOB: ", "date of birth ", "geboren am "),
    ),
    (
        "secret",
        (*_HEX_FORMATS, *_TOKEN_FORMATS),
        (*_SECRET_PREFIXES, "Bearer ", "the key is ", "token "),
    ),
    ("secret", ("^&##!", "&~~~#", "&#&", "*********#"), _SECRET_PREFIXES),
    (
        "secret",
        ("AKIA" + "^" * 16, "AKIA^^#^^^#^^#^^^^#^", "ghp_#" + "*" * 35),
        ("", "", "key "),
    ),
    (None, _CARD_FORMATS, _NO_PREFIX * 7 + _REFERENCE_PREFIXES),
    (None, _PHONE_FORMATS, _REFERENCE_PREFIXES),
    (None, _NUMBER_FORMATS, ("", "", "total ", "version ", "at ")),
    (None, _NUMBER_FORMATS, _REFERENCE_PREFIXES + _ASSIGNMENT_PREFIXES),
    (
        None,
        ("^^##^^^^########", "^^############", "#########", "### ## ####"),
        _NO_PREFIX * 4 + _REFERENCE_PREFIXES,
    ),
    (None, _DATE_FORMATS, ("", "", "on ", "published ", "Updated: ", "Date: ")),
    (None, _HEX_FORMATS, ("", "", "commit ", "sha: ", "checksum=", "id=", "0x")),
    (None, ("%%%%%%%%-%%%%-%%%%-%%%%-" + "%" * 12, *_TOKEN_FORMATS), ("", "id: ", "/")),
    (
        None,
        _WORD_FORMATS,
        (*_ASSIGNMENT_PREFIXES, "the key point: ", "The secret is: "),
    ),
    (None, _IDENTIFIER_FORMATS, _NO_PREFIX * 3 + _ASSIGNMENT_PREFIXES),
    (None, _IDENTIFIER_FORMATS, _SECRET_PREFIXES),
)
_FILLER_WORDS = "the of and to in is for with on as at by this we you our please here see then".split()


def generate_labelled_examples(spark: SparkSession, per_case: int = 150) -> DataFrame:
    """Generate (text, spans) rows with one value per sentence, labelled with a span if it is PII."""
    rng = random.Random(0)
    examples = []
    for kind, formats, prefixes in _CASES * per_case:
        left_context = " ".join(
            [*rng.sample(_FILLER_WORDS, rng.randrange(7)), rng.choice(prefixes)]
        )
        value = _generate_value(rng.choice(formats), rng)
        suffix = '"' if left_context.endswith('"') else rng.choice(["", "", ",", "."])
        right_context = " ".join([suffix, *rng.sample(_FILLER_WORDS, rng.randrange(4))])
        spans = (
            [
                {
                    "kind": kind,
                    "start": len(left_context),
                    "end": len(left_context + value),
                }
            ]
            if kind
            else []
        )
        examples.append({"text": left_context + value + right_context, "spans": spans})
    rows = nested_literal(examples, _EXAMPLES_SCHEMA)
    return spark.range(0, 1, 1, 1).select(F.inline(rows))


def _generate_value(template: str, rng: random.Random) -> str:
    """Generate a random value from a format template, replacing `??` with IBAN check digits."""
    template = re.sub("&", lambda _: "~" * rng.randint(3, 9), template)
    value = "".join(rng.choice(_ALPHABETS.get(symbol, symbol)) for symbol in template)
    if "??" not in value:
        return value
    rotated = (value[4:] + value[:2] + "00").replace(" ", "")
    remainder = int("".join(str(int(character, 36)) for character in rotated)) % 97
    return value.replace("??", f"{98 - remainder:02}")
