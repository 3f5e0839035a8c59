"""Candidate span generation and feature extraction for PII detection.

The patterns use possessive quantifiers and only start matching at the boundary of a character run,
so they take linear time with no stack growth on any input. Offsets and context are derived from the
gaps between matches.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmeter.llm.columns import let, exclusive_scan

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "birthdate", "secret")

# Context keywords for each PII kind, followed by keywords that suggest a false positive.
_CUES = {
    "email": "e?-?mail|contact|write|reach|correo|courriel",
    "ip": "ip|ipv6|address|host|client|login|from",
    "card": "card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|tél|call|mobile|cell|fax|whatsapp|telefon|telephone|téléphone|teléfono",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "ssn": "ssn|social security|taxpayer|tax id",
    "birthdate": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "secret": "password|passwd|pwd|secret|token|key|apikey|bearer|passwort|contraseña",
}
_NEGATIVE_CUES = (
    "order|invoice|isbn|sku|serial|version|build|commit|sha|md5|checksum|hash|tracking|item|total"
    "|price|ticket|published|updated|released|file|uuid|doi"
)
_CONTEXT_CHARS = 32
_DIGIT_PATTERN = "[0-9]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_ipv6(value: Column) -> Column:
    return value.contains("::") | (F.size(F.split(value, ":")) == 8)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_card(value: Column) -> Column:
    def compute_luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), compute_luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


def _make_regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex and format validator, applied only to texts that match the `hint` prefilter.

    Well-formed matches from a `strict` generator count as PII regardless of the model score.
    """

    kind: str
    pattern: str
    well_formed: Callable[[Column], Column]
    hint: str = _DIGIT_PATTERN
    strict: bool = False


_LOCAL_PART_PATTERN = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL_PATTERN = "[A-Za-z0-9-]++"
GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_PATTERN})){_LOCAL_PART_PATTERN}++@{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})++",
        F.isnotnull,
        hint="@",
        strict=True,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4, strict=True
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card, strict=True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, strict=True),
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL_PART_PATTERN}){_LOCAL_PART_PATTERN}++ ?[\[(]at[\])] ?{_DOMAIN_LABEL_PATTERN}(?:(?:\.| ?[\[(]dot[\])] ?){_DOMAIN_LABEL_PATTERN})++",
        F.isnotnull,
        hint=r"[\[(]at",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w.+-])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,8}+(?:[ .-]\d{2,4}+){0,3}",
        _is_phone,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])",
        _is_ipv6,
        hint=":",
    ),
    CandidateGenerator(
        "iban", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}\b)?", _is_iban
    ),
    CandidateGenerator(
        "ssn",
        r"(?<![\w-])\d{3}([ -]?)\d\d\1\d{4}(?![\w-])",
        _make_regex_validator("^(?!000|666|9)...-"),
    ),
    CandidateGenerator(
        "birthdate",
        r"(?<![\w.])\d{1,4}([./-])\d\d?\1\d{2,4}\b",
        _make_regex_validator(r"(19|20)\d\d"),
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+-])(?=[A-Za-z_+-]*+\d|A[KS]IA)[\w+-]{16,}+",
        _make_regex_validator(
            "^(A[KS]IA[A-Z0-9]{16}$|gh[opsu]_|sk[-_]|xox[abp]-|AIza|eyJ)"
        ),
        hint="[0-9]|A[KS]IA",
    ),
    CandidateGenerator(
        "secret",
        r"""(?<=[\w"'] ?[=:] ?["']?)[^\s"',;:=/()\[\]{}]{6,}+(?![(\[])""",
        _make_regex_validator(r"^(?=.*\d).*[A-Za-z]"),
        hint="[=:]",
    ),
)


def find_pii_candidates(text: Column) -> Column:
    """Return an array of (kind, start, end, certain, features) in code points; spans may overlap."""

    def generate_candidates(content: Column, has_digit: Column) -> Column:
        proposals = []
        for generator_id, generator in enumerate(GENERATORS):
            matches_hint = (
                has_digit
                if generator.hint == _DIGIT_PATTERN
                else content.rlike(generator.hint)
            )
            proposals.append(
                F.when(matches_hint, _run_generator(content, generator_id, generator))
            )
        return F.flatten(
            F.transform(F.array_compact(F.array(*proposals)), _featurize_matches)
        )

    non_null_text = F.coalesce(text, F.lit(""))
    return let(
        non_null_text,
        lambda content: let(
            content.rlike(_DIGIT_PATTERN),
            lambda has_digit: generate_candidates(content, has_digit),
        ),
    )


def _run_generator(
    text: Column, generator_id: int, generator: CandidateGenerator
) -> Column:
    """Return one generator's matches and the gaps around them, or null if nothing matches."""

    def build_proposal(values: Column) -> Column:
        proposal = F.struct(
            F.lit(generator_id).alias("generator"),
            F.lit(generator.kind).alias("kind"),
            F.lit(generator.strict).alias("strict"),
            F.lit(_whole_word_pattern(_CUES[generator.kind])).alias("cue"),
            values.alias("values"),
            F.transform(values, lambda value: generator.well_formed(value)).alias(
                "well_formed"
            ),
            F.split(text, generator.pattern).alias("gaps"),
        )
        return F.when(F.size(values) > 0, proposal)

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_proposal)


def _featurize_matches(proposal: Column) -> Column:
    values = proposal["values"]
    gaps = proposal["gaps"]

    def build_candidate(gap_start: Column, index: Column) -> Column:
        value = F.get(values, index)
        well_formed = F.get(proposal["well_formed"], index)
        left_context = F.right(F.get(gaps, index), F.lit(_CONTEXT_CHARS))
        right_context = F.left(F.get(gaps, index + 1), F.lit(_CONTEXT_CHARS))
        start = gap_start + F.length(F.get(gaps, index))
        features = F.concat(
            _numbers(proposal["generator"], well_formed, *_format_features(value)),
            let(
                left_context,
                lambda left: _numbers(
                    *_context_features(left, right_context, proposal["cue"])
                ),
            ),
        )
        return F.struct(
            proposal["kind"].alias("kind"),
            start.alias("start"),
            (start + F.length(value)).alias("end"),
            (proposal["strict"] & well_formed).alias("certain"),
            features.alias("features"),
        )

    segment_lengths = F.transform(
        values, lambda value, index: F.length(F.get(gaps, index)) + F.length(value)
    )
    return F.transform(
        exclusive_scan(segment_lengths, lambda total, length: total + length),
        build_candidate,
    )


def _format_features(value: Column) -> list[Column]:
    char_classes = ("0-9", "A-Z", "a-z", "g-zG-Z", " ", ".", "_", "(", "-")
    counts = [
        F.length(F.regexp_replace(value, f"[^{char_class}]+", ""))
        for char_class in char_classes
    ]
    return [F.length(value), *counts, F.regexp_count(value, F.lit("[0-9]++"))]


def _context_features(
    left_context: Column, right_context: Column, cue_pattern: Column
) -> list[Column]:
    return [
        F.rlike(left_context, cue_pattern),
        F.rlike(left_context, F.concat(cue_pattern, F.lit(r"\W{0,4}$"))),
        left_context.rlike(_whole_word_pattern(_NEGATIVE_CUES)),
        left_context.rlike(r"""[=:] ?["']?$"""),
        left_context.rlike(r"[\w/#$.-]$"),
        right_context.rlike(r"^(?:[\w/@%(]|\.\w)"),
    ]


def _whole_word_pattern(alternatives: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})"


def _numbers(*values: Column) -> Column:
    return F.array(*(value.cast("double") for value in values))
