"""Candidate PII span extraction, and the regex, gazetteer and context labeling functions that vote on the spans.

All logic is expressed as per-row SQL expressions. The patterns use possessive quantifiers and never restart inside a
run that has already failed to match, so they take linear time and constant stack depth on texts of any length.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    flatten,
    forall,
    isnotnull,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wardlens.llm.expressions import let, scan_array, text_or_empty
from wardlens.runtime import built_once

CONTEXT_CHARS = 40

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alejandro Alice Ana Andrea Andreas Andrew Anna Anne Anthony Antoine Antonio Barbara Brian Camille Carlos Carmen
    Catherine Charles Charlotte Christian Christopher Claire Claudia Daniel David Diego Elena Elizabeth Emily Emma
    Francisco François George Hans Helen Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John Jorge
    José Joseph Juan Julia Jürgen Karen Katharina Kevin Klaus Laura Linda Lisa Louis Lucía Luis Lukas Manuel Margaret
    Maria María Marie Martin Mary Matthew Michael Michel Miguel Monika Nancy Nathalie Nicolas Olivia Pablo Patricia
    Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sandra Sarah Sofía Sophie Stefan Steven Susan Thomas Ursula
    William Wolfgang
""".split()
# Words that precede a name but are not part of it.
SALUTATIONS = "Call Contact Dear Dr Frau Hello Herr Hi Madame Miss Monsieur Mr Mrs Ms Patient Prof Señor Señora".split()
# Street name suffixes.
STREET_WORDS = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way".split()
# Words indicating that a capitalised phrase names an organisation or other non-person entity.
INSTITUTION_WORDS = "Bank Center College Company Foundation Hospital Inc Institute License Museum University".split()
# Personal email providers.
MAIL_HOSTS = "aol gmail gmx hotmail icloud outlook proton protonmail yahoo".split()
# API key prefixes of widely used services.
API_KEY_PREFIXES = (
    "AIza AKIA ASIA gho_ ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _context_cue_pattern(keywords: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})[^\n]{{0,16}}\z"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_ipv4_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        checksum = aggregate(
            transform(split(reverse(digits), ""), luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), is_valid)


def _passes_mod_97(value: Column) -> Column:
    def step(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(regexp_replace(value, " ", ""), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), step) == 1


def _regex_predicate(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class PiiType:
    """A type of PII. `pattern` extracts candidate spans and only runs on texts that match the `trigger` prefilter.

    The positive labeling functions are `strict` and `gazetteer`, which check the span's value, and `cue`, which checks
    the preceding text. A type may lack any of them. For a `base` type, spans that pass `strict` are always treated as
    PII, and the rest are dropped.
    """

    name: str
    trigger: str
    pattern: str
    cue: str
    strict: Callable[[Column], Column] | None = None
    gazetteer: str | None = None
    base: bool = False


_AT = r"[@\[(]"
_DIGIT = "[0-9]"
_CAPITAL = r"\p{Lu}"
_EMAIL_CONTEXT_PATTERN = _context_cue_pattern(
    "e-?mail|mailto|contact|write|correo|courriel"
)
_PHONE_CONTEXT_PATTERN = _context_cue_pattern(
    "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone|telephone"
)
_EMAIL_HOST_PATTERN = rf"(?i)[@\])] ?{_regex_alternation(MAIL_HOSTS)}\b"

PII_TYPES = (
    PiiType(
        "email",
        _AT,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_CONTEXT_PATTERN,
        _regex_predicate("@"),
        _EMAIL_HOST_PATTERN,
        base=True,
    ),
    PiiType(
        "ip",
        _DIGIT,
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _context_cue_pattern("address|client|from|host|ip|server"),
        _has_valid_ipv4_octets,
        base=True,
    ),
    PiiType(
        "card",
        _DIGIT,
        r"[0-9](?:[ -]?[0-9]){11,}+",
        _context_cue_pattern("amex|card|carte|karte|mastercard|tarjeta|visa"),
        _passes_luhn,
        "^(?:4|5[1-5]|3[47]|6011|65)",
        base=True,
    ),
    PiiType(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CONTEXT_PATTERN,
        lambda value: length(_extract_digits(value)).between(9, 15),
        base=True,
    ),
    PiiType(
        "spelled_email",
        _AT,
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        _EMAIL_CONTEXT_PATTERN,
        _regex_predicate(r"[^A-Za-z][A-Za-z]{2,6}\z"),
        _EMAIL_HOST_PATTERN,
    ),
    PiiType(
        "national_id",
        _DIGIT,
        r"[0-9](?<![\w-].)[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        _context_cue_pattern("national id|passport|social security|ssn|tax id"),
        _regex_predicate("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
    ),
    PiiType(
        "iban",
        _DIGIT,
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        _context_cue_pattern("account|compte|cuenta|iban|konto"),
        _passes_mod_97,
    ),
    PiiType(
        "local_phone",
        _DIGIT,
        r"[(0-9](?<![\w+.-].)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}(?![\w-])(?<=[0-9 ()./-]{8})",
        _PHONE_CONTEXT_PATTERN,
        _regex_predicate(
            r"^(?:\([2-9][0-9]{2}\) |[2-9][0-9]{2}-)[2-9][0-9]{2}-[0-9]{4}\z"
        ),
    ),
    PiiType(
        "birth_date",
        _DIGIT,
        r"[0-9](?<![\w./-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        _context_cue_pattern("birth|birthday|born|dob|geboren|nacid[oa]|née?"),
    ),
    PiiType(
        "secret",
        _DIGIT,
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{8,}+",
        r"""(?i)(?:(?:passw(?:or)?d|pwd|secret|token|(?:access|api)[ _-]?key)["']? ?(?:[:=]|is)|bearer) ?["']?\z""",
        gazetteer=rf"^{_regex_alternation(API_KEY_PREFIXES)}.{{16}}",
    ),
    PiiType(
        "access_key",
        _CAPITAL,
        r"[A-Z](?<!\w.)[A-Z0-9]{19}(?!\w)",
        _context_cue_pattern("access[ _-]?key"),
        gazetteer=f"^{_regex_alternation(API_KEY_PREFIXES)}",
    ),
    PiiType(
        "address",
        _DIGIT,
        r"[0-9](?<!\w.)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}+",
        _context_cue_pattern(
            "address|adresse|deliver to|dirección|lives? at|resides at|ship to"
        ),
        gazetteer=rf" {_regex_alternation(STREET_WORDS)}\b",
    ),
    PiiType(
        "name",
        _CAPITAL,
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{_regex_alternation(SALUTATIONS)})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}+",
        rf"(?:\b{_regex_alternation(SALUTATIONS)}\.?|(?i:\bname is|\bname:|\bregards,|\bsincerely,|\bsigned by))\s\z",
        gazetteer=f"^{_regex_alternation(GIVEN_NAMES)} ",
    ),
)
BASE_PII_TYPES = tuple(pii_type.name for pii_type in PII_TYPES if pii_type.base)


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that votes on a span or abstains. Its vote is positive (PII) if `speaks_for` is true, otherwise negative.

    Abstaining is only informative for the PII types it covers, as given by `knows`. `hit_rate` is its prior vote rate
    on spans of its target class, and `error_rate` on spans of the opposite class.
    """

    name: str
    speaks_for: bool
    hit_rate: float
    error_rate: float
    knows: Callable[[PiiType], bool]
    vote: Callable[[Column], Column]


def _per_type_labeler(
    name: str,
    hit_rate: float,
    error_rate: float,
    vote: Callable[[PiiType, Column], Column],
) -> LabelingFunction:
    """Build a positive labeling function that applies the rule in each PII type's field with the given name."""

    def covers_type(pii_type: PiiType) -> bool:
        # Base-type spans are selected by `strict`, so they carry no information about its reliability.
        return getattr(pii_type, name) is not None and not (
            pii_type.base and name == "strict"
        )

    def vote_by_type(span: Column) -> Column:
        types_by_id = {
            type_id: pii_type
            for type_id, pii_type in enumerate(PII_TYPES)
            if getattr(pii_type, name)
        }
        return coalesce(
            *[
                when(span["kind"] == type_id, vote(pii_type, span))
                for type_id, pii_type in types_by_id.items()
            ]
        )

    return LabelingFunction(name, True, hit_rate, error_rate, covers_type, vote_by_type)


def _negative_labeler(name: str, field: str, pattern: str) -> LabelingFunction:
    return LabelingFunction(
        name, False, 0.2, 0.002, lambda _: True, lambda span: span[field].rlike(pattern)
    )


LABELING_FUNCTIONS = (
    _per_type_labeler(
        "strict", 0.7, 0.03, lambda pii_type, span: pii_type.strict(span["value"])
    ),
    _per_type_labeler(
        "gazetteer",
        0.5,
        0.02,
        lambda pii_type, span: span["value"].rlike(pii_type.gazetteer),
    ),
    _per_type_labeler(
        "cue", 0.5, 0.01, lambda pii_type, span: span["before"].rlike(pii_type.cue)
    ),
    _negative_labeler(
        "placeholder", "value", r"(?i)(\w)\1{6}|changeme|placeholder|your[_-]"
    ),
    _negative_labeler(
        "institution", "value", rf"\b{_regex_alternation(INSTITUTION_WORDS)}\b"
    ),
    _negative_labeler(
        "serial",
        "before",
        r"(?i)\b(?:commit|invoice|isbn|order|part|sku|version)(?: no\.?| number)?[ :#]+\z",
    ),
)

# Binary features the final classifier uses in addition to the votes, as (span field, regex) pairs.
SPAN_FEATURES = (
    ("value", r"^.{16}"),
    ("value", r"\s"),
    ("value", r"\p{Ll}"),
    ("before", r"(?:^|[.!?] |\n)\z"),
    ("before", r"""[:="'] ?\z"""),
    ("after", r"""^(?:[.,;"'\n]|\z)"""),
)


def _extract_matches(text: Column, type_id: int) -> Column:
    """Extract a PII type's matches and the gaps around them, whose lengths are used to compute span offsets."""
    pattern = PII_TYPES[type_id].pattern

    def with_gaps(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return struct(
            lit(type_id).alias("kind"), values.alias("values"), gaps.alias("gaps")
        )

    return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def _matches_to_spans(matches: Column) -> Column:
    values, gaps = matches["values"], matches["gaps"]

    def build_spans(ends: Column) -> Column:
        return transform(
            values,
            lambda value, index: struct(
                (ends[index + 1] - length(value)).alias("start"),
                matches["kind"].alias("kind"),
                ends[index + 1].alias("end"),
                value.alias("value"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(1)).alias("after"),
            ),
        )

    return let(
        scan_array(
            transform(values, lambda value, index: length(gaps[index]) + length(value)),
            add,
        ),
        build_spans,
    )


def _with_evidence(span: Column) -> Column:
    features = [labeler.vote(span) for labeler in LABELING_FUNCTIONS] + [
        span[field].rlike(pattern) for field, pattern in SPAN_FEATURES
    ]
    evidence = reduce(
        add,
        [when(feature, 1 << bit).otherwise(0) for bit, feature in enumerate(features)],
    )
    return struct(
        *[span[field].alias(field) for field in ("start", "kind", "end")],
        evidence.alias("evidence"),
    )


def is_base_pii_type(span: Column) -> Column:
    return span["kind"] < len(BASE_PII_TYPES)


@built_once
def candidate_spans(text: str) -> Column:
    """Return a text's candidate spans, sorted by their fields: `start`, `kind` (`PII_TYPES` index), `end`, `evidence`.

    Offsets are zero-based code points, and ends are exclusive. `evidence` is a bitmask with one bit for each of
    `LABELING_FUNCTIONS`, starting at the least significant bit, followed by one for each of `SPAN_FEATURES`.
    """

    def extract_all_matches(full_text: Column) -> Column:
        groups = []
        for trigger in dict.fromkeys(pii_type.trigger for pii_type in PII_TYPES):
            matches = [
                _extract_matches(full_text, type_id)
                for type_id, pii_type in enumerate(PII_TYPES)
                if pii_type.trigger == trigger
            ]
            groups.append(
                when(full_text.rlike(trigger), array(*matches)).otherwise(array())
            )
        return F.filter(concat(*groups), lambda matches: isnotnull(matches["gaps"]))

    spans = transform(
        flatten(
            transform(let(text_or_empty(text), extract_all_matches), _matches_to_spans)
        ),
        _with_evidence,
    )
    return sort_array(
        F.filter(
            spans, lambda span: ~is_base_pii_type(span) | (span["evidence"] % 2 == 1)
        )
    )
