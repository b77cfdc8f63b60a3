"""PII entity types and the weak labelers that vote on each candidate span.

Patterns use possessive quantifiers and only start where a match can begin, so long runs of letters
or digits are scanned in linear time without growing the stack.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    when,
)

from tamis.llm.expressions import let

# Common English, German, French and Spanish given names.
GIVEN_NAMES = """
    Alice Ana Andrea Andreas Anna Anne Antonio Barbara Camille Carlos Carmen Charles Claire Daniel
    David Elena Elizabeth Emily Emma Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer
    Jessica John Jorge Jose José Joseph Juan Julia Julie Karen Karl Klaus Laura Linda Louis Lucas
    Luis Manuel Maria María Marie Mark Martin Mary Michael Michel Miguel Monika Nathalie Nicolas
    Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sofia
    Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
# Suffixes of street names, and of organisation or place names.
STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St".split()
)
NON_PERSON_WORDS = """
    Airport Bank City College Company Corporation County Foundation Hospital Hotel Inc Institute
    License Ltd Museum Park School University
""".split()


class EntityType(NamedTuple):
    """The regular expressions that define an entity type; only `pattern` is required.

    `pattern` generates candidate spans. `form` matches the type's standard format. `listed` matches
    a gazetteer entry within the value, and `impersonal` matches values that do not identify a
    person. `cues` are context keywords that typically precede the entity.
    """

    pattern: str
    form: str | None = None
    listed: str | None = None
    impersonal: str | None = None
    cues: str | None = None


_IPV6_PATTERN = r"[0-9a-f]{1,4}+(?::[0-9a-f]{1,4}+){7}"
# Each base type is matched separately, and its valid matches are always reported.
BASE_ENTITY_TYPES = {
    "email": EntityType(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        form=r"^[A-Za-z0-9][^@]{0,63}@.*\.[A-Za-z]{2,}$",
        listed=r"(?i)\W(com|org|net|edu|gov|io|de|es|fr|uk)$",
        impersonal=r"(?i)^(no-?reply|info|admin|support|postmaster)@",
        cues="e-?mail|mail|contact|write|courriel|correo",
    ),
    "ip": EntityType(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        form=r"^[1-9][0-9]{1,2}(\.(0|[1-9][0-9]{0,2})){3}$",
        impersonal=r"^(0|127|255)\.",
        cues="ip|host|address|client|login",
    ),
    "card": EntityType(
        r"[0-9](?:[ -]?[0-9]){13,}+",
        form=r"^([0-9]{4}[ -]?){3}[0-9]{3,4}$",
        listed=r"^(4|5[1-5]|3[47]|6011|65)",
        cues="card|visa|mastercard|amex|karte|carte|tarjeta",
    ),
    "phone": EntityType(
        r"\+[0-9][ ().0-9-]+[0-9]",
        form=r"^\+[1-9][0-9]{0,2}([ .-]?\(?[0-9]{1,4}\)?){2,5}$",
        listed=r"^\+(1|3[1-49]|4[1-9]|5[25]|61|8[16]|91)",
        cues="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
}
# Extended types are matched in one pass, between word boundaries, and filtered by the classifier.
EXTENDED_ENTITY_TYPES = {
    "email": EntityType(
        r"[\w.+-]{1,64}+ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++"
    ),
    "ip": EntityType(_IPV6_PATTERN),
    "ssn": EntityType(
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        form=r"^(?!000|666|9)...-(?!00)..-(?!0000)",
        cues="ssn|social security",
    ),
    "phone": EntityType(
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ .-][0-9]{2}){4}"
    ),
    "iban": EntityType(
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
        form=r"[0-9]{4} ?[0-9]{4}",
        listed=r"^(AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        cues="iban|account|konto|compte|cuenta",
    ),
    "secret": EntityType(
        r"(?=[A-Za-z_-]{0,40}+[0-9])[A-Za-z0-9_-]{20,}+",
        form=r"^(AKIA|gh[pos]_|[sp]k[_-]|xox[bp]-)",
        cues="token|key|secret|password|passwd|bearer",
    ),
    "address": EntityType(
        r"[0-9]{1,5}+(?: \p{Lu}\p{Ll}++){2,4}+",
        listed=rf" ({'|'.join(STREET_WORDS)})\b",
        cues="address|lives at|living at|ship to|send to",
    ),
    "name": EntityType(
        r"(?!(?:Dear|Hello|Hi|Mr|Mrs|Ms|Dr|Herr|Frau|Contact|Call) )"
        r"\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++",
        listed=rf"^({'|'.join(GIVEN_NAMES)}) ",
        impersonal=rf" ({'|'.join(NON_PERSON_WORDS + STREET_WORDS)})$",
        cues="name is|name:|dear|mr|mrs|ms|dr|herr|frau|madame|monsieur|señora?|signed|regards",
    ),
}
ENTITY_TYPES = BASE_ENTITY_TYPES | {
    name: entity_type
    for name, entity_type in EXTENDED_ENTITY_TYPES.items()
    if name not in BASE_ENTITY_TYPES
}
# Context keywords that precede a number or code that is not PII.
_NON_PII_CUES = (
    "version|release|isbn|order|invoice|serial|sku|commit|sha[0-9]*|checksum|section"
)


def _switch_on_entity_type(span: Column, cases: Mapping[str, Column]) -> Column:
    """Return the expression in `cases` for the span's entity type, or null if there is none."""
    return coalesce(*(when(span["kind"] == name, case) for name, case in cases.items()))


def _matches_entity_pattern(span: Column, field_name: str) -> Column:
    patterns = {
        name: getattr(entity_type, field_name)
        for name, entity_type in ENTITY_TYPES.items()
    }
    return _switch_on_entity_type(
        span, {name: span["value"].rlike(p) for name, p in patterns.items() if p}
    )


def _is_preceded_by_cue(span: Column, cues: str) -> Column:
    return span["before"].rlike(
        rf"(?iu)(?<!\p{{L}})({cues})(?!\p{{L}})\W*(\w+\W+){{0,2}}$"
    )


def _passes_luhn(digits: Column) -> Column:
    def compute_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(digits), lit("."), 0), compute_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def is_valid(span: Column) -> Column:
    """Return whether a base span passes validation for its type, or null for an extended span."""

    def validate_digits(check: Callable[[Column], Column]) -> Column:
        return let(regexp_replace(span["value"], "[^0-9]", ""), check)

    def is_card_number(digits: Column) -> Column:
        return when(length(digits).between(14, 19), _passes_luhn(digits)).otherwise(
            False
        )

    octet = r"0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
    checks = {
        "email": lit(True),
        "ip": span["value"].rlike(rf"^{octet}(\.{octet}){{3}}$"),
        "card": validate_digits(is_card_number),
        "phone": validate_digits(lambda digits: length(digits).between(10, 15)),
    }
    return when(span["is_base"], _switch_on_entity_type(span, checks))


def _has_standard_format(span: Column) -> Column:
    # The extended patterns for base types are already strict, so they need no format check.
    is_strict = ~span["is_base"] & span["kind"].isin(*BASE_ENTITY_TYPES)
    # Abstain on hex strings: only context can distinguish a secret key from a checksum.
    is_hexadecimal = span["value"].rlike("^[0-9a-f]{32,64}$")
    return when(is_strict, True).when(
        ~is_hexadecimal, _matches_entity_pattern(span, "form")
    )


def _has_cue(span: Column) -> Column:
    return _switch_on_entity_type(
        span,
        {
            name: _is_preceded_by_cue(span, entity_type.cues)
            for name, entity_type in ENTITY_TYPES.items()
        },
    )


def _is_repetitive(span: Column) -> Column:
    return span["value"].rlike(r"^(?:(\w)(?:\1|\W)*+|(\S++) \2)$")


def _is_inside_token(span: Column) -> Column:
    return span["before"].rlike(r"[\p{L}\p{N}/]\z") | span["after"].rlike(
        r"^(\p{L}|[./-]?\p{N})"
    )


# Each labeler votes true or false on a span, or returns null to abstain.
LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_check": is_valid,
    "regex_form": _has_standard_format,
    "regex_monotony": lambda span: when(_is_repetitive(span), False),
    "gazetteer_listed": lambda span: _matches_entity_pattern(span, "listed"),
    "gazetteer_impersonal": lambda span: when(
        _matches_entity_pattern(span, "impersonal"), False
    ),
    "context_cue": lambda span: when(_has_cue(span), True),
    "context_other_cue": lambda span: when(
        _is_preceded_by_cue(span, _NON_PII_CUES), False
    ),
    "context_glued": lambda span: when(_is_inside_token(span), False),
}
