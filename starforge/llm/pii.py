"""PII detection: regexes find candidate spans, checksums validate them, and context keywords adjust their scores.

The patterns never backtrack into a run of characters or restart inside one, so matching takes linear
time and long runs cannot overflow the stack.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.arrays import array_sum, let
from starforge.llm.documents import text_or_empty, with_derived_columns
from starforge.llm.spans import find_matches, sort_spans, redact

CONTEXT_BOOST = 30
CONTEXT_PENALTY = 20


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit.cast("int")]
        return F.when(index % 2 == 1, doubled).otherwise(digit.cast("int"))

    return array_sum(F.transform(F.split(F.reverse(digits), ""), luhn_term)) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an IBAN, given without spaces, has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        multiplier = F.when(char <= "9", 10).otherwise(100)
        return (remainder * multiplier + F.conv(char, 36, 10).cast("int")) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_card(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_iban(value: Column) -> Column:
    return let(
        F.replace(value, F.lit(" ")),
        lambda iban: F.length(iban).between(15, 34) & passes_mod97(iban),
    )


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection and scoring rules for one kind of PII.

    A match of ``pattern`` that passes ``confirm`` has a base score of ``points`` out of 100. A nearby
    ``support`` keyword adds ``CONTEXT_BOOST``, and a nearby ``doubt`` keyword subtracts
    ``CONTEXT_PENALTY``. ``needs`` is a literal substring that every match contains.
    """

    kind: str
    pattern: str
    points: int
    confirm: Callable[[Column], Column] = F.isnotnull
    support: Sequence[str] = ()
    doubt: Sequence[str] = ()
    needs: str = ""

    def spans(self, text: Column) -> Column:
        """Return the validated spans, each with ``kind``, ``start``, ``end`` and a ``score`` from 0 to 1."""

        def score_match(match: Column) -> Column:
            boost = _has_keyword(match["context"], self.support) * CONTEXT_BOOST
            penalty = _has_keyword(match["context"], self.doubt) * CONTEXT_PENALTY
            score = (
                F.greatest(F.least(self.points + boost - penalty, F.lit(100)), F.lit(0))
                / 100
            )
            offsets = [match[field].alias(field) for field in ("start", "end")]
            return F.struct(
                F.lit(self.kind).alias("kind"), *offsets, score.alias("score")
            )

        candidates = find_matches(text, self.pattern, self.needs)
        return F.transform(
            F.filter(candidates, lambda match: self.confirm(match["value"])),
            score_match,
        )


def _has_keyword(context: Column, keywords: Sequence[str]) -> Column:
    alternation = "|".join(rf"\Q{keyword}\E" for keyword in keywords)
    return (
        context.rlike(rf"(?iU)\b(?:{alternation})\b").cast("int")
        if keywords
        else F.lit(0)
    )


# Context keywords in English, German, French and Spanish.
_PHONE_KEYWORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_ORDER_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "bestellung",
    "commande",
    "pedido",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        points=90,
        support=("email", "mail", "contact", "kontakt", "courriel", "correo"),
        doubt=("clone", "ssh"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        points=70,
        confirm=_is_ip,
        support=("ip", "address", "host", "client", "adresse", "dirección"),
        doubt=("version", "release", "section", "versión"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        points=70,
        confirm=_is_card,
        support=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "kreditkarte",
            "carte",
            "tarjeta",
        ),
        doubt=_ORDER_KEYWORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        points=70,
        confirm=_is_phone,
        support=_PHONE_KEYWORDS,
        doubt=_ORDER_KEYWORDS,
        needs="+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        points=80,
        confirm=_is_iban,
        support=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        points=40,
        confirm=_is_social_security_number,
        support=("ssn", "social security"),
        doubt=_ORDER_KEYWORDS,
        needs="-",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+-]|[0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9-])",
        points=30,
        support=_PHONE_KEYWORDS,
        doubt=_ORDER_KEYWORDS,
        needs="-",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``pii_spans`` (spans scoring at least ``min_score``) and ``redacted_text`` to ``docs``.

    By default, every validated email, IP address, card, international phone number and IBAN is reported regardless
    of context; social security and local phone numbers require a supporting keyword. Spans of different kinds
    may overlap, and spans with the same start offset follow the order of ``recognizers``.

    Each row is scanned independently and in full, with no shuffle, so duplicate rows get the same spans and
    empty input gives empty output. Null or empty text has no spans and is unchanged by redaction.
    """
    valid_spans = F.concat(
        *[recognizer.spans(text_or_empty()) for recognizer in recognizers]
    )
    filtered_spans = F.filter(valid_spans, lambda span: span["score"] >= min_score)
    sorted_spans = sort_spans(
        filtered_spans, [recognizer.kind for recognizer in recognizers]
    )

    def build_columns(spans: Column) -> dict[str, Column]:
        return {"pii_spans": spans, "redacted_text": redact(F.col("text"), spans)}

    return with_derived_columns(docs, sorted_spans, build_columns)
