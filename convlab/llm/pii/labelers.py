"""PII entity types and the labeling functions that vote on candidate spans: 1 (PII), -1 (not PII) or 0 (abstain)."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = Callable[[Column], Column]

LABELERS = ("format", "boundary", "gazetteer", "context")

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = (
    "Alice|Ana|Andreas|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emily|Emma|Hans|"
    "Isabel|James|Jane|Javier|Jean|Jennifer|John|José|Juan|Julia|Klaus|Laura|Linda|Louis|Lucía|Luis|Maria|María|"
    "Marie|Mary|Michael|Michel|Nathalie|Patricia|Paul|Peter|Petra|Pierre|Richard|Robert|Sabine|Sarah|Sophie|"
    "Stefan|Susan|Thomas|William"
)
# Context keywords indicating that the following number or title is not PII.
_NON_PII_CUES = "build|checksum|commit|hash|invoice|isbn|licen[cs]ed?|order|release|section|sha|sku|tracking|version"
_MAIL_CUES = "contact|correo|courriel|e-?mail|kontakt|mail|mailto|reach|write"
_PHONE_CUES = "call|cell|dial|fax|mobile|phone|tel|telefon|teléfono|téléphone"
# Common top-level domains.
_DOMAINS = "com|de|edu|es|fr|gov|io|net|org|uk"
_NEVER_MATCH_PATTERN = "(?!)"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Rule:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _matches(pattern: str) -> Rule:
    return lambda value: value.rlike(pattern)


def _is_card(min_digits: int) -> Rule:
    """Return a rule that checks for `min_digits` to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (1 + i % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def rule(value: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(
            _has_digit_count(min_digits, 19)(value), checksum % 10 == 0
        ).otherwise(False)

    return rule


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    After moving the first four characters to the end and mapping letters to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.replace(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))), F.lit(" ")
    )
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class EntityType:
    """Detection patterns and labeling rules for one PII entity type.

    Candidates are the leftmost non-overlapping matches of `pattern` that satisfy `plausible`. `hint` is a cheaper
    prefilter regex: texts that do not match it are skipped. Candidates that satisfy `certain` are reported
    regardless of the votes. `well_formed` is the format labeler's rule, `listed` and `impersonal` are the
    gazetteer's positive and negative patterns, and `cues` are the context labeler's keywords.
    """

    name: str
    pattern: str
    hint: str
    cues: str
    certain: Rule = _matches(_NEVER_MATCH_PATTERN)
    plausible: Rule = _matches("")
    well_formed: Rule | None = None
    listed: str = _NEVER_MATCH_PATTERN
    impersonal: str = _NEVER_MATCH_PATTERN

    def votes(self, value: Column, before: Column, after: Column) -> list[Column]:
        """Return the votes in `LABELERS` order. `before` and `after` are short context windows around the span."""

        def is_preceded_by(cues: str) -> Column:
            return before.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{cues})(?:[^\p{{L}}\n]+\p{{L}}+){{0,2}}[^\p{{L}}\n]*\z"
            )

        is_inside_token = before.rlike(r"[\p{L}\p{N}/_][.-]?\z") | after.rlike(
            r"\A[.-]?[\p{L}\p{N}/_]"
        )
        return [
            (
                F.when(self.well_formed(value), 1).otherwise(-1)
                if self.well_formed
                else F.lit(0)
            ),
            F.when(is_inside_token, -1).otherwise(0),
            F.when(value.rlike(self.impersonal), -1)
            .when(value.rlike(self.listed), 1)
            .otherwise(0),
            F.when(is_preceded_by(self.cues), 1)
            .when(is_preceded_by(_NON_PII_CUES), -1)
            .otherwise(0),
        ]


# The possessive quantifiers and lookbehinds do not change what matches here. They prevent quadratic runtime
# and stack overflows on long runs of letters or digits.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues=_MAIL_CUES,
        certain=_matches(""),
        well_formed=_matches(r"\.[A-Za-z]{2,}\z"),
        listed=rf"(?i)\.(?:{_DOMAINS})\z",
        impersonal=r"(?i)\A(?:abuse|admin|info|no-?reply|postmaster|sales|support|webmaster)@",
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]++\.[0-9]",
        cues="addr|address|client|host|ip|login|server",
        certain=_is_ip,
        plausible=_is_ip,
        well_formed=_matches(r"\A(?!.*\b0[0-9])"),
        impersonal=r"\A(?:0|10|127|192\.168|255)\.",
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9][ 0-9-]{12}",
        cues="amex|card|carte|credit|debit|karte|kreditkarte|mastercard|tarjeta|visa",
        certain=_is_card(16),
        plausible=_has_digit_count(13, 19),
        well_formed=_is_card(13),
        # Prefixes used by the major card networks, followed by prefixes that none of them use.
        listed=r"\A(?:2[2-7]|3[04-8]|4|5[1-5]|6011|62|65)",
        impersonal=r"\A[01789]",
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        cues=_PHONE_CUES,
        certain=_has_digit_count(8, 15),
        plausible=_has_digit_count(7, 17),
        well_formed=_has_digit_count(8, 15),
        # Common country calling codes.
        listed=r"\A\+(?:1|7|3[1-49]|4[134689]|5[2457]|61|8[126]|91)",
        impersonal=r"\A\+0",
    ),
    EntityType(
        "local_phone",
        r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        hint="[0-9]{3}[ .-][0-9]{4}",
        cues=_PHONE_CUES,
        well_formed=_matches(r"\A(?:\([2-9]..\) ?[2-9]..[ -]|[2-9]..([.-])[2-9]..\1)"),
        # Toll-free area codes.
        impersonal=r"\A\(?8(?:00|33|44|55|66|77|88)",
    ),
    EntityType(
        "masked_email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++",
        hint=r"[\[(](?i:at)[\])]",
        cues=_MAIL_CUES,
        well_formed=_matches(r"[^\w-][A-Za-z]{2,}\z"),
        listed=rf"(?i)\b(?:{_DOMAINS})\z",
    ),
    EntityType(
        "ssn",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        hint="-[0-9]{2}-[0-9]{4}",
        cues="security|social|ssn",
        well_formed=_matches(r"\A(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    EntityType(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
        hint="[0-9]{2} ?[A-Z0-9]{4}",
        cues="account|bank|compte|cuenta|iban|konto",
        well_formed=_is_iban,
        listed=r"\A(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE)",
    ),
    EntityType(
        "credential",
        r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{16,}+",
        hint="[0-9]",
        cues="api_key|apikey|bearer|key|passwd|password|pwd|secret|token",
        plausible=lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
        # API key prefixes used by cloud, code hosting and payment providers.
        listed=r"\A(?:AKIA|ASIA|AIza|gh[pousr]_|[rs]k_live_)",
    ),
    EntityType(
        "name",
        rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{_GIVEN_NAMES}|(?<=(?:Mrs?|Ms|Dr)\. )\p{{Lu}}\p{{Ll}}++) \p{{Lu}}\p{{Ll}}++",
        hint=r"\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}",
        cues="author|dear|dr|frau|herr|mme|mr|mrs|ms|name|patient|signed|sr|sra",
        listed=rf"\A(?:{_GIVEN_NAMES}) ",
        impersonal=r" (?:Airport|Avenue|College|Foundation|Hospital|Institute|Park|Prize|Road|Street|University)\z",
    ),
)
