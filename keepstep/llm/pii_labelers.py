"""Regex patterns that generate candidate PII spans, and the labelers that vote on them.

Checks are SQL expressions over `found`, the matched text. The patterns use possessive quantifiers and only
match at the start of a run of their characters, keeping matching time linear and stack depth low on texts
of any length.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, lower, when

from keepstep.llm.label_model import ABSTAINS, AGAINST, FOR

# Gazetteers: common English, German, French and Spanish names and words, and well-known prefixes and suffixes.
GIVEN_NAMES = """
    alice ana andreas anna antonio barbara carlos carmen claire daniel david elizabeth emily emma francisco hans
    isabel jacques james jane javier jean jennifer john jose josé juan julia karl klaus laura linda lucia lucía
    luis lukas manuel maria maría marie mary michael michel nathalie nicolas patricia paul peter petra philippe
    pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
""".split()
FAMILY_NAMES = """
    anderson becker bernard brown davis doe dubois dupont durand fernandez fernández fischer garcia garcía gonzalez
    gonzález hoffmann johnson jones laurent lefebvre leroy lopez lópez martin martinez martínez meyer miller moreau
    müller perez pérez petit rodriguez rodríguez sanchez sánchez schmidt schneider schulz smith taylor wagner weber
    williams wilson
""".split()
NON_PERSON_WORDS = """
    all apache avenue bank city commons company creative foundation general inc institute license ltd national new
    public reserved rights road software states street the this united university version
""".split()
ROLE_MAILBOXES = "abuse admin contact info no-reply noreply postmaster sales support webmaster".split()
EMAIL_TLDS = "com de edu es fr gov io net org uk".split()
CALLING_CODES = "1 31 32 33 34 39 41 43 44 49 52 55 61 81 86 91".split()
CARD_PREFIXES = "34 35 36 37 4 51 52 53 54 55 6011 62 65".split()
IBAN_COUNTRIES = "AT BE CH DE ES FR GB IE IT NL PL PT".split()
LOCAL_NETWORKS = "0 10 127 169[.]254 192[.]168 255".split()
STREET_WORDS = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St".split()

# Context words indicating that the following number or name is not PII.
NEGATIVE_CUES = "article build chapter figure invoice isbn order part release section serial sku version".split()


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


_DIGITS = "regexp_replace(found, '[^0-9]', '')"
_LUHN = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, value) -> total + IF(value > 9, value - 9, value)) % 10 = 0"""
_IBAN_REMAINDER = """aggregate(
    transform(split(replace(substr(found, 5), ' ') || left(found, 4), ''), sign -> int(conv(sign, 36, 10))),
    0, (rest, value) -> (rest * IF(value > 9, 100, 10) + value) % 97)"""


@dataclass(frozen=True)
class CandidatePattern:
    """A regex that finds candidate spans for one PII type, with the labeling rules for that type."""

    kind: str
    pattern: str
    # Space-separated context words that typically precede this PII type.
    cues: str
    # Cheap prefilter regex. The full pattern only runs on texts that match it.
    needs: str = "[0-9]"
    # Optional strict format check.
    is_valid: str | None = None
    # Whether valid matches are always accepted, regardless of the other labelers' votes.
    is_base: bool = False
    # Gazetteer lookups: a positive check, a negative check and an optional second positive check.
    is_listed: str = "false"
    is_excluded: str = "false"
    is_confirmed: str | None = None


_EMAIL_CUES = "contact correo courriel e-mail email mail reach write"
_PHONE_CUES = "call cell fax mobile phone tel telefon téléphone teléfono"

CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_CUES,
        needs="@",
        is_valid="true",
        is_base=True,
        is_listed=f"lower(found) RLIKE '[.]{_regex_alternation(EMAIL_TLDS)}$'",
        is_excluded=f"lower(found) RLIKE '^{_regex_alternation(ROLE_MAILBOXES)}@'",
    ),
    CandidatePattern(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "address client host ip login server",
        is_valid="forall(split(found, '[.]'), part -> part RLIKE '^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$')",
        is_base=True,
        is_excluded=f"found RLIKE '^{_regex_alternation(LOCAL_NETWORKS)}[.]'",
    ),
    CandidatePattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "amex card carte karte kreditkarte mastercard tarjeta visa",
        is_valid=f"IF(length({_DIGITS}) BETWEEN 14 AND 19, {_LUHN}, false)",
        is_base=True,
        is_listed=f"found RLIKE '^{_regex_alternation(CARD_PREFIXES)}'",
        is_excluded=f"length({_DIGITS}) NOT BETWEEN 13 AND 19",
    ),
    CandidatePattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _PHONE_CUES,
        is_valid=f"length({_DIGITS}) BETWEEN 10 AND 15",
        is_base=True,
        is_listed=f"found RLIKE '^[+]{_regex_alternation(CALLING_CODES)}'",
    ),
    CandidatePattern(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        _PHONE_CUES,
        is_valid=f"{_DIGITS} RLIKE '^[2-9][0-9][0-9][2-9]'",
        is_excluded=f"{_DIGITS} RLIKE '^8(?:00|33|44|55|66|77|88)'",
    ),
    CandidatePattern(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)++",
        _EMAIL_CUES,
        needs=r"[\[(]at",
        is_valid="true",
        is_listed=f"lower(found) RLIKE '[^a-z]{_regex_alternation(EMAIL_TLDS)}$'",
        is_excluded=f"lower(found) RLIKE '^{_regex_alternation(ROLE_MAILBOXES)}[^a-z]'",
    ),
    CandidatePattern(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "insurance security social ssn tax",
        is_valid="found NOT RLIKE '^(?:000|666|9)|-00-|-0000'",
    ),
    CandidatePattern(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[0-9]{1,3})?(?!\w)",
        "account compte cuenta iban konto transfer",
        is_valid=f"{_IBAN_REMAINDER} = 1",
        is_listed=f"found RLIKE '^{_regex_alternation(IBAN_COUNTRIES)}'",
    ),
    CandidatePattern(
        "address",
        rf"[0-9](?<!\w.)[0-9]{{0,4}}(?:\x20\p{{Lu}}\p{{Ll}}++){{1,3}}\x20{_regex_alternation(STREET_WORDS)}\b",
        "address home live lives moved resides ship",
        is_valid="true",
    ),
    CandidatePattern(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!\b(?:Dear|Dr|Frau|Herr|Madame|Monsieur|Mr|Mrs|Ms))\x20\p{Lu}\p{Ll}++",
        "author dear dr frau herr madame monsieur mr mrs ms name nom nombre regards señor señora signed",
        needs="",
        is_listed=f"lower(found) RLIKE '^{_regex_alternation(GIVEN_NAMES)} '",
        is_excluded=f"lower(found) RLIKE '(?:^| ){_regex_alternation(NON_PERSON_WORDS)}(?: |$)'",
        is_confirmed=f"lower(found) RLIKE ' {_regex_alternation(FAMILY_NAMES)}$'",
    ),
)


def votes(proposer: CandidatePattern) -> dict[str, Column]:
    """Return each labeler's vote on the span `found` with left context `before`, or null if it does not apply."""

    def build_vote(is_positive: Column, is_negative: Column) -> Column:
        return when(is_negative, AGAINST).when(is_positive, FOR).otherwise(ABSTAINS)

    def is_preceded_by(cues: list[str]) -> Column:
        return lower("before").rlike(
            rf"(?U)\b{_regex_alternation(cues)}\b\W*+(?:\w++\W++){{0,2}}\z"
        )

    always_false = lit(False)
    null_vote = lit(None).cast("int")
    is_valid = expr(proposer.is_valid or "false")
    return {
        "format": build_vote(is_valid, ~is_valid) if proposer.is_valid else null_vote,
        "filler": build_vote(
            always_false,
            col("found").rlike(r"^(\p{L}++) \1$|^\D*+(\d)(?:\D*+\2){5,}+$"),
        ),
        "gazetteer": build_vote(expr(proposer.is_listed), expr(proposer.is_excluded)),
        "second_gazetteer": (
            build_vote(expr(proposer.is_confirmed), always_false)
            if proposer.is_confirmed
            else null_vote
        ),
        "context": build_vote(
            is_preceded_by(proposer.cues.split()), is_preceded_by(NEGATIVE_CUES)
        ),
    }
