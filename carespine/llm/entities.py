"""Detect PII and secrets in text with Spark regular expressions.

Each pattern matches only the sensitive value. Context, such as a title before a name or `token =`
before a secret, is used for detection only and stays in the text.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names, grouped by script and gender. Surrogates are drawn from the same group.
GIVEN_NAMES = {
    "latin female": """Alice Barbara Camille Carmen Claire Claudia Elizabeth Emily Emma Isabel Jane
        Jennifer Jessica Julia Karen Laura Linda Lucia Margaret Maria Marie Mary Monika Nathalie
        Olivia Patricia Sabine Sarah Sophie Susan""".split(),
    "latin male": """Andrew Carlos Charles Daniel David Diego George Jacques James Javier John
        Joseph Juan Klaus Lukas Matthew Michael Miguel Nicolas Pablo Paul Peter Philippe Pierre
        Richard Robert Stefan Thomas William Wolfgang""".split(),
    "cyrillic female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    "cyrillic male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    "greek female": "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    "greek male": "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}

GivenNames = Mapping[str, Sequence[str]]

# Context cues: honorifics and phrases that precede a name, and keywords that precede a secret.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()
INTRODUCTIONS = (
    "my name is",
    "mein name ist",
    "ich heiße",
    "je m['’]appelle",
    "me llamo",
)
SECRET_WORDS = (
    "token secret password passwd api_key api-key apikey access_key secret_key".split()
)

# Documented prefixes of service credentials and JSON Web Tokens.
_PLAIN_PREFIXES = ("AKIA", "ASIA", "AIza", "eyJ")
_PUNCTUATED_PREFIXES = (
    "gh[pousr]_",
    "github_pat_",
    "glpat-",
    "xox[abprs]-",
    "sk[-_](?:live_)?",
)
SECRET_PREFIX = f"(?:{'|'.join(_PLAIN_PREFIXES + _PUNCTUATED_PREFIXES)})"

_START = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{N}_])"
_CAPITALISED_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,40}+(?:-?\p{Lu}\p{Ll}{1,40}+){0,2}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
_SECRET_ASSIGNMENT = rf"""(?i:{"|".join(SECRET_WORDS)})["']? {{0,2}}[=:] {{0,2}}"""

# Entity types identifiable by format alone, in order of precedence.
ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}_.%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4})(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){2,6}(?: ?\d{1,3})?",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": "(?=[0-9A-Fa-f]{4}:)"
    rf"(?:(?:{_HEX}:){{7}}|(?:{_HEX}:){{1,6}}:(?:{_HEX}:){{0,5}}){_HEX}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
}
_WEB_TOKEN = r"eyJ[\w-]{16,}+\.[\w-]++\.[\w-]++"
_BEARER_TOKEN = (
    r"(?<=Bearer )(?=[\w.~+/-]{0,255}\d)(?=[\w.~+/-]{16})[\w~+/-]++(?:\.[\w~+/-]++)*+"
)
_URL_PASSWORD = (
    r"(?<=:)(?=[^\s:/@]{1,128}+@)(?<=://[\w.%-]{0,64}:)(?=[^@]*[\p{L}\d])[^@]++"
)
_PRIVATE_KEY = (
    r"(?<=\n)(?<=PRIVATE KEY-----\r?\n)\p{Alnum}[\w+/=]++(?:\r?\n[\w+/=]++)*+"
)
_SECRET_PATTERNS = (
    _WEB_TOKEN,
    _BEARER_TOKEN,
    _URL_PASSWORD,
    _PRIVATE_KEY,
    rf"{SECRET_PREFIX}(?=[\w-]{{0,255}}[0-9A-Z])[\w-]{{16,}}+",
    rf"""(?<=["'])(?<={_SECRET_ASSIGNMENT}["'])(?=[^\s"']*[\p{{L}}\d])[^\s"']{{6,}}+""",
    rf"(?<=[=:] {{0,2}})(?<={_SECRET_ASSIGNMENT})(?=[\w+/-]*\d)[\w+/-]{{8,}}+",
)

# Any text with a structured entity or a secret contains one of these characters or a plain prefix.
_PREFILTER_PATTERN = "[0-9@=:_-]"

# Every name starts with a capitalised word or a title with a full stop, followed by a capital.
_TWO_CAPITALS = (
    rf"\p{{Lu}}\p{{L}}{{1,40}}+(?: |\.(?<=(?:{'|'.join(TITLES)})\.) )\p{{Lu}}"
)


def may_contain_entities(text: Column, given_names: GivenNames) -> Column:
    """Flag texts that may contain entities, with no false negatives. Cheap prefilters run first."""
    passes_prefilter = reduce(
        operator.or_,
        map(text.contains, _PLAIN_PREFIXES),
        text.rlike(_PREFILTER_PATTERN),
    )
    has_structured = passes_prefilter & text.rlike(
        _any_of([*ENTITY_PATTERNS.values(), *_SECRET_PATTERNS])
    )
    has_name = text.rlike(_TWO_CAPITALS) & text.rlike(_full_name(given_names))
    return F.coalesce(has_structured | has_name, F.lit(False))


def person_names(text: Column, given_names: GivenNames) -> Column:
    """Extract the distinct tokens of names signalled by a title, introduction or known given name."""
    names = F.regexp_extract_all(text, F.lit(_full_name(given_names)), 0)
    words = F.flatten(
        F.transform(F.array_distinct(names), lambda name: F.split(name, r"\.? "))
    )
    return F.filter(
        F.array_except(words, F.lit(TITLES)), lambda word: F.length(word) > 1
    )


def mention_pattern(names: Column) -> Column:
    """Build a regex matching structured entities, secrets and every occurrence of `names`."""
    variants = F.concat(names, F.transform(names, lambda name: F.upper(name)))
    longest_first = F.sort_array(variants, asc=False)
    static_pattern = "|".join([*ENTITY_PATTERNS.values(), *_SECRET_PATTERNS])
    alternatives = F.concat_ws("|", F.lit(static_pattern), longest_first)
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))


def normalize_mention(
    mention: Column, names: Column, given_names: GivenNames
) -> Column:
    """Return a mention's entity type (`kind`) and the canonical `value` shared by its variants."""
    known_names = [name.lower() for group in given_names.values() for name in group]
    lowercased = F.lower(mention)

    def make_entity(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    alphanumeric = F.regexp_replace(lowercased, "[^a-z0-9]", "")
    structured_entities = [
        F.when(
            mention.rlike(f"^(?:{pattern})$"),
            make_entity(
                kind, alphanumeric if has_optional_separators(kind) else lowercased
            ),
        )
        for kind, pattern in ENTITY_PATTERNS.items()
    ]
    name = F.lower(
        F.get(F.filter(names, lambda name: F.upper(name) == F.upper(mention)), 0)
    )
    name_entity = F.when(name.isin(known_names), make_entity("given_name", name))
    name_entity = name_entity.when(name.isNotNull(), make_entity("surname", name))
    return F.coalesce(*structured_entities, name_entity, make_entity("secret", mention))


def has_optional_separators(kind: str) -> bool:
    """Return whether separators in this entity type are only formatting."""
    return kind in ("iban", "card", "ssn", "phone")


def _any_of(patterns: Sequence[str]) -> str:
    return f"{_START}(?:{'|'.join(patterns)}){_END}"


def _full_name(given_names: GivenNames) -> str:
    known_names = (
        "|".join(name for group in given_names.values() for name in group) or "(?!)"
    )
    title_prefix = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}(?:{_CAPITALISED_WORD} )?"
    intro_prefix = rf"(?<=(?i:{'|'.join(INTRODUCTIONS)}) ){_CAPITALISED_WORD} "
    name_prefix = rf"{title_prefix}|(?:(?:{known_names}) ){{1,3}}|{intro_prefix}"
    name_pattern = rf"(?:{name_prefix})(?:\p{{Lu}}\. )?{_CAPITALISED_WORD}"
    return f"(?={_TWO_CAPITALS}){_any_of([name_pattern])}"
