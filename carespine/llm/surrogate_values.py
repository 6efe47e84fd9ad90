"""Column expressions that generate keyed, format-preserving surrogates for PII.

Digits are replaced with digits, and letters with vowels or consonants of the same script and case.
Parts that only identify the type of a value are preserved: a top-level domain, a country code, a
card's first digit, a credential's prefix, a name's gendered suffix. Check digits are recomputed.
"""

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespine.llm.entities import (
    SECRET_PREFIX,
    ENTITY_PATTERNS,
    GivenNames,
    has_optional_separators,
)

# If no unused surrogate is found within this many attempts, candidates get progressively longer.
MAX_FORMAT_PRESERVING_ATTEMPTS = 64

# (character class, replacement alphabet) pairs, matched in order.
_ALPHABETS = (
    (r"\d", "0123456789"),
    ("(?iu)[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghklmnprstvz"),
    ("(?iu)[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстх"),
    ("(?iu)[αάεέηήιίοόυύωώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", "بتجحدرسعفقكلمن"),
    (r"\p{IsHebrew}", "בגדהזחלמסקרשת"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵吴周明华文安"),
    (r"\p{IsHiragana}", "あかさたなはまやらわきしちみ"),
    (r"\p{IsKatakana}", "アカサタナハマヤラワキシチミ"),
    (r"\p{IsHangul}", "김이박최정강조윤민서준지현우"),
    (r"\p{IsArmenian}", "աբգդեզիլկմնպստ"),
    (r"\p{IsGeorgian}", "აბგდევზილმნორს"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमरलवस"),
    (r"\p{IsThai}", "กขคงจชดตนบมรลส"),
    (r"\p{L}", "bcdfghklmnprstvz"),
)

# Gendered suffixes of Slavic, Greek and Icelandic surnames, and of unlisted given names.
_GENDERED_SUFFIXES = (
    "ова|ева|ина|ская|ов|ев|ин|ский|ova|eva|ov|ev|ska|ski|ος|ης|ας|ου|dóttir|son"
    "|a|o|ette|а|я|й|α|η"
)

# Match one- and two-digit country calling codes, falling back to three digits.
_CALLING_CODE = "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|..."

# Prefixes and suffixes to leave unchanged, by entity kind.
_PRESERVED_PREFIX_PATTERNS = {
    "iban": "^..",
    "card": "^(?:3.|.)",
    "phone": f"^(?=.{{11}})(?:{_CALLING_CODE})",
    "secret": f"^{SECRET_PREFIX}(?=.{{16}})",
}
_PRESERVED_SUFFIX_PATTERNS = {
    "email": r"\.[^.]+$",
    "surname": f"(?<=...)(?:{_GENDERED_SUFFIXES})$",
}


def with_surrogate_candidates(attempts: DataFrame, key: str) -> DataFrame:
    """Add a candidate `surrogate` and its `seed` to each (kind, value, attempt) row."""
    kind = F.col("kind")
    value = F.col("value")
    seed = F.col("seed")
    message = F.concat_ws(":", kind, F.col("attempt").cast("string"), value)
    seeded = attempts.select(
        "*",
        _hmac_sha256(key, message).alias("seed"),
        _preserved_length(_PRESERVED_PREFIX_PATTERNS).alias("head"),
        (F.length(value) - _preserved_length(_PRESERVED_SUFFIX_PATTERNS)).alias("tail"),
        (kind.isin("ipv6", "secret") & value.rlike("^[0-9A-Fa-f:-]+$")).alias("is_hex"),
    )

    def mask_char(char: Column, index: Column) -> Column:
        is_preserved = (index < F.col("head")) | (index >= F.col("tail"))
        replacement = _substitute_char(char, F.xxhash64(seed, index), F.col("is_hex"))
        return F.when(is_preserved, char).otherwise(replacement)

    masked = seeded.withColumn(
        "drawn", F.array_join(F.transform(_split_chars(value), mask_char), "")
    )
    surrogate = (
        F.when(kind == "card", _with_luhn_check_digit(F.col("drawn")))
        .when(kind == "iban", _with_iban_check_digits(F.col("drawn")))
        .when(kind == "ipv4", _generate_ipv4_surrogate(value, seed))
        .otherwise(F.col("drawn"))
    )
    suffix_length = F.floor(F.col("attempt") / MAX_FORMAT_PRESERVING_ATTEMPTS).cast(
        "int"
    )
    suffix = F.right(F.xxhash64(seed).cast("string"), suffix_length)
    return masked.select(
        *attempts.columns, seed, F.concat(surrogate, suffix).alias("surrogate")
    )


def build_given_name_mapping(
    given_names: GivenNames, key: str
) -> list[tuple[str, str]]:
    """Map each given name to the next in its group in HMAC order: one-to-one, never to itself."""
    all_names = [name for group in given_names.values() for name in group]
    if len(set(all_names)) < len(all_names) or not all(
        name.isalpha() for name in all_names
    ):
        raise ValueError("given names must be single words, each listed once")
    if any(len(group) < 2 for group in given_names.values()):
        raise ValueError("each group needs at least two given names")
    mapping = []
    for group in given_names.values():
        names = [name.lower() for name in group]
        names.sort(key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        mapping += zip(names, names[1:] + names[:1])
    return mapping


def apply_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the separators and capitalization of the original mention."""
    has_separators = kind.isin(
        [name for name in ENTITY_PATTERNS if has_optional_separators(name)]
    )

    def normalized_length(part: Column) -> Column:
        return F.length(
            F.when(has_separators, F.regexp_replace(part, r"\W", "")).otherwise(part)
        )

    def format_char(char: Column, index: Column) -> Column:
        new_char = F.substring(
            surrogate, normalized_length(F.left(mention, index)) + 1, F.lit(1)
        )
        return F.when(has_separators & char.rlike(r"\W"), char).otherwise(
            _match_case(new_char, char)
        )

    suffix = F.substr(surrogate, normalized_length(mention) + 1)
    formatted = F.concat(
        F.array_join(F.transform(_split_chars(mention), format_char), ""), suffix
    )
    uppercased = F.when(mention == F.upper(mention), F.upper(surrogate))
    return (
        F.when(kind == "secret", surrogate)
        .when(kind == "given_name", uppercased.otherwise(F.initcap(surrogate)))
        .otherwise(formatted)
    )


def _hmac_sha256(key: str, message: Column) -> Column:
    """Compute HMAC-SHA-256, using the SHA-256 digest of `key` as the HMAC key."""
    block = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    for pad in (0x36, 0x5C):
        padded = F.lit(bytes(byte ^ pad for byte in block))
        message = F.unhex(F.sha2(F.concat(padded, message.cast("binary")), 256))
    return message


def _preserved_length(patterns: dict[str, str]) -> Column:
    lengths = [
        F.when(F.col("kind") == kind, F.length(F.regexp_extract("value", pattern, 0)))
        for kind, pattern in patterns.items()
    ]
    return F.coalesce(*lengths, F.lit(0))


def _split_chars(value: Column) -> Column:
    return F.split(value, "")


def _match_case(char: Column, reference: Column) -> Column:
    return F.when(reference != F.lower(reference), F.upper(char)).otherwise(char)


def _substitute_char(char: Column, hash_value: Column, is_hex: Column) -> Column:
    def sample_from(alphabet: str) -> Column:
        return F.get(
            _split_chars(F.lit(alphabet)), F.pmod(hash_value, len(alphabet)).cast("int")
        )

    replacement = F.when(is_hex & char.rlike("[A-Fa-f]"), sample_from("abcdef"))
    for pattern, alphabet in _ALPHABETS:
        replacement = replacement.when(char.rlike(pattern), sample_from(alphabet))
    return _match_case(replacement.otherwise(char), char)


def _with_luhn_check_digit(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (2 - index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    payload = F.left(number, F.length(number) - 1)
    weighted_digits = F.transform(_split_chars(F.reverse(payload)), weight_digit)
    total = F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
    return F.concat(payload, F.pmod(-total, 10).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    def update_mod97(acc: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (acc * F.when(number > 9, 100).otherwise(10) + number) % 97

    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    remainder = F.aggregate(
        _split_chars(F.concat(account, country, F.lit("00"))), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ipv4_surrogate(address: Column, seed: Column) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count until many attempts fail."""

    def generate_octet(octet: Column, index: Column) -> Column:
        hash_value = F.xxhash64(seed, index)
        num_digits = F.length(octet)
        return (
            F.when(
                F.col("attempt") >= MAX_FORMAT_PRESERVING_ATTEMPTS // 2,
                F.pmod(hash_value, 254) + 1,
            )
            .when(num_digits == 1, F.pmod(hash_value, 9) + 1)
            .when(num_digits == 2, F.pmod(hash_value, 90) + 10)
            .otherwise(F.pmod(hash_value, 155) + 100)
        ).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")
