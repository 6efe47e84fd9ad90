"""Normalize organization and facility names for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carespine.functions.fields import null_to_empty

# Legal suffixes and filler words that do not help identify an organization.
STOP_WORDS = "INC LLC LLP PC PA LTD CO THE OF AND CORP CORPORATION GROUP ASSOC ASSOCIATES".split()

# Matches a complete alphanumeric token unless it is a stop word.
_TOKEN_PATTERN = f"(?<![A-Z0-9])(?!(?:{'|'.join(STOP_WORDS)})(?![A-Z0-9]))[A-Z0-9]+"


def tokenize_name(name: Column | str) -> Column:
    """Split a name into uppercase tokens, preserving order and removing stop words.

    Any character outside A-Z and 0-9 is a delimiter, so 'P.C.' yields P and C.
    """
    return F.regexp_extract_all(F.upper(null_to_empty(name)), F.lit(_TOKEN_PATTERN), 0)


def match_name(name: Column | str) -> Column:
    """Return the normalized name: `tokenize_name` tokens joined by spaces, or '' if none."""
    return F.array_join(tokenize_name(name), " ")


def name_key(name: Column | str) -> Column:
    """Return the normalized name with sorted tokens, so that comparisons ignore word order."""
    return F.array_join(F.sort_array(tokenize_name(name)), " ")
