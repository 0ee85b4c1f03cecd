"""Expressions that repair, split, normalize and truncate manually entered text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder displayed for values that are missing from the source.
MISSING_PLACEHOLDER = "N/A"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that spreadsheets and data tools write for a missing value.
MISSING_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Text is only treated as mojibake (incorrectly decoded UTF-8) if it contains one of these characters.
MOJIBAKE_MARKERS = "ÃâÂÑñ"

# Windows-1252 differs from Latin-1 in bytes 0x80 to 0x9F. These are the assigned bytes decoded in each encoding.
CP1252_CHARACTERS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
CP1252_AS_LATIN1 = CP1252_CHARACTERS.encode("cp1252").decode("latin-1")

# The accented letters of Spanish and Catalan, and their ASCII equivalents.
ACCENTED_LETTERS = "àáèéíïòóúüñç"
PLAIN_LETTERS = "aaeeiioouunc"


def repair_text(text: Column) -> Column:
    """Repair one layer of mojibake (UTF-8 decoded as Latin-1 or Windows-1252); leave other text unchanged."""
    # Each marker is a UTF-8 lead byte, so valid text is ruled out early when no continuation byte follows.
    mojibake_lookahead = rf"(?=[^{MOJIBAKE_MARKERS}]*+.[\x80-\xBF{CP1252_CHARACTERS}])"
    encodable_pattern = rf"(?:[\x00-\xFF]*+|[\x00-\x7F\xA0-\xFF{CP1252_CHARACTERS}]*+)"
    latin1_text = F.translate(text, CP1252_CHARACTERS, CP1252_AS_LATIN1)
    raw_bytes = F.encode(
        F.when(
            text.rlike(rf"\A{mojibake_lookahead}{encodable_pattern}\z"), latin1_text
        ),
        "ISO-8859-1",
    )
    return F.coalesce(F.try_validate_utf8(raw_bytes.cast("string")), text)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def split_list(text: Column) -> Column:
    """Split a comma-separated list into stripped, non-empty items, in order. Null returns an empty array."""
    boundary_char = f"[^,{WHITE_SPACE}]"
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")),
        F.lit(f"{boundary_char}(?:[^,]*{boundary_char})?"),
        0,
    )


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase the text and remove accents. Null returns an empty string."""
    return F.translate(
        F.lower(F.coalesce(text, F.lit(""))), ACCENTED_LETTERS, PLAIN_LETTERS
    )


def fold(text: Column) -> Column:
    """Normalize text to lowercase ASCII letters and digits, so that matching ignores case, accents and spacing."""
    return F.regexp_replace(fold_case_and_accents(text), "[^a-z0-9]+", "")


def truncate_text(text: Column, max_length: int, suffix: str = "") -> Column:
    """Truncate text to ``max_length`` code points, appending ``suffix`` if it was truncated."""
    truncated = F.concat(F.substring(text, 1, max_length), F.lit(suffix))
    return F.when(F.length(text) > max_length, truncated).otherwise(text)


def null_if_missing(text: Column) -> Column:
    """Replace text that exactly matches one of the ``MISSING_TOKENS`` with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def or_default(value: Column | str, default: object) -> Column:
    return F.coalesce(value, F.lit(default))


def id_text(identifier: Column) -> Column:
    """Format an ID for display: '' if missing, and without the trailing '.0' left by a float conversion."""
    is_float = F.typeof(identifier).isin("double", "float")
    number = identifier.try_cast("double")
    # A direct cast to string would format a large integer in scientific notation, such as '1.2345678E7'.
    digits = identifier.try_cast("decimal(38,0)").cast("string")
    from_float = F.when(F.isnan(number), "").when(number % 1 == 0, digits)
    from_text = F.regexp_replace(identifier.cast("string"), r"\.0\z", "")
    return F.coalesce(F.when(is_float, from_float), from_text, F.lit(""))


def find_keywords(text: Column, keywords: Sequence[str]) -> Column:
    """Return the distinct keywords found in the text, ignoring case, in the order given."""
    lowercase_text = F.lower(text)
    matches = [
        F.when(lowercase_text.contains(keyword.lower()), keyword)
        for keyword in dict.fromkeys(keywords)
    ]
    return F.array_compact(F.array(*matches).cast("array<string>"))


def look_up(
    key: Column, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Look up the key in a small constant mapping, falling back to ``default``."""
    map_literal = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return or_default(F.try_element_at(map_literal, key), default)
