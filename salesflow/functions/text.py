"""Text cleaning and normalisation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders for missing values in exported files.
MISSING_TOKENS = ("", "N/A", "NULL", "None")

# Matches any character except Unicode letters, numbers, whitespace, underscores, commas and full stops.
SYMBOL = r"[^\p{L}\p{N}\p{Z}\t-\r\x1c-\x1f\x85_,.]"


def clean_text(text: Column) -> Column:
    """Remove emoji, symbols, combining marks and punctuation other than underscores, commas and full stops."""
    return F.regexp_replace(text, f"{SYMBOL}+", "")


def default_text(text: Column, default: str) -> Column:
    """Replace nulls with ``default``, preserving empty strings."""
    return F.coalesce(text, F.lit(default))


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return F.when(~text.isin(*tokens), text)


def standardize_status(status: Column) -> Column:
    """Uppercase an order status, preserving whitespace."""
    return F.upper(status)


def lower_category(category: Column) -> Column:
    """Lowercase a product category, preserving whitespace."""
    return F.lower(category)


def fold_label(text: Column) -> Column:
    """Trim spaces and lowercase a label for comparison, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def extract_digits(text: Column) -> Column:
    """Extract the ASCII digits from ``text``, returning null if there are none."""
    return F.nullif(F.regexp_replace(text, "[^0-9]+", ""), F.lit(""))


def words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase letter sequences, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
