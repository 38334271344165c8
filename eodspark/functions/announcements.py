"""Patterns that read corporate-action announcement text.

All patterns run on the trimmed, upper-cased purpose text and keep the
conventions of the announcement files: the first rupee amount in a split
text is the old face value even when it belongs to a dividend, a quoted
premium counts as the whole offer price, and bonus debentures count as
shares. Reviewers catch such cases before an action is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts: digits with an optional decimal part.
NUM = r"\d+(?:\.\d+)?"

# Split: old face value is the first rupee amount anywhere, new the one after TO.
SPLIT_MARKER = "FACE VALUE SPLIT"
SPLIT_OLD = r"R[SE]\.?\s*(" + NUM + ")"
SPLIT_NEW = r"TO\s+R[SE]\.?\s*(" + NUM + ")"

# Bonus new:old, optionally as debentures.
BONUS_MARKER = "BONUS"
BONUS_RATIO = r"BONUS(?:\s+DEBENTURES)?\s+(\d+)\s*:\s*(\d+)"

# Rights new:old, priced at the first rupee amount anywhere.
RIGHTS_MARKER = "RIGHTS"
RIGHTS_RATIO = r"RIGHTS(?:-EQ)?\s*(\d+)\s*:\s*(\d+)"
RIGHTS_PRICE = SPLIT_OLD

# Legs of a rights issue offered at several prices: new:old ... @ ... RS price.
RIGHTS_LEG = r"(\d+):(\d+).*?@.*?RS\s*(" + NUM + ")"

# Dividend per share: a rupee amount after the word, with no other figure between.
DIVIDEND_AMOUNT = r"DIVIDEND[^0-9/]*" + SPLIT_OLD


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Group of the leftmost match, or null when there is none."""
    found = F.regexp_extract(text, pattern, group)
    return F.when(text.rlike(pattern), found)


def all_matches(text: Column, pattern: str, group: int) -> Column:
    """Group of every non-overlapping match, left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
