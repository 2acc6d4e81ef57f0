"""Tokenise and stem titles for matching and model training."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LETTER = r"[\p{L}\p{M}]"
_NUMBER = r"\p{Nd}+"


def extract_tokens(text: str) -> Column:
    """Extract distinct lower-case alphanumeric tokens without further normalisation."""
    return F.expr(
        rf"array_distinct(regexp_extract_all(lower({text}), r'[\p{{L}}\p{{Nd}}]+', 0))"
    )


def words_of(text: str) -> Column:
    """Split text into lower-case words and numbers, so ``ZZN-448`` and ``zzn448`` match."""
    return _extract_matches(text, rf"{_LETTER}+|{_NUMBER}")


def extract_stems(text: str) -> Column:
    """Stem words to five letters, as sellers abbreviate to about that length and suffixes vary."""
    return _extract_matches(text, rf"(?<!{_LETTER}){_LETTER}{{1,5}}|{_NUMBER}")


def _extract_matches(text: str, pattern: str) -> Column:
    return F.expr(
        f"regexp_extract_all(replace(lower({text}), 'ё', 'е'), r'{pattern}', 0)"
    )
