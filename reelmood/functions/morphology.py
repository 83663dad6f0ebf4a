"""Negation marking and stemming of normalized tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATED_PREFIX = "not_"

# English negators in normalized form, with apostrophes removed.
NEGATORS = (
    "no not never cannot aint arent cant couldnt didnt doesnt dont hadnt hasnt havent isnt "
    "shouldnt wasnt werent wont wouldnt"
).split()

_NEGATOR = f"(?:{'|'.join(NEGATORS)})(?![^ ])"

# Step 1 of M. F. Porter, "An algorithm for suffix stripping" (1980), as ordered regex replacements.
# A "y" after a consonant is a vowel. "|" marks where an -ed or -ing suffix was stripped.
_CONSONANTS = "[^aeiou][^aeiouy]*+"
_HAS_VOWEL = "(?>.*?(?:[aeiou]|(?<=.)y)).*"
_HAS_SYLLABLE = f"(?:{_CONSONANTS})?+[aeiouy][aeiou]*+[^aeiou].*"
_STEM_REWRITES = (
    ("(?<=ss|i)es$|(?<!s)s$", ""),
    (f"^({_HAS_VOWEL})(?:(?<!e)ed|ing)$", "$1|"),
    (f"^({_HAS_SYLLABLE})eed$", "$1ee"),
    (rf"(at|bl|iz|^{_CONSONANTS}[aeiouy][^aeiouwxy])\|", "$1e"),
    (r"(?:([^aeiouylsz])\1)?\|", "$1"),
    (f"^({_HAS_VOWEL})y$", "$1i"),
)
_STEMMABLE = f"^(?:{NEGATED_PREFIX})?+[a-z]{{3,}}+(?<=s|y|ed|ing)$"


def mark_negation(tokens: Column | str) -> Column:
    """Remove each negator and prefix ``not_`` to the next word: ``isnt good`` becomes ``not_good``.

    Empty tokens are skipped and left in place. Consecutive negators add a single prefix.
    """
    joined = F.array_join(F.concat(F.array(F.lit("")), tokens), " ")
    marked = F.regexp_replace(
        joined, f" {_NEGATOR}( ++)(?!{_NEGATOR})(?=[^ ])", f"$1{NEGATED_PREFIX}"
    )
    return F.regexp_extract_all(marked, F.lit(f" (?!{_NEGATOR})([^ ]*)"), 1)


def is_negated(token: Column | str) -> Column:
    """Return whether the token has the prefix added by ``mark_negation``."""
    return F.startswith(token, F.lit(NEGATED_PREFIX))


def stem(token: Column | str) -> Column:
    """Strip plural and participle suffixes, so likes, liked and liking all become ``like``.

    Tokens with a digit or fewer than three characters are unchanged. A ``not_`` prefix is kept.
    """
    word = F.substring_index(token, "_", -1)
    for pattern, replacement in _STEM_REWRITES:
        word = F.regexp_replace(word, pattern, replacement)
    stemmed = F.concat_ws("", F.when(is_negated(token), NEGATED_PREFIX), word)
    return F.coalesce(F.when(F.regexp_like(token, F.lit(_STEMMABLE)), stemmed), token)
