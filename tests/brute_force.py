"""Pure Python reference implementations, written for clarity, for verifying the Spark code."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from html.entities import name2codepoint

from reelmood.functions.morphology import NEGATORS


def tokenize(text: str | None) -> list[str]:
    normalized = re.sub("[^a-z0-9 ]", "", (text or "").lower())
    tokens = normalized.split(" ")
    while normalized and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def mark_negation(tokens: list[str]) -> list[str]:
    marked, negate_next = [], False
    for token in tokens:
        if token in NEGATORS:
            negate_next = True
        elif token and negate_next:
            marked.append(f"not_{token}")
            negate_next = False
        else:
            marked.append(token)
    return marked


def stem(word: str) -> str:
    if len(word) < 3 or not word.isalpha():
        return word
    if word.endswith(("sses", "ies")):
        word = word[:-2]
    elif not word.endswith("ss"):
        word = word.removesuffix("s")
    base = re.sub("(eed|ed|ing)$", "", word)
    if word.endswith("eed"):
        word = f"{base}ee" if "vc" in _consonant_vowel_pattern(base) else word
    elif base != word and "v" in _consonant_vowel_pattern(base):
        word = _fix_stem_ending(base)
    return (
        f"{word[:-1]}i"
        if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1])
        else word
    )


def _fix_stem_ending(base: str) -> str:
    pattern = _consonant_vowel_pattern(base)
    if pattern.endswith("cc") and base[-1] == base[-2]:
        return base if base[-1] in "lsz" else base[:-1]
    is_short = (
        pattern.count("vc") == 1 and pattern.endswith("cvc") and base[-1] not in "wxy"
    )
    return f"{base}e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _consonant_vowel_pattern(word: str) -> str:
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def bag(text: str | None) -> Counter:
    return Counter(tokenize(text))


class ReferenceNaiveBayes:
    """Multinomial naive Bayes trained on ``(label, text)`` or ``(label, text, weight)`` tuples."""

    def __init__(self, examples, features=bag, smoothing=1.0):
        self.features = features
        self.smoothing = smoothing
        self.docs = Counter()
        self.counts = defaultdict(Counter)
        for label, text, *weight in examples:
            self.docs[label] += math.prod(weight)
            for term, frequency in features(text).items():
                self.counts[label][term] += frequency * math.prod(weight)
        self.vocabulary = set().union(*self.counts.values())

    def scores(self, text) -> dict:
        alpha, scores = self.smoothing, {}
        known_terms = {
            term: n
            for term, n in self.features(text).items()
            if term in self.vocabulary
        }
        prior_denominator = self.docs.total() + alpha * len(self.docs)
        for label, n_docs in self.docs.items():
            counts = self.counts[label]
            total = counts.total() + alpha * len(self.vocabulary)
            log_likelihood = sum(
                n * math.log((counts[term] + alpha) / total)
                for term, n in known_terms.items()
            )
            scores[label] = (
                math.log((n_docs + alpha) / prior_denominator) + log_likelihood
            )
        return scores

    def probabilities(self, text) -> dict:
        scores = self.scores(text)
        exp_scores = {
            label: math.exp(score - max(scores.values()))
            for label, score in scores.items()
        }
        return {
            label: value / sum(exp_scores.values())
            for label, value in exp_scores.items()
        }

    def predict(self, text):
        scores = self.scores(text)
        max_score = max(scores.values(), default=0)
        return min(
            (label for label in scores if scores[label] >= max_score - 1e-9),
            default=None,
        )

    def tested(self, examples) -> tuple:
        """Return the number of examples, the number of correct predictions and the accuracy."""
        n_correct = sum(self.predict(text) == label for label, text in examples)
        return len(examples), n_correct, n_correct / len(examples)


def clean_html(html: str | None) -> str:
    text = re.sub(
        "&(#?[A-Za-z0-9]+);", _decode_entity, (html or "").strip(" \t\n\r\0\v")
    )
    text = re.sub(r"<[^\s>][^>]*(>|\Z)", "", text, flags=re.ASCII)
    return re.sub(r"\s+", " ", text.replace('"', "'"), flags=re.ASCII)


def _decode_entity(entity: re.Match) -> str:
    name = entity[1]
    if re.fullmatch("#[0-9]+", name):
        codepoint = int(name[1:])
    elif re.fullmatch("#[xX][0-9a-fA-F]+", name):
        codepoint = int(name[2:], 16)
    else:
        codepoint = name2codepoint.get(name, 0)
    is_control = (
        codepoint < 32 and codepoint not in (9, 10, 13)
    ) or 127 <= codepoint < 160
    return (
        entity[0]
        if is_control or 0xD800 <= codepoint <= 0xDFFF or codepoint > 0x10FFFF
        else chr(codepoint)
    )
