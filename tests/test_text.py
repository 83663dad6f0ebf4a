"""Example-based and generative tests for tokenization, negation, stemming and HTML cleaning."""

import random
import sys
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.functions.html import clean_html
from reelmood.functions.morphology import mark_negation, stem
from reelmood.functions.ratings import rating_class
from reelmood.functions.text import normalize, tokenize
from tests import brute_force


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(column_fn, values):
        df = spark.createDataFrame(pa.table({"value": list(values)}))
        return df.select(column_fn("value")).toArrow().column(0).to_pylist()

    return evaluate


def assert_maps(apply, column_fn, cases):
    assert dict(zip(cases, apply(column_fn, cases))) == cases


def negated_tokens(text):
    return mark_negation(tokenize(text))


def test_tokenize(apply):
    cases = {
        None: [""],
        "": [""],
        "!!!": [""],
        " ": [],
        "! !\n": [],
        " a": ["", "a"],
        "a  b ": ["a", "", "b"],
        "Good - not great!": ["good", "", "not", "great"],
        "Isn't 10/10": ["isnt", "1010"],
        "a\nb\tc": ["abc"],
        "Café naïve": ["caf", "nave"],
    }
    assert_maps(apply, tokenize, cases)


def test_tokenize_matches_reference_for_ascii_and_uppercase_characters(apply):
    characters = map(chr, range(sys.maxunicode + 1))
    texts = [f"{c} " for c in characters if c.isascii() or c.lower() != c]
    assert_maps(apply, tokenize, {text: brute_force.tokenize(text) for text in texts})


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("aB1 !\n"), min_size=30))
def test_tokenize_matches_reference_for_raw_and_normalized_text(apply, texts):
    expected = [brute_force.tokenize(text) for text in texts]
    assert apply(tokenize, texts) == expected
    assert apply(lambda text: tokenize(normalize(text)), texts) == expected


def test_mark_negation(apply):
    cases = {
        "Isn't awesome": ["not_awesome"],
        "not - never. Good one": ["", "not_good", "one"],
        "good or not": ["good", "or"],
        "no": [],
        "nothing knot note": ["nothing", "knot", "note"],
        "": [""],
    }
    assert_maps(apply, negated_tokens, cases)


def test_mark_negation_matches_reference_for_short_sequences(apply):
    texts = [
        " ".join(t)
        for n in range(6)
        for t in product(["no", "not", "note", ""], repeat=n)
    ]
    expected = {
        text: brute_force.mark_negation(brute_force.tokenize(text)) for text in texts
    }
    assert_maps(apply, negated_tokens, expected)


def test_stem(apply):
    pairs = (
        "likes:like liked:like liking:like skipped:skip story:stori stories:stori caresses:caress "
        "caress:caress feed:feed agreed:agree bled:bled sing:sing conflated:conflate sized:size "
        "troubled:trouble falling:fall hissing:hiss failing:fail filing:file sky:sky is:is "
        "1990s:1990s not_liked:not_like not_is:not_is :"
    )
    assert_maps(
        apply, stem, {None: None, **dict(pair.split(":") for pair in pairs.split())}
    )


def test_stem_matches_reference_for_short_words(apply):
    bases = [
        "".join(letters) for n in range(5) for letters in product("aeytlsw", repeat=n)
    ]
    words = {base + suffix for base in bases for suffix in ("", "ies", "ed", "ings")}
    assert_maps(apply, stem, {word: brute_force.stem(word) for word in words})


def test_stem_handles_very_long_token(apply):
    assert apply(stem, ["ba" * 200_000 + "ting"]) == ["ba" * 200_000 + "te"]


def test_clean_html(apply):
    cases = {
        None: "",
        " Slow.<br>Very  slow. ": "Slow.Very slow.",
        "A &quot;fair&quot; try": "A 'fair' try",
        "&lt;b&gt;Bold&lt;/b&gt; move <br>": "Bold move ",
        "1 &lt; 2 <> 3": "1 < 2 <> 3",
        "&amp;lt; &amp &apos; &AMP;": "&lt; &amp &apos; &AMP;",
        "&#65;&#x1F600;&#xFEFF;&#10;&#11;&#150;": "A\U0001f600\ufeff &#11;&#150;",
        "\0\fa&nbsp;b <cut off": " a\xa0b ",
    }
    assert_maps(apply, clean_html, cases)


def test_clean_html_matches_reference_for_random_markup(apply):
    # Synthetic HTML fragments, most of them intentionally malformed.
    fragments = [
        *'<>&;#"x0 \t\n\v\0é',
        "amp",
        "lt",
        "&#",
        "&#x",
        "65",
        "D800",
        "110000",
        "9" * 20,
    ]
    rng = random.Random(0)
    texts = {
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    }
    assert_maps(
        apply, clean_html, {text: brute_force.clean_html(text) for text in texts}
    )


def test_rating_class_accepts_out_of_range_ratings(apply):
    cases = {None: None, -2: 1, -1: 0, 0: 1, 3: 1, 4: 2, 7: 2, 8: 3, 11: 3}
    assert_maps(apply, rating_class, cases)
