"""Small test tables covering edge cases. All reviews, pages and posts are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelmood.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}

WORDS_BY_LABEL = {
    0: "seen it once long film".split(),
    1: "awful boring hated worst film not good".split(),
    2: "fine okay stories film liked".split(),
    3: "great loved superb film isn't boring likes".split(),
}
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "!!!",
        "! !",
        " padded  twice ",
        "tab\tand\nbreak",
        "Café naïve",
        "映画 🎥",
    ),
    *(
        "not",
        "never not  good",
        'a "quote"; back\\',
        "\u0130t \u212aept",
        "good " * 400,
    ),
]


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after midnight UTC on Monday, 4 March 2024."""
    return datetime(2024, 3, 4, tzinfo=timezone.utc) + timedelta(hours=hours)


def listing(*movie_ids: str) -> str:
    return "".join(f'<a href="/title/{movie_id}/">Name</a>' for movie_id in movie_ids)


def make_pagination_html(*offsets: int | str) -> str:
    return " ".join(
        f'<a title="1" href="reviews?start={offset}">[1]</a>' for offset in offsets
    )


def block(title: str, stars: int | str | None, body: str = "Text") -> str:
    rating_html = "" if stars is None else f'<img alt="{stars}/10">'
    return f'<hr size="1"><div><h2>{title}</h2>{rating_html}</div><p>{body}</p>'


def line(review_id: int | str, title: str, label: int | str = 1, url: str = "u") -> str:
    return f'{review_id};"m";"{url}";2;{label};"{title}";"body"'


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting Python workers in tests."""
    return spark.createDataFrame(_to_arrow(rows, schema))


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(rows, SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def make_text(label: int | None = None) -> str | None:
        if rng.random() < 0.2:
            return rng.choice(EDGE_CASE_TEXTS)
        words = WORDS_BY_LABEL[rng.randrange(4) if label is None else label]
        rare_word = f"w{rng.randrange(60)}"
        return " ".join([*rng.choices(words, k=rng.randint(1, 5)), rare_word])

    labels = [rng.randrange(4) for _ in range(120)]
    reviews = [
        (
            n - 20,
            rng.choice("aaabcd"),
            "u",
            rng.randint(-1, 11),
            label,
            make_text(label),
            make_text(label),
        )
        for n, label in enumerate(labels)
    ]
    reviews.append((2**40 + 1, "lone", "u", 5, 7, "a class of its own", None))
    return {
        "reviews": reviews,
        "phrases": list(
            enumerate(
                [*EDGE_CASE_TEXTS, "zzz unheard", *(make_text() for _ in range(30))]
            )
        ),
        "labelled_posts": [
            (n, make_text(label), label or None) for n, label in enumerate(labels[:40])
        ],
        "documents": [(n, make_text()) for n in range(20)],
        "labels": [(n, rng.choice([0, 1, None])) for n in range(5, 25)],
        "posts": _make_posts(rng, make_text),
        **_make_tracking_tables(),
        **_make_crawl_tables(),
        "corpus_lines": _make_corpus_lines(),
    }


def _to_arrow(rows: list[tuple], ddl: str) -> pa.Table:
    fields = [field.split() for field in ddl.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _make_posts(rng: random.Random, make_text) -> list[tuple]:
    tags = [
        "#Alpha",
        "#alpha#ALPHA2",
        "#shared #Fans",
        "#BÊTA #ad",
        "#alphabet",
        "#late #ad",
        "",
    ]
    posts = []
    for post_id in range(300):
        event_hour = rng.randrange(6 * 24 * 2) / 2
        delay_hours = rng.choice([0, 0, 0, 1, 1.001, -2, 70])
        text = rng.choice([None, *[f"{make_text()} {rng.choice(tags)}"] * 20])
        posts.append(
            (
                post_id,
                rng.choice([1, 1, 1, 2, 3, 4, None]),
                rng.choice([None, *[at(event_hour)] * 15]),
                at(event_hour + delay_hours),
                rng.choice([None, None, 0, rng.randrange(320)]),
                rng.choice(["en", "und", None]),
                text,
            )
        )
    root_post = (
        1000,
        5,
        at(1) + timedelta(microseconds=1),
        at(1),
        None,
        "en",
        "great #alpha #shared",
    )
    parent_ids = {1001 + n: 1000 + n for n in range(21)} | {
        2000: 2001,
        2001: 2000,
        2002: 2002,
    }
    replies = [
        (n, 6, at(2), at(2), parent_id, "en", make_text())
        for n, parent_id in parent_ids.items()
    ]
    return [*posts, root_post, *replies, *posts[::7], replies[0]]


def _make_tracking_tables() -> dict[str, list[tuple]]:
    return {
        "premieres": [
            (1, "a", "pl", date(2024, 3, 8), ["Alpha", "alpha", "Alpha2", None, ""]),
            (2, "a", "pl", date(2024, 3, 10), ["Shared"]),
            (3, "b", "pl", date(2024, 3, 9), ["shared", "Bêta"]),
            (4, "b", "de", date(2024, 3, 6), None),
            (5, "quiet", "pl", date(2024, 3, 8), []),
            (6, "undated", "pl", None, ["never"]),
        ],
        "hashtag_edits": [
            (1, "a", "ALPHA", False, at(48)),
            (2, "a", "alpha", True, at(96)),
            (3, "a", "alpha", True, at(24)),
            (4, "c", "Late", False, at(50)),
            (5, "c", "late", True, at(50)),
            (6, "b", "unused", False, at(1)),
        ],
    }


def _make_crawl_tables() -> dict[str, list[tuple]]:
    entities = "&lt;b&gt;&amp;lt; &#65;&#x1F600;&#0;&#xD800;&#99999999999; &apos;&nbsp;&Amp; 1 < 2"
    reviews_html = block("Dull &amp; long", 3, " Slow.<br>Very\r\n slow. ") + block(
        "Fine; just fine", 4
    )
    fetches = [
        (
            "a",
            0,
            1,
            make_pagination_html(30, "0010", 0, 2**31)
            + reviews_html
            + make_pagination_html(30),
        ),
        ("a", 0, 9, None),
        ("a", 10, 1, make_pagination_html(20, 0) + block("superseded", 1)),
        ("a", 10, 1, make_pagination_html(20, 40) + block("A <i>gem</i>", 8, entities)),
        ("a", 10, 0, make_pagination_html(70) + block("older, stored last", 1)),
        (
            "a",
            30,
            2,
            make_pagination_html(50, 40)
            + block("No stars", None)
            + block("great", "9" * 12, "<a"),
        ),
        ("a", 40, 25, ""),
        ("a", 40, 26, None),
        ("a", 50, 27, "<hr><div><h2>restyled</h2></div><p>bare rule</p>"),
        ("a", 70, 27, make_pagination_html(0) + block("orphan", 10)),
        (
            "b",
            0,
            30,
            block("loved it", 11) + block("awful", 0) + '<hr a="1"><div><h2>cut',
        ),
        ('quo"te', 0, 30, block("cannot be written", 9)),
        ("semi;colon", 0, 30, block("shifts the plain split", 9)),
        ("unlisted", 0, 50, block("unlisted", 5)),
        ("failed", 0, 50, None),
    ]
    listings = [
        (2, listing("b", 'quo"te', "semi;colon", "a")),
        (1, listing("a", "new#offset", "a")),
        (3, None),
        (3, "<p>none"),
    ]
    return {
        "review_pages": [
            (
                n,
                movie_id,
                offset,
                f"http://films.example/{movie_id}/{offset}",
                at(hours),
                html,
            )
            for n, (movie_id, offset, hours, html) in enumerate(fetches)
        ],
        "listing_pages": [
            (n, page_no, "u", at(0), html) for n, (page_no, html) in enumerate(listings)
        ],
        "pages": [
            (n, "u", html)
            for n, html in enumerate([entities, reviews_html, *EDGE_CASE_TEXTS])
        ],
        "title_catalog": [
            ("a", "A", "feature", 2000, 10000, 8.0),
            ("b", None, "feature", 2020, 99999, 2.0),
            ("B", "B", "feature", 2020, 99999, 2.0),
            ("c", "C", "Feature", 2020, 99999, 5.0),
            ("d", "D", "feature", None, 99999, 5.0),
            ("e", "E", "feature", 2020, 9999, 8.1),
        ],
    }


def _make_corpus_lines() -> list[tuple]:
    # Many of these lines are intentionally malformed.
    lines_by_file = {
        "comments-20240304-0740.csv": [
            *(
                line(0, "awful film"),
                line(1, "Fine; just fine", 2),
                line(2, "gone", 3, url="v"),
            ),
            *(
                "",
                ";;;;;;",
                "1;a;b;2;1",
                "1;a;b;2;1;",
                "1;a;b;2;1;;x",
                "3;m;w;-1;0;bare;",
            ),
            *(
                line("x", "t"),
                line("+4", "plus"),
                line(2**31, "big"),
                line(2**63, "huge"),
            ),
            *(
                line(5, "good", "3.0"),
                line(6, "t", "good"),
                line(7, 'in"ner'),
                line(8, "t") + ";x",
            ),
            *(
                line(9, "t") + ';"',
                line(" 9", "t"),
                line("-007", "back\\", "-0"),
                line("٣", "t"),
            ),
        ],
        "comments-20240306-1200.csv": [
            *(line(0, "loved it", 3), line(0, "loved it", 3), line(1, "loved it", 3)),
            *(
                line(2, "", 2),
                line(3, "t", "?", url="v"),
                line(4, "half", "2.5", url="x"),
            ),
        ],
        "comments-20240230-0000.csv": [line(0, "no such day", url="v")],
        "odd +%41=name.txt": [line(0, "superb", 3, url="y")],
    }
    return [
        (name, n, raw)
        for name, lines in lines_by_file.items()
        for n, raw in enumerate(lines, 1)
    ]
