"""The corpus text format: one review per line, with no header and no escaping::

    review_id;"movie_id";"url";rating;label;"title";"body"

There are two readers. ``parse_reviews`` respects quotes and checks all seven fields.
``parse_examples`` is the plain split that training has always used: it cuts at every ``;``, so it
shortens a title that holds one, and it looks at three fields only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.plans.lineage import materialize
from reelmood.sources.folders import Folder

FIELDS = {
    "review_id": "bigint",
    "movie_id": "string",
    "url": "string",
    "rating": "int",
    "label": "int",
    "title": "string",
    "body": "string",
}

# The next field and its closing separator: quoted with no quote inside, or bare.
_NEXT_FIELD_PATTERN = r'\G("[^"]*+"|[^;"]*+);'


@dataclass(frozen=True)
class ValidationResult:
    """Rows with a ``problem``, which is null for a good row, and what each kind keeps of them."""

    checked: DataFrame
    accepted_columns: list[str]
    original_columns: list[str]

    @property
    def accepted(self) -> DataFrame:
        return self.checked.filter("problem IS NULL").select(self.accepted_columns)

    @property
    def rejected(self) -> DataFrame:
        return self.checked.filter("problem IS NOT NULL").select(
            *self.original_columns, "problem"
        )

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.accepted, self.rejected))

    def keeping(self, *accepted_columns: str) -> ValidationResult:
        return replace(self, accepted_columns=list(accepted_columns))

    def computed_once(self) -> ValidationResult:
        """The same, from one checkpoint that holds just the columns which each row keeps."""
        is_good = F.isnull("problem")
        good = self.accepted_columns
        bad = self.original_columns
        needed = (
            F.when(
                F.when(is_good, name in good).otherwise(name in bad), F.col(name)
            ).alias(name)
            for name in dict.fromkeys(good + bad)
        )
        return replace(
            self, checked=materialize(self.checked.select(*needed, "problem"))
        )

    def write(
        self, folder: Folder, name: str, quarantine: str, file_format: str
    ) -> None:
        """In one pass, store the accepted rows as ``name`` and the others as a Parquet table.

        Until they are divided, a rejected row travels as JSON in a text column of the accepted.
        """
        is_good = F.isnull("problem")
        rejected = self.rejected.schema
        carrier = next(
            column for column, kind in self.accepted.dtypes if kind == "string"
        )
        values = {
            column: F.when(is_good, F.col(column)) for column in self.accepted_columns
        }
        values[carrier] = values[carrier].otherwise(
            F.to_json(F.struct(*rejected.names))
        )
        rows = self.checked.select(
            *(v.alias(c) for c, v in values.items()), is_good.alias("good")
        )
        with folder.dividing(name, rows, "good", file_format) as others:
            unpacked = F.from_json(carrier, rejected, {"mode": "FAILFAST"}).alias("row")
            folder.write_table(quarantine, others.select(unpacked).select("row.*"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the seven fields of ``raw_line`` and a ``problem``, which is null for a valid line."""
    # A line feed is added as a last field. It is reached only if all before it are well formed.
    fields = F.regexp_extract_all(
        F.concat("raw_line", F.lit(";\n;")), F.lit(_NEXT_FIELD_PATTERN), 1
    )
    values = [
        (
            f"""btrim(get(_fields, {i}), '"') AS {name}"""
            if kind == "string"
            else f"{_parse_number_sql(i, '-?[0-9]+', kind)} AS {name}"
        )
        for i, (name, kind) in enumerate(FIELDS.items())
    ]
    problem = F.when(
        F.expr(
            f"size(_fields) != {len(FIELDS) + 1} OR _fields[{len(FIELDS)}] != '\\n'"
        ),
        "not seven well-formed fields",
    )
    for name, kind in FIELDS.items():
        if kind != "string":
            problem = problem.when(F.isnull(name), f"{name} is not a valid {kind}")
    typed = _with_fields(lines, fields).selectExpr("*", *values)
    return typed.withColumn("problem", problem).drop("_fields")


def parse_reviews(lines: DataFrame) -> ValidationResult:
    """Read lines strictly. Accepted rows keep their columns and gain the seven typed fields."""
    return _to_validation_result(validate_lines(lines), lines.columns)


def parse_examples(lines: DataFrame) -> ValidationResult:
    """Read lines by the plain split. Accepted rows gain ``doc_id``, ``text`` and ``label``.

    The text keeps its quote marks, which tokenizing deletes. The label is taken as written.
    """
    typed = _with_fields(lines, F.split("raw_line", ";", 7)).selectExpr(
        "*",
        f"{_parse_number_sql(0, '[+-]?[0-9]+', 'int')} + 0L AS doc_id",
        "get(_fields, 5) AS text",
        f"{_parse_number_sql(4, '-?[0-9]+([.][0-9]+)?', 'double')} + 0D AS label",
    )
    # Trailing empty fields do not count, so an empty sixth field needs a filled one after it.
    has_text = "text != '' OR btrim(get(_fields, 6), ';') != ''"
    problem = F.expr(
        f"CASE WHEN ({has_text}) IS NOT TRUE THEN 'fewer than six fields' "
        "WHEN doc_id IS NULL THEN 'the id is not a valid int' "
        "WHEN label IS NULL THEN 'the label is not a number' END"
    )
    return _to_validation_result(
        typed.withColumn("problem", problem).drop("_fields"), lines.columns
    )


def format_reviews(reviews: DataFrame) -> ValidationResult:
    """Turn reviews into ``raw_line``s, rejecting those with a double quote or a line break."""
    strings = [name for name, kind in FIELDS.items() if kind == "string"]
    numbers = [name for name in FIELDS if name not in strings]
    unwritable = " OR ".join(
        f"contains({name}, '{character}')"
        for name in strings
        for character in ('"', r"\r", r"\n")
    )
    problem = F.expr(
        f"CASE WHEN {unwritable} THEN 'a double quote or line break in a text' "
        f"WHEN {' OR '.join(f'{name} IS NULL' for name in numbers)} THEN 'a number is missing' END"
    )
    values = [
        (
            f"""concat('"', coalesce({name}, ''), '"')"""
            if name in strings
            else f"string({name})"
        )
        for name in FIELDS
    ]
    line = F.expr(f"concat_ws(';', {', '.join(values)})")
    checked = reviews.withColumns({"problem": problem, "raw_line": line})
    return ValidationResult(checked, ["raw_line"], reviews.columns)


def _with_fields(lines: DataFrame, fields: Column) -> DataFrame:
    # Coming out of a generator, the array is not computed again for every filter that uses it.
    return lines.withColumn("_fields", F.explode(F.array(fields)))


def _parse_number_sql(place: int, pattern: str, kind: str) -> str:
    """SQL for a field's value, or null unless all of it matches and it fits the type."""
    return rf"try_cast(regexp_extract(get(_fields, {place}), r'^{pattern}\z', 0) AS {kind})"


def _to_validation_result(
    checked: DataFrame, original_columns: list[str]
) -> ValidationResult:
    return ValidationResult(checked, checked.drop("problem").columns, original_columns)
