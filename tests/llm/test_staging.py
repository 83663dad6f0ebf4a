"""Tests for intermediate table cleanup and passthrough of input columns."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from reelmood.llm.staging import store, tidy, unpack_row, pack_row
from tests.compare import collect_sorted_rows


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_cleanup_deletes_intermediate_tables_and_preserves_input_and_result(spark):
    input_df = store(spark.range(3))
    intermediate_files = []

    @tidy
    def double_ids(df):
        staged_df = store(df.selectExpr("2 * id AS id"))
        intermediate_files.append(get_first_input_file(staged_df))
        return staged_df

    result_df = tidy(lambda df: double_ids(double_ids(df)).filter("id > 0"))(input_df)
    assert collect_sorted_rows(result_df) == [(4,), (8,)]
    assert get_first_input_file(input_df).exists() and not any(
        file.exists() for file in intermediate_files
    )


def test_added_columns_replace_same_name_columns_regardless_of_type_or_case(spark):
    input_df = spark.range(1).selectExpr(
        "'x' AS Score", "1 AS `a.b`", "2 AS twice", "3 AS twice"
    )
    packed_df = input_df.select(pack_row(), F.lit(0.5).alias("value"))
    unpacked_df = unpack_row(packed_df, score=F.col("value"), more=F.col("value"))
    assert unpacked_df.columns == ["score", "a.b", "twice", "twice", "more"]
    assert unpacked_df.collect() == [(0.5, 1, 2, 3, 0.5)]
