"""Tests for splitting CSV records into fields."""

import csv

from pyspark.sql import functions as F

from strikewise.sources.csv_files import SIMPLE_FIELD, Dialect
from tests.support import create_df


def test_simple_and_complex_quoted_fields_match_csv_reader(spark):
    simple_fields = ["", "a", '""', '" 1.5"']
    complex_fields = ['"a,b"', '"a""b"', '5" disks', '""""']
    records = [
        (f"{a},{b}", a)
        for a in simple_fields + complex_fields
        for b in simple_fields + complex_fields
    ]
    parsed_df = create_df(spark, records, "record string, first string").select(
        "*",
        Dialect().fields(F.col("record")),
        F.col("first").rlike(rf"\A{SIMPLE_FIELD}\z"),
    )
    for record, first_field, fields, is_simple in parsed_df.collect():
        assert fields == next(csv.reader([record])) and is_simple == (
            first_field in simple_fields
        )
