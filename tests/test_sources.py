"""Table reading: schema checks."""

import pytest

from clickwise.sources.tables import IMPRESSIONS, SchemaError, check_schema


def test_schema_check_names_every_problem(spark):
    df = spark.createDataFrame([(1, "x")], "impression_id string, ts string")
    with pytest.raises(SchemaError) as err:
        check_schema(df, IMPRESSIONS, "impressions")
    text = str(err.value)
    assert "impression_id is string" in text and "missing column is_clicked" in text
