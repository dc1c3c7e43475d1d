import pytest


@pytest.fixture()
def make(spark):
    """A small frame from rows that the test gives."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
