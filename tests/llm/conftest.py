import pytest
from pyspark.sql import functions as F


@pytest.fixture
def documents(spark):
    """Builds a table of texts by id, with columns that operators should ignore."""
    def build(texts):
        rows = list(texts.items()) if isinstance(texts, dict) else list(texts)
        df = spark.createDataFrame(rows, "doc_id long, text string")
        return df.withColumns({"score": F.lit("x"), "n": F.lit(None).cast("int"), "shingle": F.lit(1)})
    return build
