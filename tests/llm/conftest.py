import pytest


@pytest.fixture
def table(spark, tmp_path):
    """Writes rows as a Parquet table of documents and reads it back; some columns clash with results."""

    def write(rows):
        full = [(i, text, "en", 1, "x") for i, text in rows]
        schema = "doc_id bigint, text string, lang string, score int, kept string"
        spark.createDataFrame(full, schema).coalesce(2).write.parquet(str(tmp_path / "documents.parquet"), mode="overwrite")
        return spark.read.parquet(str(tmp_path / "documents.parquet"))

    return write
