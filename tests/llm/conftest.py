import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def stored(spark, workdir):
    """Writes made-up documents as a table and reads them back; a column with a clashing name comes along."""

    def store(rows, parts=2):
        frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
        path = f"{workdir}/documents-{len(os.listdir(workdir))}"
        frame.repartition(parts).write.parquet(path)
        return spark.read.parquet(path)

    return store
