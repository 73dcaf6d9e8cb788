import pytest

LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="session")
def table(spark):
    """Write rows as a Parquet table of a new folder and return the folder."""

    def write(root, **tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")
        return str(root)

    return write
