"""A cursor log made of a read-only landed part and an appendable part that several jobs can write at once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tokenlake import schemas
from tokenlake.operators.file_table import FileTable


class CursorLog:
    """Cursor writes appended to ``path`` on top of a landed, read-only log."""

    def __init__(self, spark: SparkSession, landed: DataFrame, path: str):
        self.landed = landed.select(*schemas.CURSOR_LOG.fieldNames())
        self.table = FileTable(spark, path, schemas.CURSOR_LOG, [])

    def read(self) -> DataFrame:
        return self.landed.unionByName(self.table.read())

    def append(self, writes: Callable[[DataFrame], DataFrame]) -> None:
        """Append what ``writes`` makes of the current log.

        If another job writes in the meantime it is called again with that job's writes in the log, so no version is
        given twice and no write is lost.
        """
        self.table.change(lambda: ({}, self.table.write(writes(self.read())), {}))
