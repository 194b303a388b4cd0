"""Stored Parquet tables whose changes take effect all at once.

A table is a folder of Parquet files and a row of numbered manifests; the last manifest names the files that count. A
change writes its new files first and then one manifest, so a reader sees the table as it was before or after, and a job
that stops midway leaves files that nothing names. Of two writers that go on from the same manifest one fails to write
the next, and does its change again from there. A manifest holds one line per file: merge small files from time to time.
"""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tokenlake.operators.storage import gathered, path_exists, read_stored

class FileTable:
    """A table at ``path`` with the given schema, partitioned by some of its columns."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_by: list[str]):
        self.spark, self.path, self.schema, self.partition_by = spark, path, schema, partition_by

    # ------------------------------------------------------------------ reading

    def files(self) -> dict[str, int]:
        """The current files below the data folder, with their sizes in bytes."""
        return self._manifest()[1]["files"]

    def marks(self) -> dict:
        """What changes noted down, such as the last batch that a stream has written."""
        return self._manifest()[1]["marks"]

    def read(self, files: dict[str, int] | None = None) -> DataFrame:
        """The rows of all current files, or of the given ones."""
        return self._scan(self.files() if files is None else files).select(*self.schema.fieldNames())

    def holding(self, keys: DataFrame, key: list[str], where: F.Column) -> dict[str, int]:
        """The current files that hold a row with one of ``keys``, null equal to null, in the partitions of ``where``."""
        files = self.files()
        if not files:
            return {}
        rows = self._scan(files).where(where).select(*[F.col(c).alias(f"_{c}") for c in key], F.col("_metadata.file_path").alias("_file"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
        found = rows.join(keys.select(*key), same, "left_semi").select("_file").distinct().collect()
        names = {r[0].split("/data/write=")[-1] for r in found}
        return {name: size for name, size in files.items() if name.removeprefix("write=") in names}

    def partitions(self) -> DataFrame:
        """The number of rows and of files in every partition."""
        files = F.count_distinct("_metadata.file_path").alias("n_files")
        return self._scan(self.files()).groupBy(*self.partition_by).agg(F.count("*").alias("n_rows"), files)

    def _scan(self, files: dict[str, int]) -> DataFrame:
        if not files:
            return read_stored(self.spark, f"{self.path}/nothing", self.schema)
        paths = [f"{self.path}/data/{name}" for name in files]
        return self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*paths)

    # ------------------------------------------------------------------ writing

    def append(self, rows: DataFrame) -> None:
        self.change(lambda: ({}, self.write(rows), {}))

    def write(self, rows: DataFrame, label: str = "") -> dict[str, int]:
        """New files with ``rows``, which count once a change names them."""
        folder = f"write={label}{uuid.uuid4().hex[:12]}"
        rows.select(*self.schema.fieldNames()).write.partitionBy(*self.partition_by).parquet(f"{self.path}/data/{folder}")
        pattern = "/".join([f"{self.path}/data/{folder}", *["*"] * len(self.partition_by), "*.parquet"])
        found = self._fs().globStatus(self._path(pattern))
        return {f"{folder}/{f.getPath().toString().split(f'/{folder}/')[-1]}": f.getLen() for f in found}

    def change(self, step: Callable[[], tuple[dict[str, int], dict[str, int], dict]]) -> None:
        """Take files out and put files in, at once.

        ``step`` returns the files to take out, those to put in, and marks to note down. It runs again if another writer
        has changed the table in the meantime.
        """
        while True:
            number, content = self._manifest()
            gone, new, marks = step()
            files = {name: size for name, size in content["files"].items() if name not in gone} | new
            if files == content["files"] and not marks:
                return
            if self._write_manifest(number + 1, {"files": files, "marks": content["marks"] | marks}):
                return

    def merge(self, changes: DataFrame, key: list[str], where: F.Column, marks: dict) -> None:
        """Put the ``new`` rows of ``changes`` in the place of the ``old`` ones, either being null where there is none.

        Only files that hold an old row are written again; they lie in the partitions of ``where``.
        """
        gone = changes.where("old IS NOT NULL").select(*[F.col("old")[c].alias(f"_{c}") for c in key])
        new = changes.where("new IS NOT NULL").select("new.*")

        def step():
            touched = self.holding(gone.toDF(*key), key, where)
            rows = new
            if touched:
                same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
                rows = new.unionByName(self.read(touched).join(gone, same, "left_anti"))
            return touched, self.write(gathered(rows, self.partition_by)), marks

        self.change(step)

    def merge_small_files(self, target_bytes: int = 128 * 2**20) -> None:
        """Write the files of every partition together, as one file or as many as ``target_bytes`` calls for.

        A partition that holds one file, or was merged before and has not grown since, is left as it is; so are merged files
        that are large enough, unless all fit one. No row changes, and a job that stops midway leaves the old files in place.
        """
        def step():
            partitions: dict[str, dict[str, int]] = {}
            for name, size in self.files().items():
                partitions.setdefault(name.split("/", 1)[1].rsplit("/", 1)[0], {})[name] = size
            due = {}
            for partition, files in partitions.items():
                if sum(files.values()) >= target_bytes:
                    files = {name: size for name, size in files.items() if size < target_bytes // 2 or not name.startswith("write=merged")}
                if len(files) > 1 and any(not name.startswith("write=merged") for name in files):
                    due[partition] = files
            old = {name: size for files in due.values() for name, size in files.items()}
            if not old:
                return {}, {}, {}
            pieces = [(partition, -(-sum(files.values()) // target_bytes)) for partition, files in due.items()]
            sizes = F.broadcast(self.spark.createDataFrame(pieces, "_partition string, _pieces long"))
            # The partition's folder as the path has it, so that odd names such as that of null compare as they are.
            folder = F.regexp_extract(F.col("_metadata.file_path"), "/data/write=[^/]*/(.*)/[^/]*$", 1)
            rows = self._scan(old).withColumn("_partition", folder).join(sizes, "_partition")
            piece = F.pmod(F.xxhash64(*self.schema.fieldNames()), F.col("_pieces"))
            tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            return old, self.write(rows.repartition(tasks, "_partition", piece), "merged-"), {}

        self.change(step)

    # ------------------------------------------------------------------ manifests

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self):
        return self._path(self.path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _manifest(self) -> tuple[int, dict]:
        folder = f"{self.path}/manifests"
        if not path_exists(self.spark, folder):
            return 0, {"files": {}, "marks": {}}
        names = [f.getPath().getName() for f in self._fs().listStatus(self._path(folder))]
        number = max((int(name) for name in names if name.isdigit()), default=0)
        if not number:
            return 0, {"files": {}, "marks": {}}
        stream = self._fs().open(self._path(f"{folder}/{number}"))
        try:
            return number, json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _write_manifest(self, number: int, content: dict) -> bool:
        """Whether this writer was the first to write manifest ``number``, which appears whole or not at all."""
        sc = self.spark.sparkContext
        draft, final = (self._path(f"{self.path}/manifests/{name}") for name in (f"draft-{uuid.uuid4().hex}", number))
        stream = self._fs().create(draft)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        options = sc._gateway.new_array(sc._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        files = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs().getUri(), sc._jsc.hadoopConfiguration())
        try:
            files.rename(draft, final, options)  # fails if the name is taken
        except Exception:
            if path_exists(self.spark, final.toString()):
                return False
            raise
        return True
