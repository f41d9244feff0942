"""A log that several sessions may extend at the same time, one small file per entry.

An entry is written under a temporary name and then renamed to its number, which
fails if another session was first. So entries are whole, numbered without gaps, and
whoever loses can look at what came in between. The file system must refuse to rename
onto an existing file, as HDFS does.
"""

from __future__ import annotations

import json
import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql.types import StructType

# A local file system looks for the target before it renames; sessions there share this process.
_renaming = threading.Lock()


class CommitLog:
    """Entries of ``schema``, which has a field ``seq``, under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def entries(self) -> list[Row]:
        """All entries by number."""
        try:
            return self.spark.read.schema(self.schema).json(self.path).orderBy("seq").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def add(self, after: list[Row], **entry) -> bool:
        """Add the entry that follows the given ones; false if another one follows them already."""
        seq = after[-1]["seq"] + 1 if after else 1
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        draft, target = hadoop.Path(f"{self.path}/_{uuid.uuid4().hex}"), hadoop.Path(f"{self.path}/{seq:012d}.json")
        files = draft.getFileSystem(self.spark._jsc.hadoopConfiguration())
        out = files.create(draft)
        try:
            out.write(json.dumps({**entry, "seq": seq}).encode())
        finally:
            out.close()
        context = hadoop.FileContext.getFileContext(files.getUri(), self.spark._jsc.hadoopConfiguration())
        never_overwrite = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
        try:
            with _renaming:
                context.rename(draft, target, never_overwrite)
        except Py4JJavaError as error:
            files.delete(draft, False)
            if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
                raise
            return False
        return True
