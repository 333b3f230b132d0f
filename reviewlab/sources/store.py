"""Stage-table store: where jobs write their outputs and cut lineage.

Stage tables live under the shared folder the cluster names in ``spark.checkpoint.dir``,
never on a machine-local path. Each folder of input tables gets its own namespace, so jobs
over different inputs never overwrite each other's stages.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Only a session whose driver and executors are one local process may leave it unset; it
    then gets a new temporary folder. On a cluster that folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for stage tables")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlab-"))
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder named by the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "lineage"))


class Versions:
    """Complete versions of one thing, such as a table or a set of models; the last published one is current.

    A writer fills a new folder and then publishes it by one empty marker file, whose name holds
    a rising number and the folder's name. Until then, readers get the version before it, also
    if the writer stops half-way. Older versions stay, for tables that still read them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def new_folder(self, tag: str = "v") -> str:
        """A folder for a new version; ``tag`` may tell what it was made from."""
        return os.path.join(self.path, f"{tag}-{uuid.uuid4().hex}")

    def publish(self, folder: str) -> None:
        """Make a complete folder the current version."""
        number = max((int(n.split("-")[0]) for n in self._markers()), default=0) + 1
        fs, path = _file_system(self.spark, os.path.join(self.path, "_published", f"{number:012d}-{os.path.basename(folder)}"))
        fs.create(path, False).close()

    def published(self, tag: str | None = None) -> list[str]:
        """All published versions (with this tag), oldest first."""
        names = sorted(n for n in self._markers() if tag is None or n.split("-")[1] == tag)
        return [os.path.join(self.path, n.split("-", 1)[1]) for n in names]

    def current(self, tag: str | None = None) -> str | None:
        """The version published last (of those with this tag), or None."""
        return next(reversed(self.published(tag)), None)

    def _markers(self) -> list[str]:
        fs, path = _file_system(self.spark, os.path.join(self.path, "_published"))
        return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []


class StageStore:
    """Stage tables of one input folder, stored under the shared root; each table has versions."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None):
        self.spark = spark
        base = root or shared_root(spark)
        norm = tables_dir.rstrip("/")
        if "://" not in norm:
            norm = os.path.abspath(norm)
        tag = hashlib.sha1(norm.encode()).hexdigest()[:10]
        self.root = os.path.join(base, "reviewlab", f"{os.path.basename(norm)}-{tag}")

    def path(self, name: str) -> str:
        """A folder that its user keeps current, such as a stream's checkpoint."""
        return os.path.join(self.root, "kept", name)

    def versions(self, name: str) -> Versions:
        return Versions(self.spark, os.path.join(self.root, "versions", name))

    def write(self, df: DataFrame, name: str, form: str = "parquet") -> DataFrame:
        """Write a new version of a table and return it; a CSV one is returned as it was given."""
        versions = self.versions(name)
        folder = versions.new_folder()
        if form == "csv":
            df.write.option("header", True).option("escape", '"').csv(folder)
        else:
            df.write.parquet(folder)
        versions.publish(folder)
        return df if form == "csv" else self.spark.read.schema(df.schema).parquet(folder)

    def read(self, name: str) -> DataFrame:
        """The current version of a table; later versions don't change what was read."""
        folder = self.versions(name).current()
        if folder is None:
            raise FileNotFoundError(f"no stage table {name!r} has been written")
        return self.spark.read.parquet(folder)


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from the copy."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_bucket(df: DataFrame, key_cols, buckets: int, name: str = "bucket") -> DataFrame:
    """Add a stable hash bucket of the key, used to partition upserted tables."""
    return df.withColumn(name, F.pmod(F.xxhash64(*key_cols), F.lit(buckets)).cast("int"))
