"""Session helpers: source tables, the shared work folder and recommended settings."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from .spec import Registry

SOURCE_TABLES = ("export_members", "spec_fields", "xsd_bundles", "census_flat", "portal_pages")

# Settings a load benefits from; applied only where the session leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Member bytes travel to the parser in Arrow batches; bound them by size, not count.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
}


# Settings the register's wide tables need.  Typed rows stack projections of
# hundreds of aliased conversions under filters over all of them; inferring
# constraints through those aliases grows combinatorially and exhausts the
# driver heap while optimizing.  Explicit filters are still pushed to the scan.
WIDE_PLAN_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        if spark.conf.get(k, None) in (None, ""):
            spark.conf.set(k, v)
    for k, v in WIDE_PLAN_CONF.items():
        spark.conf.set(k, v)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry.from_frame(read_source(spark, data_dir, "spec_fields"))


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables: the cluster's ``spark.checkpoint.dir``.

    Raises when the session names none, because a machine-local temporary folder is
    not visible to other executors."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    return f"{work_root(spark)}/gridledger/{prefix}-{uuid.uuid4().hex[:12]}"


def input_fingerprint(spark: SparkSession, data_dir: str, names=("export_members", "spec_fields", "census_flat")) -> str:
    """Hash of the source files' paths, sizes and modification times (listing only;
    ``binaryFile`` with the content column pruned reads no file bodies)."""
    h = hashlib.sha1()
    for n in names:
        listing = (
            spark.read.format("binaryFile")
            .load(table_path(data_dir, n))
            .select("path", "length", F.col("modificationTime").cast("string"))
            .orderBy("path")
            .collect()
        )
        for r in listing:
            h.update(f"{r[0]}|{r[1]}|{r[2]}\n".encode())
    return h.hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table lies at ``path``; any other failure to read it is raised."""
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
