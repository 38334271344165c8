"""Session helpers: scratch space for persisted intermediate tables.

Jobs that persist tables (bars, rejects, the audit log, ...) or cut lineage
write below the shared folder named by ``spark.checkpoint.dir``. On a cluster
that setting must point at shared storage. Only a local session without the
setting gets a private temporary folder, which keeps tests self-contained.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Bytes of code above which the Java virtual machine compiles no method.
LARGEST_COMPILED_METHOD = 8000


def keep_methods_compilable(spark: SparkSession) -> None:
    """Have Spark split generated code that would be too long to be compiled.

    By default Spark puts all expressions of a stage into one method of up to
    64 KB. One with the steps of row cleaning is never compiled but interpreted
    for every row. A lower limit that the session already has is kept.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    if int(spark.conf.get(limit, "65535")) > LARGEST_COMPILED_METHOD:
        spark.conf.set(limit, str(LARGEST_COMPILED_METHOD))


def _configured_dir(spark: SparkSession) -> str | None:
    try:
        found = spark.sparkContext.getCheckpointDir()
        if found:
            return found
    except Exception:
        pass
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables."""
    found = _configured_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "reachable from every executor"
        )
    local = tempfile.mkdtemp(prefix="eodspark-")
    spark.sparkContext.setCheckpointDir(local)
    return _configured_dir(spark).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the scratch root."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
