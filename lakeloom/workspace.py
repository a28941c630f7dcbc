"""Where jobs keep the files they write, and safe names for catalog objects.

Jobs write their outputs under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster). Each call gets a
fresh sub-folder, so concurrent or repeated runs never touch each other's
files, and nothing is deleted: DataFrames returned by jobs are lazy and keep
reading from these folders.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Read from the session's ``spark.checkpoint.dir``; where that is unset, a
    folder in the session's warehouse. On a cluster a warehouse on a local disk
    is refused, as executors do not see each other's disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if needs_shared_folder(spark.sparkContext.master, warehouse):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{warehouse}/_runs"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def needs_shared_folder(master: str, warehouse: str) -> bool:
    """Whether a session with this master must not keep shared files in ``warehouse``."""
    scheme = warehouse.split(":", 1)[0] if ":" in warehouse else "file"
    return not re.match(r"local(\[|$)", master) and scheme == "file"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{shared_root(spark)}/lakeloom-runs/{job}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog identifier that no other run uses."""
    check_identifier(prefix)
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def check_identifier(name: str) -> str:
    """Validate a (possibly ``db.table``) identifier and return it back-quoted."""
    parts = name.split(".")
    if not parts or len(parts) > 2 or not all(_IDENT.match(p) for p in parts):
        raise ValueError(f"not a valid catalog identifier: {name!r}")
    return ".".join(f"`{p}`" for p in parts)


def sql_string(text: str) -> str:
    """A SQL string literal for ``text``, with quotes and backslashes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
