"""Small file-system helpers on the cluster's Hadoop file system (local, HDFS, object stores).

Used for commit markers and manifests: a manifest is written to a new
file and then renamed over, so readers see either the old or the new
version, never a partial one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_new(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with ``text``: written to a temporary name, then renamed into place.

    The rename fails if ``path`` already exists, so two writers cannot both
    commit the same name.
    """
    fs, p = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise OSError(f"could not commit {path}: it already exists")


def rename_new(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, creating ``dst``'s parent; fails if ``dst`` already exists."""
    fs, s = _fs(spark, src)
    d = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    if fs.exists(d):
        raise OSError(f"could not commit {dst}: it already exists")
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not commit {dst} from {src}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run made itself (a staging folder), with what is left in it."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_json(spark: SparkSession, path: str):
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


MANIFEST_DIR = "_manifest"


def latest_manifest(spark: SparkSession, root: str):
    """The newest committed manifest under ``root`` (``None`` when nothing is committed)."""
    names = [n for n in list_names(spark, f"{root}/{MANIFEST_DIR}") if n.endswith(".json")]
    if not names:
        return None
    return read_json(spark, f"{root}/{MANIFEST_DIR}/{names[-1]}")


def commit_manifest(spark: SparkSession, root: str, manifest: dict) -> int:
    """Commit the next manifest version; readers switch to it in one step."""
    current = latest_manifest(spark, root)
    version = 1 if current is None else int(current["version"]) + 1
    body = dict(manifest, version=version)
    write_text_new(spark, f"{root}/{MANIFEST_DIR}/{version:010d}.json", json.dumps(body, sort_keys=True))
    return version


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
