"""Named jobs over the exported files and their signature manifest.

``file_blobs`` holds the exported files as a binary-file listing returns
them (path, content); ``signature_manifest`` holds the manifest entries.
Jobs that need keys take key paths as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitspark.operators import integrity
from admitspark.session import scratch_path
from admitspark.sources.manifest import read_manifest, write_manifest
from admitspark.sources.tables import read_table


def file_digests(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256 and length of every file that is stored or listed in the manifest."""
    files = read_table(spark, root, "file_blobs")
    manifest = read_table(spark, root, "signature_manifest")
    return integrity.file_digests(files, integrity.requested_paths(files, manifest))


def manifest_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the latest entry of each path as one JSON manifest, and read it back.

    Without ``target`` the manifest goes to a new folder under the
    session's checkpoint directory.
    """
    target = target or scratch_path(spark, "manifest") + "/assinaturas.json"
    entries = integrity.latest_entries(read_table(spark, root, "signature_manifest"))
    write_manifest(entries, target)
    return read_manifest(spark, target)


def sign_files(spark: SparkSession, root: str, key_path: str,
               password_env: str | None = None, target: str | None = None) -> DataFrame:
    """Sign every stored file with the private key at ``key_path`` and write the signature manifest.

    The manifest is ``assinaturas.json`` in the folder ``target``, by default a
    new one under the session's checkpoint directory; the signatures are also
    kept there as a table, whose rows are returned.
    """
    target = target or scratch_path(spark, "signatures")
    signed = integrity.sign_files(read_table(spark, root, "file_blobs"), key_path, password_env)
    signed.write.mode("overwrite").parquet(f"{target}/signatures")
    signed = spark.read.schema(signed.schema).parquet(f"{target}/signatures")
    write_manifest(signed, f"{target}/assinaturas.json")
    return signed


def verify_signatures(spark: SparkSession, root: str, public_key_path: str) -> DataFrame:
    """Validity of every manifest entry whose file is stored."""
    return integrity.verify_signatures(read_table(spark, root, "file_blobs"),
                                       read_table(spark, root, "signature_manifest"),
                                       public_key_path)


def verify_files(spark: SparkSession, root: str, public_key_path: str) -> DataFrame:
    """One verdict per stored or listed file."""
    return integrity.verify_files(read_table(spark, root, "file_blobs"),
                                  read_table(spark, root, "signature_manifest"),
                                  public_key_path)
