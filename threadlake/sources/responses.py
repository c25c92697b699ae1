"""Load and decode raw response bodies saved by a fetcher."""

from pyspark.sql import DataFrame

from threadlake.functions.text import decode_utf8


def load_response_folder(manifest: DataFrame, folder: str) -> DataFrame:
    """Replace the manifest's ``file`` column with that file's ``body``, or null if it is missing."""
    binary_files = manifest.sparkSession.read.format("binaryFile").load(folder)
    bodies = binary_files.selectExpr(
        "substring_index(path, '/', -1) AS file", "content AS body"
    )
    return manifest.join(bodies, "file", "left").drop("file")


def decode_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with its UTF-8 ``payload`` and count invalid bytes in ``dropped_bytes``."""
    return responses.withColumn("payload", decode_utf8("body")).selectExpr(
        "* EXCEPT (body)",
        "CAST(octet_length(body) - octet_length(payload) AS BIGINT) AS dropped_bytes",
    )
