"""Restore landing files from an archive table with one row per file."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lingomart.sources.landing import Landing
from lingomart.sources.raw_files import replacing


def restore_files(archive: DataFrame, landing: Landing) -> None:
    """Write each ``body`` byte for byte to a file named by ``file_id`` under its ``file_stamp``."""
    landing.folder.create()
    file_name = F.format_string("/%d.csv.gz" if landing.gzip else "/%d.csv", "file_id")
    uri = F.concat(landing.run_uri(F.col("file_stamp")), file_name)
    files = archive.select(uri.alias("uri"), F.col("body").cast("binary"))
    files.mapInArrow(_write_files, "uri string").write.format("noop").mode(
        "append"
    ).save()


def _write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, body in zip(batch["uri"].to_pylist(), batch["body"]):
            with replacing(uri) as stream:
                stream.write(body.as_buffer())
        yield batch.select(["uri"])
