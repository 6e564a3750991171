"""JPEG contents of a table, decoded by Spark's ``image`` data source.

That source reads files, not columns.  So each task writes the JPEGs of its rows one after another
into one file, with an index that makes it a Hadoop archive (HAR).  Spark then reads every
archive as a folder of photos.  A photo's name in the archive spells out the other
columns of its row, so the pixels need no join to find their way back, and the storage sees
two files per task, however many photos there are.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lensfold.functions.images import JPEG_SIGNATURE, jpeg_status, pixel_content
from lensfold.operators.inference import spread_for_inference
from lensfold.session import job_folder
from lensfold.sources.remote import file_system

#: Keeps every digit of a timestamp.
JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def archive_uri(folder: str) -> str:
    """``folder`` as a Hadoop archive: ``har://<scheme>-<host>/<path>``."""
    scheme, host, path = re.fullmatch("(?:([^:/]+):)?(?://([^/]*))?(/.*)", folder).groups()
    return f"har://{scheme or 'file'}-{host or ':'}{path}"


def write_photos(photos: DataFrame, root: str) -> list[str]:
    """Write the columns ``name`` and ``content`` to Hadoop archives below ``root``, one per task."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries, names, end, out = [], [], 0, None
        folder = f"{root}/{uuid.uuid4().hex}.har"
        storage, path = file_system(folder)
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                if out is None:
                    storage.create_dir(path)
                    out = storage.open_output_stream(f"{path}/part-0")
                name = base64.urlsafe_b64encode(name.encode()).decode().rstrip("=")
                out.write(content)
                entries.append(f"{quote('/' + name, safe='')} file part-0 {end} {len(content)} 0+420+- ")
                names.append(name)
                end += len(content)
        if out is None:
            return
        out.close()
        index = "\n".join([f"%2F dir 0+493+- 0 0 {' '.join(names)} ", *entries, ""]).encode()
        for name, body in (("_index", index), ("_masterindex", f"3 \n0 {2**31 - 1} 0 {len(index)} \n".encode())):
            with storage.open_output_stream(f"{path}/{name}") as file:
                file.write(body)
        yield pd.DataFrame({"folder": [folder]})

    return [row.folder for row in photos.select("name", "content").mapInPandas(write, "folder string").collect()]


def decodable(files: DataFrame, partitions: int | None = None, content: str = "content") -> DataFrame:
    """``files``, spread for inference, with the pixels of complete JPEGs in place of their bytes.

    The pixels are in the form that ``lensfold.functions.images`` decodes along with PNGs.
    All other contents stay as they are, JPEGs that were cut off included.  The
    other columns must be of types that JSON can hold, and at least one is needed.
    The JPEGs are written below the checkpoint folder when this is called.
    """
    spark = files.sparkSession
    others = [name for name in files.columns if name != content]
    # With the row's number, repeated rows have names of their own.
    row = F.struct(F.struct(*others).alias("row"), F.monotonically_increasing_id().alias("number"))
    is_jpeg = F.coalesce(F.startswith(content, F.lit(JPEG_SIGNATURE)), F.lit(False))
    complete = is_jpeg & jpeg_status(F.when(is_jpeg, F.col(content))).isNull()
    jpegs = files.where(is_jpeg).where(jpeg_status(content).isNull())
    archives = write_photos(jpegs.select(F.to_json(row, JSON).alias("name"), F.col(content).alias("content")), job_folder(spark, "photos"))
    if not archives:
        return spread_for_inference(files, partitions)
    images = spark.read.format("image").option("dropInvalid", False).load([archive_uri(folder) for folder in archives])
    name = F.unbase64(F.translate(F.substring_index("image.origin", "/", -1), "-_", "+/")).cast("string")
    kinds = StructType().add("row", StructType([files.schema[column] for column in others]))
    decoded = images.select(
        F.from_json(name, kinds, JSON)["row"].alias("row"),
        pixel_content("image.data", "image.height", "image.width", "image.nChannels").alias(content),
    ).select(*[content if column == content else F.col("row")[column].alias(column) for column in files.columns])
    # Spark may decode rows before it filters them, so the JPEGs' bytes are taken out as well.
    rest = files.where(~complete).withColumn(content, F.when(~complete, F.col(content)))
    return spread_for_inference(rest, partitions).unionByName(decoded)
