"""Files that tasks read and write themselves, on any storage that Arrow knows."""

from __future__ import annotations

import re

from pyarrow import fs


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri``, spelled as Spark spells paths, and the path in it."""
    local = re.sub("^file:/*", "/", uri)
    if local.startswith("/"):
        return fs.LocalFileSystem(), local
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
