"""ZIP archives of any size as a Spark data source whose members many tasks read.

The archive's directory is read once, when the scan is planned.  It says where each member
lies, so every task gets a range of members and reads only their bytes.
"""

from __future__ import annotations

import fnmatch
import struct
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from lensfold.sources.archives import MEMBER_SCHEMA
from lensfold.sources.remote import file_system

#: Compressed bytes that one task reads, and members and bytes that it hands over at once.
BYTES_PER_TASK = 64 << 20
MEMBERS_AT_ONCE = 256
BYTES_AT_ONCE = 16 << 20
#: Length of a member's own header without its name and extra fields.
HEADER = 30
#: What counts towards a task besides a member's bytes, so that many tiny members are split too.
MEMBER_COST = 4096


@dataclass
class Member:
    name: str
    start: int
    stored: int
    length: int
    method: int
    checksum: int
    encrypted: bool


@dataclass
class MemberRange(InputPartition):
    """Members of one archive that one task reads, or why the archive does not open."""

    archive: str
    members: list[Member]
    problem: str | None = None


def read_member(file, member: Member) -> bytes:
    """The decompressed content of ``member``; raises ``ValueError`` where it is damaged or not supported."""
    if member.encrypted or member.method not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
        raise ValueError("encrypted" if member.encrypted else f"compression method {member.method}")
    file.seek(member.start)
    header = file.read(HEADER)
    if len(header) < HEADER or not header.startswith(b"PK\3\4"):
        raise ValueError("no member at its place")
    file.seek(member.start + HEADER + sum(struct.unpack("<HH", header[26:])))
    data = file.read(member.stored)
    if member.method == zipfile.ZIP_DEFLATED:
        try:
            data = zlib.decompress(data, -zlib.MAX_WBITS, member.length)
        except zlib.error as error:
            raise ValueError(str(error)) from None
    if len(data) != member.length or zlib.crc32(data) != member.checksum:
        raise ValueError("wrong checksum or length")
    return data


class ZipReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.glob = options.get("memberGlob", "*")
        self.bytes_per_task = int(options.get("bytesPerTask", BYTES_PER_TASK))

    def partitions(self) -> list[MemberRange]:
        storage, path = file_system(self.path)
        found = storage.get_file_info(path)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        if found.is_file:
            return self._ranges(storage, path, self.path)
        files = storage.get_file_info(fs.FileSelector(path, recursive=True))
        paths = sorted(file.path for file in files if file.is_file and file.path.endswith(".zip"))
        root = self.path.rstrip("/")
        return [part for own in paths for part in self._ranges(storage, own, root + own.removeprefix(path.rstrip("/")))]

    def _ranges(self, storage: fs.FileSystem, path: str, archive: str) -> list[MemberRange]:
        try:
            with storage.open_input_file(path) as file, zipfile.ZipFile(file) as opened:
                entries = {entry.filename: entry for entry in opened.infolist()}  # of equal names the last counts
        except (zipfile.BadZipFile, NotImplementedError, ValueError, EOFError) as error:
            return [MemberRange(archive, [], f"not a readable ZIP archive: {error}")]
        ranges, size = [MemberRange(archive, [])], 0
        for entry in sorted(entries.values(), key=lambda entry: entry.header_offset):
            if entry.is_dir() or not fnmatch.fnmatchcase(entry.filename, self.glob):
                continue
            if size >= self.bytes_per_task:
                ranges.append(MemberRange(archive, []))
                size = 0
            encrypted = bool(entry.flag_bits & 1)
            ranges[-1].members.append(
                Member(entry.filename, entry.header_offset, entry.compress_size, entry.file_size, entry.compress_type, entry.CRC, encrypted)
            )
            size += entry.compress_size + MEMBER_COST
        return ranges

    def read(self, partition: MemberRange) -> Iterator[pa.RecordBatch]:
        if partition.problem:
            yield _batch([(partition.archive, None, None, None, partition.problem)])
        if not partition.members:
            return
        storage, path = file_system(partition.archive)
        with storage.open_input_file(path) as file:
            rows, size = [], 0
            for member in partition.members:
                try:
                    data, problem = read_member(file, member), None
                except ValueError as error:
                    data, problem = None, f"unreadable member: {error}"
                rows.append((partition.archive, member.name, None if data is None else len(data), data, problem))
                size += len(data or b"")
                if len(rows) == MEMBERS_AT_ONCE or size >= BYTES_AT_ONCE:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"archive": pa.string(), "member": pa.string(), "length": pa.int64(), "content": pa.binary(), "problem": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], list(kinds))


class ZipSource(DataSource):
    """``spark.read.format("zip_members")``, once registered; see :func:`read_zip`."""

    @classmethod
    def name(cls) -> str:
        return "zip_members"

    def schema(self) -> str:
        return MEMBER_SCHEMA

    def reader(self, schema) -> ZipReader:
        return ZipReader(self.options)


def read_zip(spark: SparkSession, path: str, member_glob: str = "*", bytes_per_task: int = BYTES_PER_TASK) -> DataFrame:
    """``archive, member, length, content, problem`` for the file entries of one ZIP archive or a folder of ``*.zip``.

    Rows are those of :func:`lensfold.sources.archives.extract_members`: a name stored twice gives its later
    entry, a damaged member has null content and a ``problem``, and an archive that does not open
    gives one row with null ``member``.  Archives may be larger than memory; a single member has to fit in it.
    """
    spark.dataSource.register(ZipSource)
    reader = spark.read.format("zip_members").option("memberGlob", member_glob).option("bytesPerTask", bytes_per_task)
    return reader.load(path)
