"""WARC file discovery and partition planning.

Each directory written by Spark has a manifest that lists the files from committed task attempts,
along with the record offsets at which they can be split.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Mapping
from itertools import groupby, pairwise
from typing import NamedTuple

from pyarrow.fs import FileSelector, FileType

from pacewatch.llm.workers import resolve_filesystem

_MANIFEST = "_manifest.json"
_SUFFIXES = (".warc", ".warc.gz")
_ATTEMPT_FILE_PATTERN = re.compile(r"part-\d{5,}-[0-9a-f]{32}\.warc(\.gz)?$")


class FileSplit(NamedTuple):
    """A byte range of a file, covering the records that begin in ``[start, end)``."""

    location: str
    start: int
    end: int


def make_attempt_filename(partition_id: int, gzipped: bool) -> str:
    """Return a file name unique to this attempt at writing the partition."""
    return f"part-{partition_id:05d}-{uuid.uuid4().hex}{_SUFFIXES[gzipped]}"


def add_to_manifest(location: str, offsets_by_name: Mapping[str, list[int]]) -> None:
    """Commit files to the manifest in a single move. Each file's last split offset is its size."""
    filesystem, directory = resolve_filesystem(location)
    filesystem.create_dir(directory)
    manifest = {**_manifest(location), **offsets_by_name}
    entries = [{"name": name, "cuts": offsets} for name, offsets in manifest.items()]
    temp_path = f"{directory}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        file.write(json.dumps(entries).encode())
    filesystem.move(temp_path, f"{directory}/{_MANIFEST}")


def plan_partitions(
    location: str, partition_bytes: int, min_partitions: int
) -> list[list[FileSplit]]:
    """Plan partitions of about ``partition_bytes``, each with at most one split per file."""
    offsets_by_file = _list_split_offsets(location)
    total_bytes = sum(offsets[-1] for offsets in offsets_by_file.values())
    target_bytes = min(partition_bytes, total_bytes // min_partitions + 1)
    partitions, base_offset = {}, 0
    for file, offsets in sorted(offsets_by_file.items()):
        for index, ranges in groupby(
            pairwise([0, *offsets]), lambda r: (base_offset + r[0]) // target_bytes
        ):
            starts, ends = zip(*ranges)
            partitions.setdefault(index, []).append(
                FileSplit(file, starts[0], ends[-1])
            )
        base_offset += offsets[-1]
    return list(partitions.values())


def _list_split_offsets(location: str) -> dict[str, list[int]]:
    """Recursively list WARC files with their split offsets, skipping uncommitted attempt files.

    Files from other writers have a single offset, the file size.
    """
    filesystem, path = resolve_filesystem(location)
    if (info := filesystem.get_file_info(path)).type == FileType.File:
        return {location: [info.size]}
    entries = filesystem.get_file_info(FileSelector(path, recursive=True))
    sizes = {
        location + entry.path.removeprefix(path): entry.size
        for entry in entries
        if entry.is_file
    }
    manifest_dirs = {
        posixpath.dirname(file) for file in sizes if file.endswith(f"/{_MANIFEST}")
    }
    offsets_by_file = {
        file: [size]
        for file, size in sizes.items()
        if file.endswith(_SUFFIXES)
        and not (
            posixpath.dirname(file) in manifest_dirs
            and _ATTEMPT_FILE_PATTERN.search(file)
        )
    }
    for directory in manifest_dirs:
        offsets_by_file |= {
            f"{directory}/{name}": offsets
            for name, offsets in _manifest(directory).items()
        }
    return offsets_by_file


def _manifest(location: str) -> dict[str, list[int]]:
    filesystem, path = resolve_filesystem(f"{location}/{_MANIFEST}")
    if filesystem.get_file_info(path).type != FileType.File:
        return {}
    with filesystem.open_input_stream(path) as file:
        return {entry["name"]: entry["cuts"] for entry in json.load(file)}
