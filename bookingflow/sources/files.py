"""Files that tasks write and read themselves, on the filesystem that a folder names."""

from __future__ import annotations

import uuid
from contextlib import contextmanager


def filesystem(folder: str):
    """The pyarrow filesystem of ``folder`` and the folder's path on it.

    Plain paths and ``file:`` URIs are local or mounted folders; ``s3a:`` is read as
    ``s3:``. A scheme that pyarrow doesn't know raises, so that nothing lands in a local
    folder of that name.
    """
    from pyarrow import fs

    if folder.startswith("file:"):
        folder = "/" + folder[len("file:") :].lstrip("/")
    if "://" not in folder:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


@contextmanager
def new_file(folder: str, name: str):
    """Opens ``folder/name`` for writing bytes. The file appears under its name when it is
    complete; a repeated task replaces it with the same bytes."""
    files, root = filesystem(folder)
    path = f"{root}/{name}"
    part = f"{path}.{uuid.uuid4().hex}.part"
    files.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with files.open_output_stream(part) as out:
        yield out
    files.move(part, path)
