"""File access for Python tasks, which can't call the Hadoop API and use PyArrow file systems instead."""

import re

import pyarrow as pa
from pyarrow import fs

_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


class StoreUnreachable(RuntimeError):
    """Raised when a task can't access a directory that is visible to the driver."""


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve the fully qualified URI of an existing directory to a PyArrow file system and path.

    Raises ``StoreUnreachable`` if libraries or credentials are missing, or the directory is local to another host.
    """
    scheme, authority, path = re.fullmatch(r"(?s)([^:]+):(//[^/]*)?(.*)", uri).groups(
        default="//"
    )
    try:
        if scheme == "file":
            filesystem, root = fs.LocalFileSystem(), ""
        else:
            filesystem, root = fs.FileSystem.from_uri(
                f"{_SCHEME_ALIASES.get(scheme, scheme)}:{authority}/"
            )
        path = root.rstrip("/") + path
        if filesystem.get_file_info(path).type != fs.FileType.Directory:
            raise FileNotFoundError(path)
    except (OSError, pa.ArrowException) as error:
        raise StoreUnreachable(f"Tasks can't reach {uri} through PyArrow") from error
    return filesystem, path
