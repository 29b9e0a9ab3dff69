"""Output path sanitization. Paths are derived from the data, so they are untrusted input."""

import hashlib
import re

from sparkbi.sinks.tables import REPORTS_FOLDER

# Maximum length in bytes and forbidden characters for a path segment, by filesystem scheme.
_NAME_LIMITS_BY_SCHEME = {
    "file": (255, "/\0"),
    "hdfs": (255, "/\0:"),
    "viewfs": (255, "/\0:"),
}
_OBJECT_STORE_LIMITS = (1024, "/\0")

_HASHED_NAME_PATTERN = re.compile(r"![0-9a-f]{32}(\.[A-Za-z0-9]{1,8})?")


def to_storage_path(path: str, target_uri: str, is_folder_too: bool = False) -> str:
    """Return a safe storage path relative to the target, leaving valid paths unchanged.

    A segment the filesystem can't store is replaced by ``!`` and its hash. So are empty segments, ``.`` and ``..``,
    reserved names such as the reports directory, and file names that conflict with a directory. This prevents
    both collisions between distinct paths and path traversal outside the target.
    """
    max_bytes, forbidden = _NAME_LIMITS_BY_SCHEME.get(
        target_uri.partition(":")[0], _OBJECT_STORE_LIMITS
    )
    parts = path.split("/")
    if is_folder_too:
        # No other segment contains a slash, so adding one forces a hash that can't collide with the directory's.
        parts[-1] = f"/{parts[-1]}"
    for index, part in enumerate(parts):
        is_reserved = (index, part) == (
            0,
            REPORTS_FOLDER,
        ) or _HASHED_NAME_PATTERN.fullmatch(part)
        if (
            is_reserved
            or part in ("", ".", "..")
            or len(part.encode()) > max_bytes
            or set(part) & set(forbidden)
        ):
            extension = re.search(r"\.[A-Za-z0-9]{1,8}\Z|\Z", part).group()
            parts[index] = (
                f"!{hashlib.sha256(part.encode()).hexdigest()[:32]}{extension}"
            )
    return "/".join(parts)
