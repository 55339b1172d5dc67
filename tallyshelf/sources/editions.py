"""Versioned output directories that replace earlier output atomically.

Overwriting a directory deletes it first, so a failed write would leave nothing to read. Instead, each write goes to a
new numbered version (an edition) and ends with a completion marker. The latest complete edition is the current one::

    reports/edition-000007/_COMPLETE
    reports/edition-000007/flat/part-*
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyshelf.sources.files import Location

_COMPLETION_MARKER = "_COMPLETE"


def list_editions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Return the paths of all editions in ``folder``, including incomplete ones, keyed by edition number."""
    matches = [
        re.fullmatch("edition-([0-9]+)", name)
        for name in Location(spark, folder).children()
    ]
    return {int(match[1]): f"{folder}/{match[0]}" for match in matches if match}


def get_current_edition(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete edition, or None if there is none."""
    paths_desc = [
        path for _, path in sorted(list_editions(spark, folder).items(), reverse=True)
    ]
    return next(
        (
            path
            for path in paths_desc
            if Location(spark, f"{path}/{_COMPLETION_MARKER}").exists()
        ),
        None,
    )


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new output path, which becomes the current edition if the block exits without an exception."""
    path = f"{folder}/edition-{max(list_editions(spark, folder), default=0) + 1:06d}"
    yield path
    Location(spark, f"{path}/{_COMPLETION_MARKER}").write_new_text("")
