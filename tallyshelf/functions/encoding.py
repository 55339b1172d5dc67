"""Helpers for decoding feed bytes in any charset supported by the JVM."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

FEED_ENCODING = "cp1250"
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

_DECODING_SETTINGS = (
    "spark.sql.legacy.javaCharsets",
    "spark.sql.legacy.codingErrorAction",
)
_settings_lock = threading.Lock()


@contextmanager
def lenient_decoding(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow ``decode`` to accept Windows code pages and replace undecodable bytes with U+FFFD.

    Spark 4 only supports these through session configs. ``decode`` captures the configs when its DataFrame is
    defined, so the previous values can be restored on exit. Decoding as Latin-1 and mapping the characters with
    ``translate`` would avoid the config change, but is several times slower.
    """
    with _settings_lock:
        previous_conf = {key: spark.conf.get(key, None) for key in _DECODING_SETTINGS}
        try:
            for key in previous_conf:
                spark.conf.set(key, "true")
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def validate_encoding(encoding: str) -> None:
    """Require ASCII-compatible tabs, line endings and spaces, because lines are split and trimmed as bytes."""
    if "\t\r\n ".encode(encoding) != b"\t\r\n ":
        raise ValueError(
            f"feeds cannot be read as {encoding}, which does not extend ASCII"
        )


def get_undefined_bytes(code_page: str) -> bytes:
    """Return the byte values that have no character mapping in a single-byte code page."""
    return bytes(
        byte
        for byte in range(256)
        if bytes([byte]).decode(code_page, "replace") == REPLACEMENT_CHAR
    )
