"""Simulate a job crash after a version is written but before it is committed."""

from contextlib import contextmanager
from unittest import mock

from fareledger.sources import files


class Stop(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_before_commit(table):
    """Raise ``Stop`` instead of committing a version in a directory whose path contains ``table``."""
    original_touch = files.touch

    def touch_or_raise(spark, path):
        if f"/{table}/" in path:
            raise Stop(path)
        original_touch(spark, path)

    with mock.patch.object(files, "touch", touch_or_raise):
        yield
