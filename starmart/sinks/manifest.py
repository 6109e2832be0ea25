"""The manifest that records which input a target's six tables were built from."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from starmart.files import read_text, write_text
from starmart.sinks.warehouse import Warehouse


class Manifest(NamedTuple):
    """A published month. ``version`` identifies the input's content, or is empty if unknown."""

    period: str
    version: str = ""


def read_manifest(target: Warehouse) -> Manifest | None:
    """Return the manifest, or None if it is missing or a load is running or has failed."""
    text = read_text(target.spark, target.manifest_path())
    return Manifest(*text.split("\n", 1)) if text else None


@contextmanager
def replacing_with(target: Warehouse, manifest: Manifest) -> Iterator[None]:
    """Clear the manifest, and write the new one only if the ``with`` block succeeds."""
    write_text(target.spark, target.manifest_path(), "")
    yield
    write_text(target.spark, target.manifest_path(), "\n".join(manifest))
