"""Batch identifiers for idempotent writes, and related write errors."""

from __future__ import annotations

from dataclasses import dataclass


class TargetUnreachable(RuntimeError):
    """A job cannot reach its write target."""


class ConcurrentModificationError(RuntimeError):
    """A write conflicted with another job's commit. No changes were committed."""


@dataclass(frozen=True)
class Delivery:
    """Identifies a batch by writer and number. Numbers increase per writer, and any batch may be replayed."""

    writer: str
    number: int = 0


# Identifies the write that seeds a new table from an existing one.
INITIAL_LOAD = Delivery("first_copy")
