"""The payload format interface used by the jobs."""

from typing import Protocol

from pyspark.sql import Column, DataFrame


class PayloadFormat(Protocol):
    """Serializes and deserializes monitoring records in the ``payload`` column."""

    def parse(self, envelopes: DataFrame) -> DataFrame:
        """Parse and validate payloads, adding ``record``, ``extras`` and ``reason`` columns.

        ``record`` is a struct of the record's fields, ``extras`` holds any unknown fields in encoded form, and
        ``reason`` is null unless the payload is invalid.
        """

    def parse_unchecked(self) -> Column:
        """Parse only the ``record``, skipping validation. Use for payloads that are known to be valid."""

    def serialize(self, extras: Column) -> Column:
        """Serialize a row's record columns into a payload, including ``extras`` if not null."""
