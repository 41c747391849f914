"""The Avro schema registry: numbered schema versions per event type."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from importlib import resources
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feedmill import schemas
from feedmill.functions.avro_schema import UnsupportedSchemaError, parse_schema
from feedmill.sinks.files import Folder
from feedmill.sinks.table import Table
from feedmill.sources.tables import create_literal_df

# The registry is configuration that is serialized with tasks. A larger table is rejected as the wrong input.
MAX_SCHEMAS = 10_000


class SchemaEntry(NamedTuple):
    """A registered schema version."""

    schema_id: int
    event_type: str
    schema_version: int
    schema_json: str

    @property
    def schema(self) -> dict | None:
        """The parsed Avro schema, or None if unsupported, so that only records using this schema fail."""
        try:
            return parse_schema(self.schema_json)
        except UnsupportedSchemaError:
            return None


def load_bundled_schema(name: str) -> str:
    """Read an Avro schema file bundled with the library."""
    return (
        resources.files(__package__)
        .joinpath(f"{name}.avsc")
        .read_text(encoding="utf-8")
    )


def load_bundled_push_schema() -> str:
    """Read the bundled Avro schema for push events."""
    return load_bundled_schema(schemas.PUSH)


class SchemaRegistry:
    """An in-memory registry of up to `MAX_SCHEMAS` schemas, sorted by ascending version."""

    def __init__(self, entries: Iterable[SchemaEntry] = ()) -> None:
        self.entries = sorted(
            entries, key=lambda entry: (entry.schema_version, entry.schema_id)
        )
        if len(self.entries) > MAX_SCHEMAS:
            raise ValueError(f"a registry holds at most {MAX_SCHEMAS} schemas")

    @classmethod
    def from_table(cls, df: DataFrame) -> SchemaRegistry:
        """Load a registry from rows of `schema_id, event_type, schema_version, schema_json`."""
        return cls(
            SchemaEntry(*row)
            for row in df.select(*SchemaEntry._fields).take(MAX_SCHEMAS + 1)
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> SchemaRegistry:
        """Load a registry from `<event type>.avsc` files. A missing directory gives an empty registry."""
        folder = Folder(spark, path)
        files = enumerate(folder.glob("*.avsc"), start=1)
        return cls(
            SchemaEntry(index, name.removesuffix(".avsc"), 1, folder.read_text(name))
            for index, name in files
        )

    def newest(self) -> dict[str, SchemaEntry]:
        """Return the latest schema version for each event type."""
        return {entry.event_type: entry for entry in self.entries}

    def oldest(self) -> dict[str, SchemaEntry]:
        """Return the earliest schema version for each event type."""
        return {entry.event_type: entry for entry in reversed(self.entries)}

    def schemas_by_id(self) -> dict[int, dict]:
        """Return all supported schemas, keyed by the schema id used in framed messages."""
        return {
            entry.schema_id: schema
            for entry in self.entries
            if (schema := entry.schema)
        }

    def entry_for(self, event_type: str, schema_json: str) -> SchemaEntry:
        """Return the schema's existing entry, or build one with the next id and version."""
        parse_schema(schema_json)
        versions = [entry for entry in self.entries if entry.event_type == event_type]
        for entry in reversed(versions):
            if json.loads(entry.schema_json) == json.loads(schema_json):
                return entry
        next_id = max((entry.schema_id for entry in self.entries), default=0) + 1
        next_version = versions[-1].schema_version + 1 if versions else 1
        return SchemaEntry(next_id, event_type, next_version, schema_json)


# Returns the current registry. Streams call it before every batch to pick up new schema versions.
RegistrySource = Callable[[], SchemaRegistry]


def register(
    table: Table, event_type: str, schema_json: str, base: SchemaRegistry | None = None
) -> SchemaEntry:
    """Register a schema. An existing schema keeps its id; a new one gets the next id and is appended to `table`.

    Schemas in `base` are treated as already registered.
    """
    stored_entries = (
        SchemaRegistry.from_table(table.read()).entries if table.files() else []
    )
    registry = SchemaRegistry(stored_entries + (base.entries if base else []))
    entry = registry.entry_for(event_type, schema_json)
    if entry not in registry.entries:
        table.append(
            create_literal_df(
                table.spark, [entry._asdict()], schemas.TABLE_SCHEMAS["avro_schemas"]
            )
        )
    return entry
