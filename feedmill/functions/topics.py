"""Mapping from events to topic names and record keys."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit

UNKNOWN_TYPE = "unknown"


def record_key(event_type: Column | str) -> Column:
    """Return the record key as a string; keying by event type preserves ordering within each type."""
    return coalesce(event_type, lit(UNKNOWN_TYPE))


@dataclass(frozen=True)
class Topics:
    """One topic per event type, named `<prefix>.<type>`, plus a dead-letter topic."""

    prefix: str = "code_events"
    dead_letter: str = "code_events_dlq"

    @property
    def pattern(self) -> str:
        """Regular expression for event topics; it excludes dead-letter and retry topics."""
        return rf"^(?!{re.escape(self.dead_letter)}\z){re.escape(self.prefix)}\.[^.]+\z"

    def is_event_topic(self) -> Column:
        """True where the `topic` column names an event topic."""
        topic = col("topic")
        # The prefix filter is implied by the pattern, but it enables Parquet predicate pushdown.
        return topic.startswith(f"{self.prefix}.") & topic.rlike(self.pattern)

    def is_dead_letter(self) -> Column:
        """True where the `topic` column names the dead-letter topic."""
        return col("topic") == self.dead_letter

    def name_for(self, event_type: Column | str) -> Column:
        """Return the destination topic for an event type."""
        return concat(lit(f"{self.prefix}."), record_key(event_type))


DEFAULT_TOPICS = Topics()
