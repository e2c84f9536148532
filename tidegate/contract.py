"""The data contract: the top-level keys a payload must have and their JSON types."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit

FIELD_TYPES = ("integer", "string")

# The event types that producers are known to send. Only audits check them; row validation is structural.
EVENT_TYPES = ("event_one", "event_two", "event_three")


@dataclass(frozen=True)
class Field:
    """A contract field. The name is matched literally; a type other than ``integer`` or ``string`` matches no value."""

    name: str
    json_type: str
    required: bool = True
    nullable: bool = False

    def accepts(self, actual_type: Column) -> Column:
        """Return whether a value of JSON type ``actual_type`` (SQL null for a missing key) satisfies this field."""
        is_valid = (
            actual_type.eqNullSafe(self.json_type)
            if self.json_type in FIELD_TYPES
            else lit(False)
        )
        if self.nullable:
            is_valid |= actual_type.eqNullSafe("null")
        if not self.required:
            is_valid |= actual_type.isNull()
        return is_valid


Contract = tuple[Field, ...]

EVENT_CONTRACT: Contract = (
    Field("id", "integer"),
    Field("event_type", "string"),
    Field("event_ts", "string"),
    Field("message", "string"),
)
