"""Types for declaring table schemas and constraints."""

from dataclasses import dataclass
from enum import Enum, auto


@dataclass(frozen=True)
class Sequence:
    """A bounded sequence of consecutive integers that never wraps around."""

    first: int
    last: int


@dataclass(frozen=True)
class Field:
    """A stored column.

    `size` is the maximum length, in code points for text and digits for integers. `pattern` is a
    regular expression that must match somewhere in the text, and `bound` is a comparison such as
    "> 0". A `monthly` date is entered as year and month. `default` supplies the value when a new
    row omits it.
    """

    name: str
    type: str
    required: bool = False
    size: int | None = None
    pattern: str | None = None
    bound: str | None = None
    monthly: bool = False
    default: Sequence | None = None

    @property
    def is_text(self) -> bool:
        return self.type == "string"

    @property
    def is_date(self) -> bool:
        return self.type == "date"

    @property
    def is_integer(self) -> bool:
        return self.type in ("int", "bigint")


@dataclass(frozen=True)
class Rule:
    """A named validation rule for a column. A row violates it if the `broken` predicate is true."""

    kind: str
    column: str
    broken: str

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.column}"


@dataclass(frozen=True)
class ComputedColumn:
    """A column derived from other columns in the same row, never supplied as input."""

    name: str
    expression: str


class OnDelete(Enum):
    """The action applied to referencing rows when their parent row is deleted."""

    CASCADE = auto()
    SET_NULL = auto()
    BLOCK = auto()


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the primary key of the `parent` table."""

    column: str
    parent: str
    on_delete: OnDelete = OnDelete.CASCADE


class DuplicatePolicy(Enum):
    """The kind of duplicate keys a raw extract may have: none, exact copies or conflicting rows."""

    NEVER = auto()
    COPIES = auto()
    CONFLICTS = auto()


@dataclass(frozen=True)
class Table:
    """A table's columns, primary key and constraints. `issues_key` gives new rows sequential ids.

    Data files are sorted by the `clustered_by` columns and then by the key. The `searched` columns
    have high cardinality and do not follow that sort order, so they get Bloom filters.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    issues_key: bool = False
    repeats: DuplicatePolicy = DuplicatePolicy.CONFLICTS
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[Rule, ...] = ()
    computed: tuple[ComputedColumn, ...] = ()
    clustered_by: tuple[str, ...] = ()
    searched: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def computed_columns(self) -> list[str]:
        """The computed columns as aliased SQL expressions."""
        return [f"{column.expression} AS {column.name}" for column in self.computed]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def id_column(self) -> str:
        """The primary key column. Only valid for tables with a single-column key."""
        (column,) = self.key
        return column

    @property
    def stored_order(self) -> tuple[str, ...]:
        return self.clustered_by + self.key

    @property
    def month_column(self) -> str | None:
        """The date column used to partition the table by month, if any."""
        return next((field.name for field in self.fields if field.monthly), None)

    @property
    def value_fields(self) -> list[Field]:
        """The user-entered fields: all except generated ids and foreign keys."""
        id_columns = {fk.column for fk in self.foreign_keys}
        id_columns.update(self.key if self.issues_key else ())
        return [field for field in self.fields if field.name not in id_columns]

    @property
    def defaulted_fields(self) -> list[Field]:
        return [field for field in self.fields if field.default]

    @property
    def parent_links(self) -> list[ForeignKey]:
        """The foreign keys that reference other tables."""
        return [fk for fk in self.foreign_keys if fk.parent != self.name]

    @property
    def self_link(self) -> ForeignKey | None:
        """The self-referencing foreign key, if any."""
        return next((fk for fk in self.foreign_keys if fk.parent == self.name), None)

    def field(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise ValueError(
            f"{self.name} has no column {name!r}; its columns are {self.columns}"
        )
