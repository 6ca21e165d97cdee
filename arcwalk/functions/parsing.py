"""Column expressions for parsing edges from lines of text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    regexp_replace,
    substring_index,
    when,
)

# Up to 18 digits always fit in a 64-bit integer.
_NUMBER = "[0-9]{1,18}"


@dataclass(frozen=True)
class LineFormat:
    """Edge-list line format. The first field is the source, the second is the target, and the rest are ignored.

    Attributes:
        labels: If true, ids are strings and are compared exactly. Otherwise ids are 1 to 18 ASCII digits, and
            lines starting with ``#`` are comments.
        separator: Literal field delimiter. Defaults to any run of spaces and tabs.
    """

    labels: bool = False
    separator: str | None = None

    def __post_init__(self) -> None:
        if self.separator == "":
            raise ValueError("the separator must not be empty")

    def is_edge(self, line: Column) -> Column:
        """Return whether the line contains a valid edge."""
        return line.rlike(self._pattern)

    def is_comment(self, line: Column) -> Column:
        """Return whether the line is a header or comment. Always false for labels, which may start with ``#``."""
        return lit(False) if self.labels else line.startswith("#")

    def with_ends(self, lines: DataFrame) -> DataFrame:
        """Parse ``line_text`` into ``src`` and ``dst`` columns. Both are null if the line is not an edge."""
        # A match is rewritten as the two fields joined by a newline, which cannot occur in an input line. Wrapping it
        # in a generator (explode) stops the optimizer from inlining the expression into every downstream filter.
        extracted = regexp_replace("line_text", f"{self._pattern}(?s:.*)", "$1\n$2")
        fields = col("_fields")
        id_type = "string" if self.labels else "long"
        endpoints = (
            when(
                fields.contains("\n"), substring_index(fields, "\n", side).cast(id_type)
            )
            for side in (1, -1)
        )
        parsed = lines.withColumn("_fields", explode(array(extracted)))
        return parsed.withColumns(dict(zip(("src", "dst"), endpoints))).drop("_fields")

    @property
    def _pattern(self) -> str:
        if self.separator is None:
            field = r"[^ \t]++" if self.labels else _NUMBER
            return rf"^[ \t]*+({field})[ \t]++({field})(?![^ \t])"
        separator = "".join(
            rf"\x{{{ord(character):x}}}" for character in self.separator
        )
        field = rf"(?:(?!{separator}).)++" if self.labels else _NUMBER
        return rf"(?s)^({field}){separator}({field})(?:{separator}|\z)"


NUMERIC_FORMAT = LineFormat()
LABEL_FORMAT = LineFormat(labels=True)


def classify_line(line: Column) -> Column:
    """Classify a line of numeric ids as ``edge``, ``comment``, ``blank``, ``short`` or ``bad_id``."""
    return (
        when(NUMERIC_FORMAT.is_edge(line), "edge")
        .when(NUMERIC_FORMAT.is_comment(line), "comment")
        .when(~line.rlike(r"[^ \t]"), "blank")
        .when(~LABEL_FORMAT.is_edge(line), "short")
        .otherwise("bad_id")
    )
