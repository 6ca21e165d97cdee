"""Text formats for the output files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

# Distance line templates, keyed by vertex pair or by target. Both put the target before the source.
PAIR_KEYED = "((%s,%s),%s)"
TARGET_KEYED = "(%s,(%s,%s))"

# Template for the two-line cycle report.
CYCLE_REPORT = "Total Cycles with length %s is: %s\nMax Cycle Size is: %s"


def fill_template(template: str, *columns: str) -> Column:
    """Substitute a column for each ``%s``. Uses ``concat``, which is several times faster than ``format_string``."""
    prefix, *literals = template.split("%s")
    parts = [lit(prefix)]
    for column, literal in zip(columns, literals, strict=True):
        parts += [col(column).cast("string"), lit(literal)]
    return concat(*parts)


def format_distance_line(template: str) -> Column:
    """Format ``src``, ``dst`` and ``distance`` using the ``PAIR_KEYED`` or ``TARGET_KEYED`` template."""
    return fill_template(template, "dst", "src", "distance")


def format_cycle_report() -> Column:
    """Format ``cycle_length``, ``total_cycles`` and ``max_cycle_size`` as the cycle report."""
    return fill_template(CYCLE_REPORT, "cycle_length", "total_cycles", "max_cycle_size")
