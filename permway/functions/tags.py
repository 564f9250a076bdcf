"""Parsing of free-text OSM tag values.

OSM tags are free text. Typed columns take a value only when it reads
cleanly; everything else becomes NULL and is reported instead of aborting a
load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags that become typed columns of the ways table, in column order.
WAY_TAGS = ("electrified", "voltage", "gauge", "maxspeed", "tracks", "usage")
INTEGER_TAGS = ("voltage", "maxspeed", "tracks")
TEXT_TAGS = ("electrified", "gauge", "usage")
TEXT_TAG_MAX_LENGTH = 20

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def strip_whitespace(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_integer_text(c: Column) -> Column:
    """True when the value, trimmed of surrounding white space, is a signed decimal integer."""
    return strip_whitespace(c).rlike(INTEGER_PATTERN)


def parse_int(c: Column) -> Column:
    """Trimmed signed decimal integer, else NULL (``80;100``, ``none``, ``3 000`` give NULL)."""
    trimmed = strip_whitespace(c)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("int"))


def bounded_text(c: Column, max_length: int = TEXT_TAG_MAX_LENGTH) -> Column:
    """The value unchanged, or NULL when it is longer than ``max_length`` characters."""
    return F.when(F.length(c) <= max_length, c)


def tag(tags: Column | str, name: str) -> Column:
    """A tag value, NULL when the map or the key is absent."""
    t = F.col(tags) if isinstance(tags, str) else tags
    return F.try_element_at(t, F.lit(name))


def normalize_ref(raw: Column) -> Column:
    """Route number: missing or ``-`` gives NULL; with a space, the spaces are removed
    and the rest read as a decimal integer (``0 10`` gives ``10``, ``S 1`` NULL);
    otherwise unchanged (``010`` stays)."""
    squeezed = F.replace(raw, F.lit(" "), F.lit(""))
    parsed = F.when(squeezed.rlike(INTEGER_PATTERN), squeezed.try_cast("long").cast("string"))
    return (
        F.when(raw.isNull() | (raw == "-"), F.lit(None).cast("string"))
        .when(F.instr(raw, " ") > 0, parsed)
        .otherwise(raw)
    )


def ref_outcome(raw: Column) -> Column:
    """How :func:`normalize_ref` treated a ref: missing, dash, parsed, failed or kept."""
    return (
        F.when(raw.isNull(), F.lit("missing"))
        .when(raw == "-", F.lit("dash"))
        .when(F.instr(raw, " ") > 0,
              F.when(normalize_ref(raw).isNotNull(), F.lit("parsed")).otherwise(F.lit("failed")))
        .otherwise(F.lit("kept"))
    )
