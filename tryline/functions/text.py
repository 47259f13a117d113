"""Text helpers: lenient numbers, quoted dates, file names and action labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(value) -> Column:
    """Parse a stat value sent as text (or number) into a double.

    Blank text, ``-`` and anything that is not a number give null instead of
    failing the job.
    """
    text = _col(value).cast("string")
    return F.when(text.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"), text.try_cast("double"))


def clean_quoted(value) -> Column:
    """Remove curly and straight quotes and surrounding spaces from a date text."""
    return F.trim(F.translate(_col(value), "“”‘’\"'", ""))


def parse_timestamp_ntz(value) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ISO ``yyyy-MM-ddTHH:mm:ss`` text into a
    timestamp without time zone; unparsable text gives null."""
    return _col(value).try_cast("timestamp_ntz")


def parse_start(value) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text, and no other form, into a timestamp
    without time zone."""
    text = _col(value)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), parse_timestamp_ntz(text))


def millis_to_timestamp_ntz(millis) -> Column:
    """Epoch milliseconds as a UTC wall-clock timestamp without time zone,
    independent of the session time zone."""
    return F.timestamp_add("MILLISECOND", _col(millis), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def file_stem(path) -> Column:
    """The file name of a path without its directory and ``.json`` suffix."""
    return F.regexp_replace(F.substring_index(_col(path), "/", -1), r"\.json$", "")


def parse_numbers(text) -> Column:
    """Every number in a bracketed or plain text, in order, as an array of
    doubles. Brackets, spaces, newlines and carriage returns separate values;
    signs and exponents are kept (``8.2e-06`` stays ``8.2e-06``)."""
    tokens = F.regexp_extract_all(
        _col(text), F.lit(r"([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)"), F.lit(1)
    )
    return F.transform(tokens, lambda t: t.cast("double"))


def action_label(name, options) -> Column:
    """Live action label: the event name, plus the first option value for a
    ``Tackler Entry``, with every space removed (case kept)."""
    name = _col(name)
    first_option = F.get(F.map_values(_col(options)), 0)
    with_option = F.when(
        name == "Tackler Entry", F.concat(name, F.coalesce(first_option, F.lit("")))
    ).otherwise(name)
    return F.replace(with_option, F.lit(" "), F.lit(""))
