"""Deterministic entity ids.

Every source entity (game, team, athlete, season, league) gets a name-based
UUID, version 5, in the DNS namespace, of the source id text followed
directly by the provider name. The same source record therefore maps to the
same id in every run and on every executor, which is what makes the keyed
upserts idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4122 namespace UUID for DNS names, as 32 hex digits.
DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stable_id(value, source) -> Column:
    """UUIDv5(DNS, value || source) as lower-case hex with hyphens.

    ``value`` is cast to text first; a null value gives a null id. ``source``
    may be a column or a plain string.
    """
    value = _col(value).cast("string")
    source = F.lit(source) if isinstance(source, str) else _col(source)
    digest = F.sha1(
        F.concat(F.unhex(F.lit(DNS_NAMESPACE_HEX)), F.encode(F.concat(value, source), "UTF-8"))
    )
    # Version nibble (hex digit 13) becomes 5; the variant nibble (digit 17)
    # keeps its two low bits and gets the high bits 10. A null makes every part
    # null. Without a condition around them the parts share one digest; inside
    # one, Spark works it out for each part.
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-5"),
        F.substring(digest, 14, 3),
        F.lit("-"),
        variant,
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )


def stable_id_sql(value_sql: str, source_sql: str) -> str:
    """The same id as a SQL expression (DuckDB dialect) over the SQL text
    expressions ``value_sql`` and ``source_sql``, for reference queries run
    outside Spark."""
    h = f"sha1(unhex('{DNS_NAMESPACE_HEX}') || encode(({value_sql}) || ({source_sql})))"
    return (
        f"lower(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-5' || substr({h}, 14, 3) || '-' || "
        f"translate(substr({h}, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr({h}, 18, 3) || '-' || "
        f"substr({h}, 21, 12))"
    )
