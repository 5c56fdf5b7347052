"""Vault hash keys as native column expressions (no Python UDF).

A hash key is the lower-case hex SHA-256 of the key's text.  Integer keys
hash their decimal text, so digests equal ``hashlib.sha256(str(k).encode())``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def hash_key(c: str | Column) -> Column:
    """SHA-256 hex of one business key; NULL stays NULL.  No trimming or case folding."""
    return F.sha2(_text(c), 256)


def composite_key_text(cols: list[str | Column] | tuple, delimiter: str = "") -> Column:
    """Keys written in order and joined by ``delimiter``; NULL if any key is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL-in, NULL-out rule.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i and delimiter:
            parts.append(F.lit(delimiter))
        parts.append(_text(c))
    return F.concat(*parts)


def composite_hash_key(cols: list[str | Column] | tuple, delimiter: str = "") -> Column:
    """Link hash: SHA-256 hex of the joined key text.

    With the empty delimiter, different tuples can share a digest
    ((1, 23) and (12, 3)); pass a delimiter such as ``"||"`` to avoid that.
    """
    return F.sha2(composite_key_text(cols, delimiter), 256)


def attribute_hash(cols: list[str] | tuple) -> Column:
    """Digest of a tuple of attributes that tells NULL from empty and keeps case.

    Used to compare satellite payloads: equal digests mean equal tuples
    (NULL equal to NULL).
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]),
                            {"ignoreNullFields": "false"}), 256)
