"""Identifiers: the 11-character UID format and stable generated UIDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# UID alphabet: letters first, so the first character can be drawn from the letters only.
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHANUMERIC = LETTERS + "0123456789"

ANY_UID = r"^[A-Za-z0-9]{11}\z"
STRICT_UID = r"^[A-Za-z][A-Za-z0-9]{10}\z"


def is_uid(col: Column, strict: bool = False) -> Column:
    """Whether the value is 11 ASCII letters or digits (strict: starting with a letter)."""
    return F.coalesce(F.regexp_like(col, F.lit(STRICT_UID if strict else ANY_UID)), F.lit(False))


def stable_uid(*keys: Column, namespace: str = "uid") -> Column:
    """A UID (letter, then 10 letters or digits) derived from a hash of ``keys``.

    The same keys always give the same UID, so re-executed tasks and reruns
    agree; different keys collide with probability about 62**-10.
    """
    digest = F.sha2(F.concat_ws("\u001f", F.lit(namespace), *[k.cast("string") for k in keys]), 256)
    chars = []
    for i in range(11):
        byte = F.conv(F.substring(digest, 2 * i + 1, 4), 16, 10).cast("int")
        alphabet, n = (LETTERS, 52) if i == 0 else (ALPHANUMERIC, 62)
        chars.append(F.substring(F.lit(alphabet), (byte % n) + 1, 1))
    return F.concat(*chars)
