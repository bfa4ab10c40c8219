"""Detect and hash plaintext passwords.

Passwords are stored as unsalted SHA-256 for compatibility with the login system. This removes
plaintext from a table, but is not a secure way to store passwords in a new system.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, octet_length, rtrim, sha2, when

# Length of a hex-encoded SHA-256 digest. Shorter values cannot be hashes.
HASH_BYTES = 64

# Flag column marking rows whose secret was already hashed during a load.
HASHED_ON_LOAD = "hashed_on_load"


def is_unhashed(secret: Column | str) -> Column:
    """Check whether a secret is null or too short to be a hash. Never returns null."""
    return coalesce(octet_length(secret), lit(0)) < HASH_BYTES


def is_plaintext(secret: Column | str) -> Column:
    """Check whether a secret is unhashed and non-blank. Hashing blank values would conceal them."""
    return is_unhashed(secret) & coalesce(rtrim(secret) != "", lit(False))


def hash_plaintext(secret: str) -> Column:
    """Hash plaintext secrets and leave all other values unchanged. Idempotent."""
    return when(is_plaintext(secret), sha2(secret, 256)).otherwise(col(secret))
