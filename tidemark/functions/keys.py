"""SQL expressions for hash keys."""


def hash_key(business_key: str) -> str:
    """Return the 16-byte MD5 of a key's UTF-8 text, without normalisation; null for a null key."""
    return f"unhex(md5(CAST({business_key} AS STRING)))"


def link_hash_key(*business_keys: str) -> str:
    """Return the hash key of a link between several business keys.

    Each key is length-prefixed, so ('ab', 'c'), ('a', 'bc') and ('abc', null) hash differently.
    """
    string_keys = [f"CAST({key} AS STRING)" for key in business_keys]
    prefixed_keys = [
        f"coalesce(concat(octet_length({key}), ':', {key}), '-')" for key in string_keys
    ]
    return hash_key(f"concat({', '.join(prefixed_keys)})")


def fingerprint(*columns: str) -> str:
    """Return a cheap 64-bit hash for distributing rows. It may collide: never use for equality."""
    return f"xxhash64({', '.join(columns)})"


def hex_text(key: str) -> str:
    """Format a binary key as a lower-case hexadecimal string."""
    return f"lower(hex({key}))"
