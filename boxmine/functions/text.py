"""SQL expressions for names, list keys and raw bytes."""

# Multiplier and modulus of the name hash. Stored keys depend on both.
HASH_MULTIPLIER = 5
HASH_MODULUS = 2353639

# Lists with a decimal integer key belong to the mining job; other lists share the same store.
OWNED_KEY_PATTERN = "-?[0-9]+"


def name_hash(text: str) -> str:
    """Compute a polynomial hash of signed UTF-8 bytes. Can be negative; null for null input."""
    byte_chars = f"split(decode(binary({text}), 'ISO-8859-1'), '')"
    signed_byte = "(ascii(octet) ^ 128) - 128"
    merge_expr = f"({HASH_MULTIPLIER} * total + {signed_byte}) % {HASH_MODULUS}"
    return f"aggregate({byte_chars}, 0L, (total, octet) -> {merge_expr})"


def decode_utf8(data: str) -> str:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return f"make_valid_utf8(string({data}))"


def is_owned(list_key: str) -> str:
    """Check whether a list belongs to the mining job."""
    return rf"({list_key} RLIKE r'\A{OWNED_KEY_PATTERN}\z')"
