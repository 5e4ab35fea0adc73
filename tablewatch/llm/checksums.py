"""Validate the checksums embedded in credential formats, to filter out false positives."""

import hashlib
import zlib
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

_BASE62 = digits + ascii_uppercase + ascii_lowercase
_BASE58 = "".join(symbol for symbol in _BASE62 if symbol not in "0OIl")
# The alphabet and the generator of Bech32's error-detecting code (BIP 173).
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Check that the last six characters of ``prefix_body`` are the Base62 CRC-32 of the rest of the body."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], _BASE62)


def is_base58check(key: str) -> bool:
    """Check that the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    number = _decode_base_n(key, _BASE58)
    raw = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def is_bech32(key: str) -> bool:
    prefix, _, data = key.lower().rpartition("1")
    remainder = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(_BECH32.index, data),
    ]:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def _decode_base_n(encoded: str, alphabet: str) -> int:
    return reduce(
        lambda acc, symbol: acc * len(alphabet) + alphabet.index(symbol), encoded, 0
    )
