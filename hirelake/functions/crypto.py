"""Message authentication with built-in Spark expressions (no Python UDFs).

Spark has ``sha2`` but no HMAC, so HMAC-SHA256 is composed from its
definition, H((K ^ opad) || H((K ^ ipad) || m)), with the two padded keys
made once on the driver.  The padded keys appear in query plans and event
logs, so treat those as secret when real keys are used.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

SHA256_BLOCK = 64


def _pads(secret: str) -> tuple[bytes, bytes]:
    key = secret.encode("utf-8")
    if len(key) > SHA256_BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(SHA256_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256_hex(secret: str, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 bytes of ``message``."""
    inner_pad, outer_pad = _pads(secret)
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(inner_pad)), message.cast("binary")), 256))
    return F.sha2(F.concat(F.lit(bytearray(outer_pad)), inner), 256)


def md5_key(secret: str) -> Column:
    """The 16-byte MD5 digest of a secret, as an AES-128 key literal."""
    return F.lit(bytearray(hashlib.md5(secret.encode("utf-8")).digest()))


def aes128_cbc_zero_iv_decrypt(hex_text: Column, secret: str) -> Column:
    """Decrypt hex ciphertext (AES-128-CBC, key MD5(secret), all-zero IV, PKCS
    padding) to text; NULL when it does not decode.  Spark reads the IV from
    the first 16 bytes, so a zero block is prepended."""
    cipher = F.try_to_binary(F.concat(F.lit("0" * 32), hex_text), F.lit("hex"))
    plain = F.try_aes_decrypt(cipher, md5_key(secret), F.lit("CBC"), F.lit("PKCS"))
    return plain.cast("string")
