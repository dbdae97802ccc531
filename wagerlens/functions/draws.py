"""Provably-fair draws as Spark column expressions.

A draw is the lower-case hex SHA-256 of ``server_seed:client_seed:nonce``; its
unit value is the first 8 hex digits read as an integer and divided by
0xffffffff, so it lies in [0, 1] with both ends included.  Everything here is a
built-in expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0xffffffff: the largest value of 8 hex digits.
UNIT_DENOMINATOR = 4294967295.0

NONCE_MODES = ("add", "concat")


def draw_hash(server_seed: Column, client_seed: Column, nonce_text: Column) -> Column:
    """Hex SHA-256 of ``server_seed:client_seed:nonce`` (null if any part is null)."""
    return F.sha2(F.concat(server_seed, F.lit(":"), client_seed, F.lit(":"), nonce_text), 256)


def unit_value(hash_hex: Column) -> Column:
    """First 8 hex digits of a draw hash scaled to [0, 1]."""
    return (F.conv(F.substring(hash_hex, 1, 8), 16, 10).cast("bigint").cast("double")
            / F.lit(UNIT_DENOMINATOR))


def nonce_text(nonce: Column, offset=0, nonce_mode: str = "add") -> Column:
    """Text of the nonce used for the ``offset``-th extra draw of a round.

    ``add`` adds the offset as a number.  ``concat`` appends it as text, which is
    what a service does when its database driver hands back BIGINT columns as
    strings (``"7" + 1`` is ``"71"``).
    """
    off = offset if isinstance(offset, Column) else F.lit(offset)
    if nonce_mode == "add":
        return (nonce + off).cast("string")
    if nonce_mode == "concat":
        return F.concat(nonce.cast("string"), off.cast("string"))
    raise ValueError(f"nonce_mode must be one of {NONCE_MODES}, got {nonce_mode!r}")


def unit_draw(server_seed: Column, client_seed: Column, nonce_txt: Column) -> Column:
    return unit_value(draw_hash(server_seed, client_seed, nonce_txt))


def _xor_pad_hex(key_hex128: Column, pad_byte: int) -> Column:
    """XOR every byte of a 64-byte key (as 128 hex digits) with ``pad_byte``.

    Works in 4-byte words so each step is one ``conv`` and one integer XOR.
    """
    word_pad = int(f"{pad_byte:02x}" * 4, 16)
    words = F.transform(
        F.sequence(F.lit(0), F.lit(15)),
        lambda i: F.lpad(
            F.hex(F.conv(F.substr(key_hex128, i * 8 + 1, F.lit(8)), 16, 10).cast("bigint")
                  .bitwiseXOR(F.lit(word_pad))),
            8, "0"),
    )
    return F.array_join(words, "")


def hmac_sha256_hex(key: Column, message: Column) -> Column:
    """RFC 2104 HMAC-SHA256 with a per-row key, from ``sha2`` and ``unhex``.

    ``key`` and ``message`` are binary columns.  Keys longer than the 64-byte
    block are hashed first; shorter keys are zero-padded.
    """
    block_key = F.when(F.octet_length(key) > 64, F.unhex(F.sha2(key, 256))).otherwise(key)
    key_hex = F.rpad(F.hex(block_key), 128, "0")
    inner = F.sha2(F.concat(F.unhex(_xor_pad_hex(key_hex, 0x36)), message), 256)
    return F.sha2(F.concat(F.unhex(_xor_pad_hex(key_hex, 0x5C)), F.unhex(inner)), 256)
