"""The printable character that byte-level vocabularies write for each byte."""

from __future__ import annotations

#: Bytes that are printable in Latin-1 stand for themselves; the others take code points from 256 on, in order.
PRINTABLE = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
HIDDEN = [b for b in range(256) if b not in PRINTABLE]
BYTE_TO_CHAR: dict[int, str] = {b: chr(b) for b in PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(HIDDEN)}
CHAR_TO_BYTE: dict[str, int] = {c: b for b, c in BYTE_TO_CHAR.items()}
