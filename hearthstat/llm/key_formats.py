"""Detect private keys and signed tokens by their structure. These functions never raise on malformed input."""

from __future__ import annotations

import base64
import json
import re

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Signature sizes in bytes, as specified by RFC 7518 and RFC 8037. RSA signature size depends on the key size.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_type(content: bytes) -> str | None:
    """Return the private key type if the entire input encodes a key, otherwise None."""
    if content.startswith(_OPENSSH_MAGIC):
        return (
            "openssh_key" if _is_openssh_key(content[len(_OPENSSH_MAGIC) :]) else None
        )
    outer = _parse_der_elements(content) if content[:1] == bytes([_SEQUENCE]) else []
    fields = _parse_der_elements(outer[0][1]) if len(outer) == 1 else []
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags == [_SEQUENCE, _OCTETS]:
        # A digest has the same outer structure, but no algorithm parameters.
        return (
            "encrypted_key" if _der_tags(values[0]) == [_OBJECT_ID, _SEQUENCE] else None
        )
    if tags[:1] != [_INTEGER] or values[0] not in (b"\0", b"\1"):
        return None
    if tags[1:9] == [_INTEGER] * 8:
        modulus, first_prime, second_prime = (
            int.from_bytes(values[index]) for index in (1, 4, 5)
        )
        return "rsa_key" if modulus == first_prime * second_prime else None
    if tags[1:] == [_INTEGER] * 5:
        return "dsa_key"
    if tags[1:3] == [_SEQUENCE, _OCTETS]:
        return (
            "pkcs8_key"
            if _der_tags(values[1])[:1] == [_OBJECT_ID]
            and len(_der_tags(values[2])) == 1
            else None
        )
    return (
        "ec_key"
        if tags[1:2] == [_OCTETS] and values[0] == b"\1" and 20 <= len(values[1]) <= 66
        else None
    )


def is_fernet_token(content: bytes) -> bool:
    """Check for the Fernet layout: version 0x80, a plausible 64-bit timestamp, an IV, full cipher blocks, an HMAC."""
    return (
        content.startswith(b"\x80\0\0\0\0")
        and len(content) >= 73
        and (len(content) - 57) % 16 == 0
    )


def detect_web_token(segments: list[str]) -> tuple[str, int] | None:
    """Return the type and segment count of the JWT or JWE at the start of the dot-separated segments, or None."""
    try:
        header = json.loads(from_base64(segments[0]))
    except (ValueError, RecursionError):
        return None
    algorithm = header.get("alg") if isinstance(header, dict) else None
    if not isinstance(algorithm, str):
        return None
    if "enc" in header:
        return (
            ("jwe", 5)
            if len(segments) >= 5 and all(map(from_base64, segments[2:5]))
            else None
        )
    size = len(from_base64(segments[2]))
    is_rsa = (
        re.fullmatch("[RP]S(256|384|512)", algorithm) and size >= 128 and size % 32 == 0
    )
    return (
        ("jwt", 3)
        if from_base64(segments[1])
        and (is_rsa or size in _SIGNATURE_BYTES.get(algorithm, ()))
        else None
    )


def _parse_der_elements(content: bytes) -> list[tuple[int, bytes]]:
    """Parse DER elements into (tag, value) pairs. Return an empty list unless they span the input exactly."""
    elements, offset = [], 0
    while offset + 2 <= len(content):
        tag, size = content[offset], content[offset + 1]
        offset += 2
        if size >= 0x80:
            length_bytes = size - 0x80
            if not 1 <= length_bytes <= 4:
                return []
            size = int.from_bytes(content[offset : offset + length_bytes])
            offset = offset + length_bytes
        elements.append((tag, content[offset : offset + size]))
        offset += size
    return elements if offset == len(content) else []


def _der_tags(content: bytes) -> list[int]:
    return [tag for tag, _ in _parse_der_elements(content)]


def _is_openssh_key(content: bytes) -> bool:
    """Check for the OpenSSH layout: cipher, KDF, KDF options, key count 1, public and private keys, optional tag."""

    def skip_string(offset: int) -> int:
        return offset + 4 + int.from_bytes(content[offset : offset + 4])

    offset = skip_string(skip_string(skip_string(0)))
    return content[offset : offset + 4] == (1).to_bytes(4) and len(
        content
    ) - skip_string(skip_string(offset + 4)) in (0, 16)
