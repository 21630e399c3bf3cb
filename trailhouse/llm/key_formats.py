"""Validate the structure of candidate private keys and signed tokens to rule out false positives."""

import base64
import json
import re
from collections.abc import Sequence

# DER tags, and the two optional fields [0] and [1].
_INTEGER = b"\x02"
_OCTETS = b"\x04"
_OID = b"\x06"
_SEQUENCE = b"\x30"
_OPTIONAL_TAGS_PATTERN = b"\xa0?[\x81\xa1]?"

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP (RFC 9580): secret-key packet header bytes (old and new formats) and each algorithm's public key fields.
# "i" is a multiprecision integer, "s" is a string with a one-byte length prefix, and a number is a fixed byte length.
_SECRET_KEY_PACKET_TAGS = b"\x94", b"\x95", b"\x96", b"\xc5"
_PUBLIC_FIELDS = {
    1: "ii",
    16: "iii",
    17: "iiii",
    18: "sis",
    19: "si",
    22: "si",
    25: [32],
    26: [56],
    27: [32],
    28: [57],
}

# Valid signature lengths in bytes for each JSON Web Signature algorithm.
_RSA_LENGTHS = range(128, 2049)
_SIGNATURE_LENGTHS = {
    "none": [0],
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{padding}{bits}": _RSA_LENGTHS
        for padding in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded.replace("-", "+").replace("_", "/") + "=" * (-len(unpadded) % 4),
            validate=True,
        )
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the private key format matching all of ``data``, or None. Certificates and public keys do not match."""
    try:
        if data.startswith(_SECRET_KEY_PACKET_TAGS):
            return _detect_openpgp_format(data)
        return (
            _detect_openssh_format(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_format(data)
        )
    except ValueError:
        return None


def count_jwt_parts(parts: Sequence[str]) -> int:
    """Return how many of the dot-separated ``parts`` form a JWT: 3 if signed, 5 if encrypted, otherwise 0."""
    try:
        header = json.loads(decode_base64(parts[0]).decode())
    except (ValueError, RecursionError):
        return 0
    if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
        return 0
    lengths = [len(decode_base64(part)) for part in parts]
    if "enc" in header:
        return (
            5
            if len(parts) == 5
            and lengths[2] in (12, 16)
            and lengths[3]
            and lengths[4] in (16, 24, 32)
            else 0
        )
    return (
        3
        if lengths[1] and lengths[2] in _SIGNATURE_LENGTHS.get(header["alg"], ())
        else 0
    )


def _detect_der_format(data: bytes) -> str | None:
    tags, contents = _parse_der_items(data)
    if tags != _SEQUENCE:
        return None
    tags, fields = _parse_der_items(contents[0])
    if tags == _SEQUENCE + _OCTETS:
        # A digest has the same layout, so require a PKCS #5 or PKCS #12 algorithm.
        is_cipher = re.match(
            rb"\x06.\x2a\x86\x48\x86\xf7\x0d\x01[\x05\x0c]", fields[0], re.DOTALL
        )
        return (
            "encrypted_key"
            if is_cipher and _parse_der_items(fields[0])[0] == _OID + _SEQUENCE
            else None
        )
    if tags[:1] != _INTEGER or fields[0] not in (b"\0", b"\1"):
        return None
    if re.fullmatch(_INTEGER + _SEQUENCE + _OCTETS + _OPTIONAL_TAGS_PATTERN, tags):
        has_algorithm_oid = _parse_der_items(fields[1])[0].startswith(_OID)
        inner_tags, _ = _parse_der_items(fields[2])
        has_key = inner_tags in (_INTEGER, _OCTETS) or _detect_bare_key_format(
            fields[2]
        )
        return "pkcs8_key" if has_algorithm_oid and has_key else None
    return _detect_bare_key_format(data)


def _detect_bare_key_format(data: bytes) -> str | None:
    """Detect key formats that have no algorithm identifier: PKCS #1, SEC 1 and DSA."""
    _, (content,) = _parse_der_items(data)
    tags, fields = _parse_der_items(content)
    integers = [int.from_bytes(field) for field in fields]
    if tags.startswith(_INTEGER * 9):
        modulus = integers[1]
        first_prime = integers[4]
        second_prime = integers[5]
        return (
            "rsa_key"
            if min(first_prime, second_prime) > 1
            and modulus % (first_prime * second_prime) == 0
            else None
        )
    if tags == _INTEGER * 6:
        prime, subgroup_order = integers[1:3]
        return "dsa_key" if subgroup_order > 1 and prime % subgroup_order == 1 else None
    if re.fullmatch(_INTEGER + _OCTETS + _OPTIONAL_TAGS_PATTERN, tags):
        return "ec_key" if integers[0] == 1 and 20 <= len(fields[1]) <= 72 else None
    return None


def _parse_der_items(data: bytes) -> tuple[bytes, list[bytes]]:
    """Parse all of ``data`` as consecutive DER items and return their tags and contents."""
    tags, contents, offset = bytearray(), [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            width = length & 0x7F
            length = int.from_bytes(data[offset : offset + width])
            offset += width
            if length < 0x80 or width != (length.bit_length() + 7) // 8:
                raise ValueError("a length is not in its shortest form")
        if offset + length > len(data):
            raise ValueError("an item is longer than what holds it")
        tags.append(tag)
        contents.append(data[offset : offset + length])
        offset += length
    return bytes(tags), contents


def _detect_openpgp_format(data: bytes) -> str | None:
    """Detect an OpenPGP secret key. Packets must span ``data``, and the first must extend past its public fields."""
    key_packet, rest = _read_openpgp_packet(memoryview(data))
    while rest:
        _, rest = _read_openpgp_packet(rest)
    (version, *_, algorithm), fields = _split(key_packet, 6)
    if version not in (4, 5, 6) or algorithm not in _PUBLIC_FIELDS:
        return None
    if version > 4:
        _, fields = _split(fields, 4)
    for size in _PUBLIC_FIELDS[algorithm]:
        if size == "i":
            bit_length, fields = _split(fields, 2)
            size = (int.from_bytes(bit_length) + 7) // 8
        elif size == "s":
            (size,), fields = _split(fields, 1)
        _, fields = _split(fields, size)
    return "openpgp_key" if len(fields) > 20 else None


def _read_openpgp_packet(data: memoryview) -> tuple[memoryview, memoryview]:
    """Return the body of the first packet and the remaining bytes."""
    (header, length_octet), rest = _split(data, 2)
    if header >> 6 == 0b10 and header & 3 != 3:
        length, rest = _split(data[1:], 1 << (header & 3))
        return _split(rest, int.from_bytes(length))
    if header >> 6 != 0b11 or 224 <= length_octet < 255:
        raise ValueError("not a packet of a stated length")
    if length_octet < 192:
        return _split(rest, length_octet)
    length, rest = _split(rest, 4 if length_octet == 255 else 1)
    return _split(
        rest,
        int.from_bytes(length)
        + (0 if length_octet == 255 else 192 + 256 * (length_octet - 192)),
    )


def _split(data: memoryview, length: int) -> tuple[memoryview, memoryview]:
    if length > len(data):
        raise ValueError("a field is longer than what holds it")
    return data[:length], data[length:]


def _detect_openssh_format(data: bytes) -> str | None:
    (cipher, _, _), rest = _read_ssh_strings(data.removeprefix(_OPENSSH_MAGIC), 3)
    (public, private), trailing = _read_ssh_strings(rest[4:], 2)
    if int.from_bytes(rest[:4]) != 1 or trailing or not private:
        return None
    if cipher != b"none":
        return "encrypted_key"
    algorithms_match = (
        _read_ssh_strings(public, 1)[0] == _read_ssh_strings(private[8:], 1)[0]
    )
    return "openssh_key" if private[:4] == private[4:8] and algorithms_match else None


def _read_ssh_strings(data: bytes, count: int) -> tuple[list[bytes], bytes]:
    """Read ``count`` strings with 32-bit length prefixes and return them with the remaining bytes."""
    strings = []
    for _ in range(count):
        end = 4 + int.from_bytes(data[:4])
        if end > len(data):
            raise ValueError("a string is longer than what holds it")
        strings.append(data[4:end])
        data = data[end:]
    return strings, data
