"""Scan text for secrets: three kinds by regex alone, and private keys and JWTs by validating their structure."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trailhouse.llm.key_formats import (
    decode_base64,
    detect_private_key_format,
    count_jwt_parts,
)
from trailhouse.llm.tasks import Columns, apply_text_udf, with_struct_fields

PATTERN_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_VALUE_LENGTH = 6

_SECRET_ASSIGNMENT = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    flags=re.ASCII,
)
_AWS_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_PEM_BLOCK = re.compile(
    r"-----BEGIN [A-Z0-9 ]+-----((?:[^-]++|-(?!----))*+)-----END [A-Z0-9 ]+-----"
)
# Inside JSON or source code string literals, PEM lines end in an escaped newline ("\n").
_LINE_END = re.compile(r"[\r\n]|\\[rn]")
_HEADER = re.compile(r"[A-Za-z]: ")
_BASE64 = re.compile(r"[A-Za-z0-9+/=]+")
_CODE_TOKENS = ("+", "+=", "//", "///")
_WRAPPED_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/])((?:[A-Za-z0-9+/]{60,76}+\s++)++)([A-Za-z0-9+/]*+={0,2})",
    flags=re.ASCII,
)
_INLINE_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
# A base64-encoded JSON object starts with "ew" or "ey".
_JWT_PATTERN = r"e[wy][A-Za-z0-9_-]{16,}(?:\.[A-Za-z0-9_-]*){2,4}"
_JWT = re.compile(f"(?<![A-Za-z0-9_-]){_JWT_PATTERN}")
_ANY_CANDIDATE = f"{_SECRET_ASSIGNMENT.pattern}|{_AWS_ACCESS_KEY.pattern}|{_HEX.pattern}|-----BEGIN|{_INLINE_BASE64.pattern}|{_JWT_PATTERN}"

Secret = tuple[str, int, int]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end`` of each secret, with offsets in code points.

    Three kinds are matched by regex alone: ``assign`` (from a password, secret, token or API key keyword to the end of
    a value of six or more characters), ``access`` (an AWS access key id) and ``hex`` (24 or more hex digits).

    PEM blocks (including those in comments and string literals) and base64 or hex strings (including line-wrapped
    ones) are decoded. They are reported only if all nested length fields are consistent with a private key:
    ``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``openssh_key``, ``openpgp_key`` or ``encrypted_key``. A
    ``web_token`` requires a valid header and a signature of the length that the header implies. A string that decodes
    to text containing one of these secrets, as in a deployment manifest, is reported with that secret's kind.

    Secrets are sorted by start, then by kind in the order above; different kinds may overlap. Rows are scanned
    independently, without a shuffle. Null and empty texts have no secrets.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            _scan_batch, "secrets array<struct<kind: string, start: long, end: long>>"
        ),
    )


def find_secrets_in_text(text: str) -> list[Secret]:
    return sorted(
        [*_find_by_pattern(text), *_find_by_structure(text)],
        key=lambda secret: secret[1],
    )


def _scan_batch(texts: pa.Array) -> Columns:
    # Prefilter with Arrow's regex engine: it returns no positions, but scans clean text much faster than Python's.
    has_candidate = pc.match_substring_regex(texts, _ANY_CANDIDATE).to_numpy(
        zero_copy_only=False
    )
    secrets = [[]] * len(texts)
    for row in np.flatnonzero(has_candidate):
        secrets[row] = find_secrets_in_text(texts[row].as_py())
    return (secrets,)


def _find_by_pattern(text: str) -> Iterator[Secret]:
    yield from (
        ("assign", *match.span())
        for match in _SECRET_ASSIGNMENT.finditer(text)
        if len(match[1]) >= MIN_ASSIGNED_VALUE_LENGTH
    )
    yield from (("access", *match.span()) for match in _AWS_ACCESS_KEY.finditer(text))
    yield from (("hex", *match.span()) for match in _HEX.finditer(text))


def _find_by_structure(text: str) -> Iterator[Secret]:
    offset = 0
    for block in _PEM_BLOCK.finditer(text):
        if kind := detect_private_key_format(_decode_pem_body(block[1])):
            yield from _scan_outside_pem(text, offset, block.start())
            yield kind, *block.span()
            offset = block.end()
    yield from _scan_outside_pem(text, offset, len(text))


def _decode_pem_body(body: str) -> bytes:
    """Decode a PEM body, ignoring headers, the checksum, and source code quotes and comment markers."""
    lines = [
        line.replace("\\", "")
        for line in _LINE_END.split(body)
        if not _HEADER.search(line)
    ]
    chunks = _BASE64.findall(" ".join(lines))
    return decode_base64(
        "".join(
            chunk
            for chunk in chunks
            if chunk not in _CODE_TOKENS and not chunk.startswith("=")
        )
    )


def _scan_outside_pem(text: str, start: int, end: int) -> Iterator[Secret]:
    for match in _WRAPPED_BASE64.finditer(text, start, end):
        # The full lines may be followed by a short final line or an unrelated word, so try with and without it.
        # Candidates whose length is a multiple of 4 (complete base64) go first.
        candidates = {
            wrapped: "".join(wrapped.split())
            for wrapped in (match[0].rstrip(), match[1].rstrip())
        }
        for wrapped in sorted(
            candidates, key=lambda candidate: len(candidates[candidate]) % 4 > 0
        ):
            if kind := _classify_encoded_secret(candidates[wrapped]):
                yield from _scan_inline_tokens(text, start, match.start())
                start = match.start() + len(wrapped)
                yield kind, match.start(), start
                break
    yield from _scan_inline_tokens(text, start, end)


def _scan_inline_tokens(text: str, start: int, end: int) -> Iterator[Secret]:
    for base64_match in _INLINE_BASE64.finditer(text, start, end):
        if kind := _classify_encoded_secret(base64_match[0]):
            yield kind, *base64_match.span()
    for jwt_match in _JWT.finditer(text, start, end):
        parts = jwt_match[0].split(".")
        if num_parts := count_jwt_parts(parts):
            yield "web_token", jwt_match.start(), jwt_match.start() + len(
                ".".join(parts[:num_parts])
            )


def _classify_encoded_secret(encoded: str) -> str | None:
    """Decode a hex or base64 string and return the kind of secret it contains, if any.

    Each decode shrinks the text by at least a quarter, so recursion into nested encodings terminates quickly.
    """
    try:
        decoded = bytes.fromhex(encoded.removeprefix("0x"))
    except ValueError:
        decoded = decode_base64(encoded)
    if kind := detect_private_key_format(decoded):
        return kind
    return next(
        (kind for kind, _, _ in _find_by_structure(decoded.decode(errors="replace"))),
        None,
    )
