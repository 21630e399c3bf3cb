"""Incrementally split a JSON array of any size into smaller arrays."""

import re
from collections.abc import Iterable, Iterator

_TO_NEXT_BRACKET = re.compile(
    rb'(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+([\[\]{}])', re.DOTALL
)
_NEXT_OBJECT = re.compile(rb"[ \t\r\n]*,[ \t\r\n]*{")


def split_array(
    chunks: Iterable[bytes], part_bytes: int, max_buffer_bytes: int = 2**28
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(element offset, part)`` pairs, splitting at object boundaries into parts of about ``part_bytes``.

    The JSON is not parsed: the input is a valid array of objects if and only if every part is. If the buffer exceeds
    ``max_buffer_bytes`` without a split point, it is flushed as is, which makes the input fail validation.
    """
    buffer = b""
    scan_pos = 0
    depth = 0
    element_offset = 0
    element_count = 0
    for chunk in chunks:
        buffer += chunk
        while match := _TO_NEXT_BRACKET.match(buffer, scan_pos):
            scan_pos = match.end()
            if (
                depth == 1
                and element_count
                and match.start() >= part_bytes
                and _NEXT_OBJECT.fullmatch(match[0])
            ):
                yield element_offset, buffer[: match.start()] + b"]"
                buffer = b"[{" + buffer[scan_pos:]
                scan_pos = 2
                element_offset = element_count
            element_count += depth == 1 and match[1] == b"{"
            depth += 1 if match[1] in b"[{" else -1
        if len(buffer) > max_buffer_bytes:
            yield element_offset, buffer
            buffer, scan_pos = b"", 0
    yield element_offset, buffer
