"""Validate a CSV export and split it into parts that Spark's CSV reader parses correctly.

Neither gzip nor CSV with quoted line breaks is splittable, so a single task has to stream such a
file. That task only parses the header and finds record boundaries, without parsing records into
fields. Validation and normalization are deferred to the task that processes each part.
"""

import csv
import io
import re
import sys
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import BinaryIO, NamedTuple

_BLOCK_BYTES = 4 * 1024 * 1024
_FIRST_PART_BYTES = 2 * 1024 * 1024

# A quote opens a quoted field only at the start of a field. Elsewhere it is a literal character.
_QUOTED_FIELD_PATTERNS = rb'"(?<![^,\r\n]")', rb'(?:[^"]++|"")*+'
_RECORD = rb'(?:[^"\r\n]++|%s%s"|(?<=[^,\r\n])")*+[\r\n]' % _QUOTED_FIELD_PATTERNS
_ONE_RECORD = re.compile(_RECORD)
_WHOLE_RECORDS = re.compile(rb"(?:%s)*+" % _RECORD)
_QUOTED_AND_REST = re.compile(rb'%s(%s)"([^,\r\n]*+)' % _QUOTED_FIELD_PATTERNS)
_QUOTED_OR_OPEN = re.compile(rb'%s(%s)("?)' % _QUOTED_FIELD_PATTERNS)
_BLANK_LINES = re.compile(rb"\n[ \t\f\v\n]*\n")
_LEADING_BLANKS = re.compile(rb"(?:[ \t\f\v]*+[\r\n])*+")
_ALL_BUT_SEPARATORS = bytes(set(range(256)) - set(b",\n"))

# Placeholder for the content of a quoted field. This byte never occurs in valid UTF-8.
_MASK_BYTE = b"\xff"


class MalformedExportError(ValueError):
    """Raised when an export file is malformed or incomplete."""


class Part(NamedTuple):
    """A chunk of complete CSV records with their header and, once validated, their count."""

    header: list[str]
    content: bytes
    records: int | None = None


Reopen = Callable[[], AbstractContextManager[BinaryIO]]


def csv_parts(stream: BinaryIO, part_bytes: int, reopen: Reopen) -> Iterator[Part]:
    """Split CSV into one or more unvalidated parts of complete records, excluding the header row.

    The uncompressed size is not known in advance. Parts therefore start small and grow with the
    bytes emitted, up to ``part_bytes``, so that medium-sized files are also processed in parallel.

    ``reopen`` opens a new stream over the same file. It is called only if a record exceeds
    ``part_bytes``, to detect an unclosed quote before buffering the rest of the file in memory.
    """
    header, buffer, emitted_bytes = [], bytearray(), 0
    for block in _iter_record_blocks(stream, part_bytes, reopen):
        if not header:
            header_match = _ONE_RECORD.match(block, _LEADING_BLANKS.match(block).end())
            if header_match is None:
                continue
            csv.field_size_limit(sys.maxsize)
            header = next(csv.reader([header_match[0].decode()]))
            block = block[header_match.end() :]
        buffer += block
        if len(buffer) >= min(part_bytes, max(_FIRST_PART_BYTES, emitted_bytes // 16)):
            yield Part(header, bytes(buffer))
            buffer, emitted_bytes = bytearray(), emitted_bytes + len(buffer)
    if not header:
        raise MalformedExportError("the file is empty")
    yield Part(header, bytes(buffer))


def checked(part: Part, prefix: bytes = b"") -> Part:
    """Validate and count a part's records, drop blank lines and normalize line endings to ``\\n``.

    Extra fields and invalid UTF-8 raise an error. An already validated part is returned unchanged.
    Otherwise, ``prefix`` is prepended to each record.
    """
    if part.records is not None:
        return part

    def open_part() -> BinaryIO:
        # The blank line keeps the start of a record from being mistaken for a byte order mark.
        return io.BytesIO(b"\n" + part.content)

    is_small = len(part.content) <= _BLOCK_BYTES
    buffer, record_count = bytearray(), 0
    for block in (
        [part.content]
        if is_small
        else _iter_record_blocks(open_part(), sys.maxsize, open_part)
    ):
        normalized, separators = _normalize_records(block, prefix)
        if b"," * len(part.header) in separators:
            raise MalformedExportError(
                f"a record has more fields than the header's {len(part.header)}"
            )
        buffer += normalized
        record_count += separators.count(b"\n")
    return Part(part.header, bytes(buffer), record_count)


def _iter_record_blocks(
    stream: BinaryIO, part_bytes: int, reopen: Reopen
) -> Iterator[bytes]:
    unclosed_quote_error = MalformedExportError("a quote is never closed")
    quotes_validated = False
    block_bytes = min(part_bytes, _BLOCK_BYTES)
    buffer = stream.read(len(BOM_UTF8)).removeprefix(BOM_UTF8)
    while block := stream.read(max(block_bytes, len(buffer))):
        buffer += block
        end = _find_last_record_end(buffer)
        yield buffer[:end]
        buffer = buffer[end:]
        if len(buffer) > part_bytes and not quotes_validated:
            with reopen() as reopened_stream:
                if _ends_inside_quotes(reopened_stream, block_bytes):
                    raise unclosed_quote_error
            quotes_validated = True
    buffer += b"\n"
    if _find_last_record_end(buffer) < len(buffer):
        raise unclosed_quote_error
    yield buffer


def _find_last_record_end(data: bytes) -> int:
    if b'"' in data:
        return _WHOLE_RECORDS.match(data).end()
    return max(data.rfind(b"\n"), data.rfind(b"\r")) + 1


def _ends_inside_quotes(stream: BinaryIO, block_bytes: int) -> bool:
    """Detect an unclosed quote, keeping only a few bytes of parser state between blocks."""
    state = stream.read(len(BOM_UTF8)).removeprefix(BOM_UTF8)
    while block := stream.read(block_bytes):
        *tokens, tail = _QUOTED_OR_OPEN.split(state + block)
        state = (b"," if tail[-1] in b",\r\n" else b"x") if tail else b'"' + tokens[-1]
    return state == b'"'


def _normalize_records(records: bytes, prefix: bytes) -> tuple[bytes, bytes]:
    """Return the normalized records and, separately, their field and record separators.

    Text that follows a closing quote within the same field is moved inside the quotes.
    """
    records.decode()
    tokens = _QUOTED_AND_REST.split(records)
    masked = (
        (b'"%s"' % _MASK_BYTE)
        .join(tokens[::3])
        .replace(b"\r\n", b"\n")
        .replace(b"\r", b"\n")
    )
    masked = _BLANK_LINES.sub(b"\n", b"\n" + masked)[1:]
    prefixed = prefix + masked.replace(b"\n", b"\n" + prefix) if prefix else masked
    tokens[::3] = prefixed.removesuffix(prefix).split(_MASK_BYTE)
    if any(tokens[2::3]):
        tokens[2::3] = (
            _MASK_BYTE.join(tokens[2::3]).replace(b'"', b'""').split(_MASK_BYTE)
        )
    return b"".join(tokens), masked.translate(None, _ALL_BUT_SEPARATORS)
