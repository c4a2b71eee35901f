"""WARC 1.1 record encoding and Zstandard framing with an embedded dictionary.

A ``.warc.zst`` file starts with a skippable frame that contains the dictionary. Each record follows
in its own frame, so it can be read from its offset without reading the preceding records.
"""

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import cycle, islice
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# Constants of the WARC and Zstandard formats.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FRAME_HEADER = "<II"
_FRAME_HEADER_BYTES = struct.calcsize(_FRAME_HEADER)
_BLANK_LINE = b"\r\n\r\n"

_NO_URL = "urn:unknown"
_MIN_SAMPLES = 32
_SAMPLE_CHUNK_BYTES = 64 << 10
_READ_BYTES = 16 << 10


def encode_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Encode a response with its payload, or a revisit of ``refers_to`` with only HTTP headers."""
    digest = hashlib.sha256(payload).hexdigest()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or _NO_URL
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
        fields["Refers-To-Page-ID"] = refers_to
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE


def decode_record(record: bytes) -> dict[str, object]:
    """Parse a record written by ``encode_record``; raise ``ValueError`` if it is corrupt."""
    fields, body = _split_headers(record)
    if body[int(fields["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError(
            f"record {fields['WARC-Record-ID']} is not of its stated length"
        )
    http_headers, payload = _split_headers(body[: -len(_BLANK_LINE)])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return {
        "page_id": get_int_field("Page-ID"),
        "url": (
            None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": get_int_field("Refers-To-Page-ID"),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def train_dictionary(
    records: Sequence[bytes], max_bytes: int
) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary of at most ``max_bytes``.

    The trainer needs many samples, so they are repeated if there are too few.
    """
    chunks = [
        record[start : start + _SAMPLE_CHUNK_BYTES]
        for record in records
        for start in range(0, len(record), _SAMPLE_CHUNK_BYTES)
    ]
    samples = list(islice(cycle(chunks), max(len(chunks), _MIN_SAMPLES)))
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=8, f=18, split_point=1.0
    )


def dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build a file's leading frame, which contains the compressed dictionary."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return struct.pack(_FRAME_HEADER, DICTIONARY_FRAME_MAGIC, len(content)) + content


def read_frames(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each record in a file."""
    magic, size = struct.unpack(_FRAME_HEADER, stream.read(_FRAME_HEADER_BYTES))
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    content = stream.read(size)
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.decompress(content)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))

    position, buffer = _FRAME_HEADER_BYTES + size, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        offset = position
        frame = decompressor.decompressobj()
        parts = []
        while not frame.eof:
            if not (chunk := buffer or stream.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(chunk))
            buffer = frame.unused_data
            position += len(chunk) - len(buffer)
        yield offset, b"".join(parts)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _encode_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:]),
        body,
    )
