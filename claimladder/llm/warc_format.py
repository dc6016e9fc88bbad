"""Encode and parse the WARC 1.1 format (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import Any, NamedTuple

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10
_INFLATE_BYTES = 1 << 20

# Corruption may be detected only after later members have been consumed. Rewind up to this many reads to recover them.
_MAX_RESYNC_READS = 4096


class Record(NamedTuple):
    """A record from the gzip member of `length` bytes at `offset`. Header names are lowercase; the digest is SHA-1."""

    offset: int
    length: int
    headers: dict[str, str]
    error: str | None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None


def format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def parse_digest(value: str) -> tuple[str, bytes]:
    """Parse a base32 or hex digest into its algorithm name and raw bytes."""
    algorithm, _, encoded = value.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if len(encoded) == 2 * hashlib.new(algorithm).digest_size and not encoded.endswith(
        "="
    ):
        return algorithm, bytes.fromhex(encoded)
    return algorithm, base64.b32decode(
        encoded + "=" * (-len(encoded) % 8), casefold=True
    )


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, omitting headers set to None and adding the block's digest and length."""
    block_digest = format_digest(hashlib.sha1(block).digest())
    fields = {
        **headers,
        "WARC-Block-Digest": block_digest,
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP
    )


class _PushbackReader:
    """Byte stream reader that returns small chunks and lets callers push them back to be read again."""

    def __init__(self, chunks: Iterable[bytes]):
        self._reads = (
            chunk[pos : pos + _READ_BYTES]
            for chunk in chunks
            for pos in range(0, len(chunk), _READ_BYTES)
        )
        self._given_back: list[bytes] = []
        self.offset = 0

    def read(self) -> bytes:
        data = self._given_back.pop() if self._given_back else next(self._reads, b"")
        self.offset += len(data)
        return data

    def give_back(self, *chunks: bytes) -> None:
        self._given_back += filter(None, reversed(chunks))
        self.offset -= sum(map(len, chunks))


def read_records(
    chunks: Iterable[bytes], keeps_payloads: bool = True
) -> Iterator[Record]:
    """Parse a file's records sequentially from chunks of any size. Sizes and digests are computed during
    decompression, so memory use is independent of record size when `keeps_payloads` is false.

    A member that fails decompression, framing or verification yields a record with an `error` and no payload. Reading
    resumes at the next member, so the records account for every byte of the file.
    """
    reader = _PushbackReader(chunks)
    while first_chunk := reader.read():
        reader.give_back(first_chunk)
        offset = reader.offset
        consumed = deque(maxlen=_MAX_RESYNC_READS)
        headers = {}
        error = None
        payload_fields = ()
        decompressed = _inflate_member(reader, consumed)
        try:
            try:
                headers, remainder = _read_headers(decompressed)
                payload_fields = _read_verified_payload(
                    headers, chain([remainder], decompressed), keeps_payloads
                )
            except ValueError as exc:
                error = str(exc)
                deque(decompressed, maxlen=0)
        except (zlib.error, EOFError) as exc:
            headers, error = {}, f"damaged gzip member: {exc}"
            reader.give_back(*consumed)
            _skip_to_next_member(reader)
        yield Record(offset, reader.offset - offset, headers, error, *payload_fields)


def _inflate_member(reader: _PushbackReader, consumed: deque[bytes]) -> Iterator[bytes]:
    """Decompress the next gzip member in chunks of bounded size, appending each raw read to `consumed`."""
    inflater = zlib.decompressobj(_GZIP)
    while not inflater.eof:
        if not (compressed := inflater.unconsumed_tail):
            consumed.append(compressed := reader.read())
        chunk = inflater.decompress(compressed, _INFLATE_BYTES)
        if not (compressed or chunk or inflater.eof):
            raise EOFError("the file ends inside it")
        yield chunk
    reader.give_back(inflater.unused_data)


def _skip_to_next_member(reader: _PushbackReader) -> None:
    buffer = reader.read()[1:]
    while _GZIP_MAGIC not in buffer:
        if not (chunk := reader.read()):
            return
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
    reader.give_back(buffer[buffer.index(_GZIP_MAGIC) :])


def _read_headers(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Return the parsed WARC headers and any decompressed bytes read past them."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if not b"WARC/".startswith(buffer[:5]):
            break
        if (end := buffer.find(_BLANK_LINE, -len(chunk) - len(_BLANK_LINE))) >= 0:
            lines = (
                buffer[:end]
                .decode(errors="replace")
                .replace("\r\n ", " ")
                .replace("\r\n\t", " ")
                .split("\r\n")
            )
            fields = (line.partition(":") for line in lines[1:])
            return {
                name.strip().lower(): value.strip() for name, _, value in fields
            }, buffer[end + len(_BLANK_LINE) :]
    raise ValueError("not a WARC record")


def _read_verified_payload(
    headers: dict[str, str], chunks: Iterator[bytes], keeps_payload: bool
) -> tuple[bytes | None, int, str]:
    """Read the block, strip any HTTP headers and verify the digests. Return the payload, its size and its SHA-1."""
    # The payload digest can't be verified when it describes another record (revisits) or more than a partial payload.
    skip_payload_check = headers.get("warc-type") == "revisit" or headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    verifiable = ["block"] if skip_payload_check else ["block", "payload"]
    digest_headers = {name: headers.get(f"warc-{name}-digest") for name in verifiable}
    expected_digests = {
        name: parse_digest(value)
        for name, value in digest_headers.items()
        if value is not None
    }
    hashers = {"block": {}, "payload": {"sha1": hashlib.sha1()}}
    for name, (algorithm, _) in expected_digests.items():
        hashers[name].setdefault(algorithm, hashlib.new(algorithm))
    block = _hash_chunks(
        _read_block(chunks, headers.get("content-length", "")), hashers["block"]
    )
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload_chunks, size = [], 0
    for chunk in _hash_chunks(
        _skip_http_headers(block) if is_http else block, hashers["payload"]
    ):
        size += len(chunk)
        if keeps_payload:
            payload_chunks.append(chunk)
    for name, (algorithm, digest) in expected_digests.items():
        if (
            not (digest and hashers[name][algorithm].digest_size)
            or hashers[name][algorithm].digest() != digest
        ):
            raise ValueError(f"{name} digest does not match")
    return (
        b"".join(payload_chunks) if keeps_payload else None,
        size,
        hashers["payload"]["sha1"].hexdigest(),
    )


def _read_block(chunks: Iterator[bytes], content_length: str) -> Iterator[bytes]:
    """Yield `content_length` bytes of the block, then check that the member ends with a blank line."""
    remaining = int(content_length) if content_length.isdecimal() else 0
    trailer = b""
    for chunk in chunks:
        yield chunk[:remaining]
        remaining, trailer = (
            max(remaining - len(chunk), 0),
            (trailer + chunk[remaining:])[: len(_BLANK_LINE) + 1],
        )
    if not content_length.isdecimal() or trailer != _BLANK_LINE:
        raise ValueError("Content-Length does not frame the record")


def _hash_chunks(
    chunks: Iterator[bytes], hashers: Mapping[str, Any]
) -> Iterator[bytes]:
    for chunk in chunks:
        for hasher in hashers.values():
            hasher.update(chunk)
        yield chunk


def _skip_http_headers(chunks: Iterator[bytes]) -> Iterator[bytes]:
    buffer = b""
    for chunk in chunks:
        buffer, separator, remainder = (
            buffer[1 - len(_BLANK_LINE) :] + chunk
        ).partition(_BLANK_LINE)
        if separator:
            yield from chain([remainder], chunks)
