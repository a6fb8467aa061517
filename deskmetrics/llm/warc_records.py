"""Encode and decode WARC 1.1 records, each compressed as a separate gzip member."""

import gzip
import string
import uuid
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMPRESSION_LEVEL = 3
_HEADER_TERMINATOR = b"\r\n\r\n"


def make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Build a deterministic record id, so task retries and revisit records derive the same one."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest))).urn}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters to make the URL header-safe."""
    return quote(url or "", safe=string.punctuation)


def encode_page(page: dict, date: str) -> bytes:
    """Encode a page as a response record, or as a revisit without payload if ``original`` is set."""
    original = page["original"]
    digest = page["digest"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(
                original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    record = _encode_headers("WARC/1.1", fields) + block + _HEADER_TERMINATOR
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def decode_record(member: bytes) -> dict:
    """Decode one record's fields and HTTP payload, raising an error if it is corrupt."""
    header, _, body = gzip.decompress(member).partition(_HEADER_TERMINATOR)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (x.partition(":") for x in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _HEADER_TERMINATOR:
        raise ValueError("the byte range is not one whole WARC record")
    is_revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri") or None,
        "revisits": fields.get("warc-refers-to"),
        "payload": (
            None if is_revisit else body[:length].partition(_HEADER_TERMINATOR)[2]
        ),
    }


def _encode_headers(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR
