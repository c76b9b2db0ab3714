"""Serialize and parse WARC 1.1 response and revisit records."""

import re
from urllib.parse import quote

# Profile URI that the WARC standard defines for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_HEADER_TERMINATOR = b"\r\n\r\n"

RECORD_SCHEMA = (
    "page_id long, record_id string, record_type string, url string, payload_digest string,"
    " refers_to_record string, payload binary"
)


def format_record(page: dict, warc_date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit with no payload if ``refers_to_record`` is set."""
    is_revisit = page["refers_to_record"] is not None
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = (
        http_headers.encode()
        + _HEADER_TERMINATOR
        + (b"" if is_revisit else page["payload"])
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7F]",
            lambda match: quote(match[0]),
            page["url"] or _PLACEHOLDER_URL,
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to_record"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in warc_headers.items()
            if value is not None
        ),
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )


def parse_record(content: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at ``offset`` and return its ``RECORD_SCHEMA`` fields and the next record's offset."""
    header_end = content.index(_HEADER_TERMINATOR, offset)
    version, *lines = content[offset:header_end].decode().split("\r\n")
    warc_headers = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(_HEADER_TERMINATOR)
    block_end = block_start + int(warc_headers["Content-Length"])
    if not version.startswith("WARC/") or not content.startswith(
        _HEADER_TERMINATOR, block_end
    ):
        raise ValueError(f"No whole WARC record at offset {offset}")
    record = {
        "page_id": (
            int(warc_headers["WARC-Page-ID"])
            if "WARC-Page-ID" in warc_headers
            else None
        ),
        "record_id": warc_headers["WARC-Record-ID"],
        "record_type": warc_headers["WARC-Type"],
        "url": warc_headers["WARC-Target-URI"],
        "payload_digest": warc_headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to_record": warc_headers.get("WARC-Refers-To"),
        "payload": content[
            content.index(_HEADER_TERMINATOR, block_start)
            + len(_HEADER_TERMINATOR) : block_end
        ],
    }
    return record, block_end + len(_HEADER_TERMINATOR)
