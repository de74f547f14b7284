"""Build and parse individual WARC 1.1 records (ISO 28500). Page ids are stored in two extension fields."""

import base64
import hashlib
import uuid
from collections.abc import Mapping

from wearcast.llm.capture_index import percent_encode

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC-Target-URI is required, so null and empty URLs are stored as placeholders.
_URL_TO_PLACEHOLDER = {None: "about:invalid#null", "": "about:invalid#empty"}
_PLACEHOLDER_TO_URL = {
    placeholder: url for url, placeholder in _URL_TO_PLACEHOLDER.items()
}


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(name),
        "WARC-Date": date,
        "WARC-Filename": name,
    }
    block = b"software: wearcast\r\nformat: WARC File Format 1.1\r\n"
    return _serialise_record(
        {**fields, "Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: Mapping | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record without the payload if ``original`` is given.

    ``original`` holds the ``page_id`` and ``url`` of the response that stores the payload.
    """
    digest = payload_digest(payload)
    target_uri = _to_target_uri(url)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, target_uri, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    if not original:
        return _serialise_record(fields, http_header % len(payload) + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            original["page_id"], _to_target_uri(original["url"]), digest, date
        ),
        "WARC-Refers-To-Target-URI": _to_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _serialise_record(fields | revisit_fields, http_header % len(payload))


def parse_page_record(record: bytes) -> tuple:
    """Parse a record into a tuple matching ``RECORD_SCHEMA``, raising an error if it is corrupt.

    A revisit has no payload, but still reports the payload's size and digest.
    """
    fields, body = _split_header(record)
    http_fields, payload = _split_header(body[: int(fields["Content-Length"])])
    n_bytes = int(http_fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        payload = None
    elif (len(payload), payload_digest(payload)) != (n_bytes, digest):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its length and digest"
        )
    raw_ids = (fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID"))
    page_id, refers_to = (int(raw_id) if raw_id else None for raw_id in raw_ids)
    target_uri = fields["WARC-Target-URI"]
    return (
        page_id,
        _PLACEHOLDER_TO_URL.get(target_uri, target_uri),
        fields["WARC-Type"],
        refers_to,
        n_bytes,
        digest,
        payload,
    )


def _to_target_uri(url: str | None) -> str:
    return _URL_TO_PLACEHOLDER.get(url) or percent_encode(url)


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
