"""Derivatives of a web archive: a metadata record (as in WAT files) and a plain-text conversion record
(as in WET files) for each response. Both name the response in ``WARC-Refers-To``."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shapescan.llm.buffers import split_batches
from shapescan.llm.warc import (
    Fields,
    fields_to_dict,
    is_digest_mismatch,
    digest,
    format_record,
    record_id,
    split_message,
    parse_content_length,
)
from shapescan.llm.web_pages import (
    Page,
    BodyDecodingError,
    decode_text,
    parse_html,
    decode_http_body,
)

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_DEFAULT_DATE = "1970-01-01T00:00:00Z"
# Maps output columns to the corresponding WARC headers of the derived record.
_WARC_HEADER_BY_COLUMN = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "content_type": "Content-Type",
    "block_digest": "WARC-Block-Digest",
    "source_block_digest": "WARC-Source-Block-Digest",
    "source_payload_digest": "WARC-Source-Payload-Digest",
    "truncated": "WARC-Truncated",
}
_DERIVED_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in (*_WARC_HEADER_BY_COLUMN, "problems")),
        ("record", pa.binary()),
    ]
)


@dataclass
class _Response:
    fields: Fields
    block: bytes
    status_line: str = ""
    headers: Fields = field(default_factory=list)
    payload: bytes = b""
    page: Page | None = None
    problems: list[str] = field(default_factory=list)


def build_derivatives(
    records: DataFrame, origin: Column | None = None, max_inflated_bytes: int = 64 << 20
) -> DataFrame:
    """Return one row per record derived from the responses in the ``record`` column, without a shuffle.

    Each row contains the serialized ``record``, its main headers as columns, and the input row's ``origin``
    value. The metadata is JSON containing all WARC and HTTP response headers plus the page title, meta tags
    and links. Both record types include the response's URI, date and digests; missing digests are computed.

    Only HTML and plain text produce a conversion record, which may be empty. Errors, such as a digest
    mismatch or a decompressed body larger than ``max_inflated_bytes``, are reported in ``problems``. Non-WARC
    values produce a metadata record reporting the error. Nulls and other record types are skipped. Record
    IDs are deterministic, so reruns and duplicate rows produce identical records.
    """
    input_df = records.select(
        (lit(None).cast("string") if origin is None else origin).alias("origin"),
        "record",
    )

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "record"):
            responses = (
                _read_response(record, max_inflated_bytes)
                for record in batch["record"].to_pylist()
            )
            derived = [
                (idx, row)
                for idx, response in enumerate(responses)
                if response
                for row in _derive_records(response)
            ]
            output_batch = pa.RecordBatch.from_pylist(
                [row for _, row in derived], _DERIVED_SCHEMA
            )
            yield output_batch.add_column(
                0,
                "origin",
                batch["origin"].take(pa.array([idx for idx, _ in derived], pa.int64())),
            )

    return input_df.dropna(subset="record").mapInArrow(
        derive_partition,
        StructType([input_df.schema[0], *from_arrow_schema(_DERIVED_SCHEMA)]),
    )


def _read_response(record: bytes, max_inflated_bytes: int) -> _Response | None:
    version, fields, body = split_message(record)
    if not version.startswith("WARC/"):
        return _Response([], record, problems=["not a WARC record"])
    warc_headers = fields_to_dict(fields)
    if warc_headers.get("warc-type", "").lower() != "response":
        return None
    length = parse_content_length(warc_headers)
    response = _Response(
        fields, body.removesuffix(b"\r\n\r\n") if length is None else body[:length]
    )
    if len(response.block) != length:
        response.problems.append("wrong length")
    if is_digest_mismatch(warc_headers.get("warc-block-digest"), response.block):
        response.problems.append("wrong block digest")
    if not response.block.startswith(b"HTTP/"):
        response.payload = response.block
        response.problems.append("not HTTP")
        return response
    response.status_line, response.headers, response.payload = split_message(
        response.block
    )
    http_headers = fields_to_dict(response.headers)
    if "transfer-encoding" not in http_headers and is_digest_mismatch(
        warc_headers.get("warc-payload-digest"), response.payload
    ):
        response.problems.append("wrong payload digest")
    try:
        response.page = _read_page(response.payload, http_headers, max_inflated_bytes)
    except BodyDecodingError as error:
        response.problems.append(str(error))
    return response


def _read_page(
    payload: bytes, http_headers: dict[str, str], max_inflated_bytes: int
) -> Page | None:
    """Parse an HTML or plain-text body. If the media type is missing, assume HTML when it starts with a tag."""
    content_type = http_headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("", "text/plain", *_HTML_TYPES):
        return None
    text = decode_text(
        decode_http_body(payload, http_headers, max_inflated_bytes), content_type
    )
    if media_type == "text/plain":
        return Page(text)
    return parse_html(text) if media_type or text.lstrip().startswith("<") else None


def _derive_records(response: _Response) -> Iterator[dict[str, object]]:
    warc_headers = fields_to_dict(response.fields)
    block_digest = warc_headers.get("warc-block-digest") or digest(response.block)
    source = {
        "refers_to": warc_headers.get("warc-record-id"),
        "target_uri": warc_headers.get("warc-target-uri"),
        "date": warc_headers.get("warc-date", _DEFAULT_DATE),
        "source_block_digest": block_digest,
        "source_payload_digest": warc_headers.get("warc-payload-digest")
        or digest(response.payload),
        "problems": "; ".join(response.problems) or None,
    }
    conversion = None
    if response.page:
        conversion_source = source | {"truncated": warc_headers.get("warc-truncated")}
        conversion = _build_record(
            "conversion",
            "text/plain; charset=utf-8",
            response.page.text.encode(),
            conversion_source,
        )
    envelope = _build_envelope(response, source, conversion and conversion["record_id"])
    yield _build_record(
        "metadata", "application/json", json.dumps(envelope).encode(), source
    )
    if conversion:
        yield conversion


def _build_record(
    record_type: str, content_type: str, block: bytes, source: dict[str, str | None]
) -> dict[str, object]:
    record_key = f"{record_type} {source['refers_to']} {source['target_uri']} {source['source_block_digest']}"
    row = source | {
        "record_type": record_type,
        "record_id": record_id(record_key),
        "content_type": content_type,
        "block_digest": digest(block),
    }
    return row | {
        "record": format_record(
            (
                (name, row.get(column))
                for column, name in _WARC_HEADER_BY_COLUMN.items()
            ),
            block,
        )
    }


def _build_envelope(
    response: _Response, source: dict[str, str | None], conversion_id: str | None
) -> dict[str, object]:
    http_metadata = {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), response.status_line.split(maxsplit=2))
        ),
        "Headers": _group_header_values(response.headers),
        "Entity-Length": len(response.payload),
        "Entity-Digest": source["source_payload_digest"],
    }
    if page := response.page:
        http_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    return {
        "Envelope": {
            "Format": "WARC",
            "WARC-Header-Metadata": _group_header_values(response.fields),
            "Payload-Metadata": {
                "Block-Digest": source["source_block_digest"],
                "HTTP-Response-Metadata": http_metadata,
            },
        },
        "Conversion-Record-ID": conversion_id,
        "Problems": response.problems,
    }


def _group_header_values(fields: Fields) -> dict[str, str | list[str]]:
    """Map each header name to its value, or to a list of values if the header is repeated."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in values_by_name.items()
    }
