"""All records, pages and addresses in these tests are synthetic, and some are intentionally corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import random
import time
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shapescan.llm.derivatives import build_derivatives
from shapescan.llm.warc import (
    fields_to_dict,
    digest,
    format_record,
    read_archives,
    split_message,
    write_archives,
)
from shapescan.llm.web_pages import decode_text, parse_html
from tests.support import get_physical_plan, get_shuffled_columns, table

HTML_PAGE = (
    '<!DOCTYPE html><html><head><meta name="author" content="A &amp; B"><title>The  title</title>'
    '<style>p{}</style><script>var t="</p>";</script></head><body><!-- <p>no</p> -->'
    "<h1>Caf&eacute;</h1><p title='a>b'>1 < 2 &lt;b&gt;\n and <b>bo</b>ld<br><A HREF=/next>more</A>"
    "<table><tr><td>x<td>y</table>"
)
EXPECTED_TEXT = "Café\n1 < 2 <b> and bold\nmore\nx y"


def make_response_record(body, headers="Content-Type: text/html", **fields):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    defaults = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:uuid:1>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": "https://example.org/é",
        "WARC-Block-Digest": digest(block),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
    }
    return format_record(
        (
            defaults | {name.replace("_", "-"): value for name, value in fields.items()}
        ).items(),
        block,
    )


def collect_derivatives(spark, records):
    df = table(
        spark,
        "no int, record binary, problems string",
        [(*row, "clash") for row in enumerate(records)],
    )
    return {
        (row.origin, row.record_type): row
        for row in build_derivatives(df, col("no"), 10_000).collect()
    }


def get_content_block(row):
    _, fields, rest = split_message(bytes(row.record))
    assert (
        rest.endswith(b"\r\n\r\n")
        and int(fields_to_dict(fields)["content-length"]) == len(rest) - 4
    )
    return rest[:-4]


def test_derivatives_reference_response_and_preserve_headers(spark):
    headers = "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n c"
    source = make_response_record(HTML_PAGE.encode(), headers, WARC_IP_Address="::1")
    derived = collect_derivatives(spark, [source])
    source_fields = dict(split_message(source)[1])
    metadata = derived[0, "metadata"]
    conversion = derived[0, "conversion"]
    for row in (metadata, conversion):
        fields = dict(split_message(bytes(row.record))[1])
        assert (
            fields["WARC-Refers-To"] == row.refers_to == "<urn:uuid:1>"
            and row.problems is None
        )
        assert (fields["WARC-Target-URI"], fields["WARC-Date"]) == (
            source_fields["WARC-Target-URI"],
            source_fields["WARC-Date"],
        )
        assert fields["WARC-Source-Block-Digest"] == source_fields["WARC-Block-Digest"]
        assert (
            fields["WARC-Source-Payload-Digest"] == source_fields["WARC-Payload-Digest"]
        )
        assert (
            base64.b32decode(fields["WARC-Block-Digest"][5:])
            == hashlib.sha1(get_content_block(row)).digest()
        )
    metadata_json = json.loads(get_content_block(metadata))
    http = metadata_json["Envelope"]["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert get_content_block(conversion).decode() == EXPECTED_TEXT
    assert (
        metadata_json["Conversion-Record-ID"]
        == conversion.record_id
        != metadata.record_id
    )
    assert metadata_json["Envelope"]["WARC-Header-Metadata"] == source_fields
    assert http["Headers"] == {"Content-Type": "text/html", "Set-Cookie": ["a", "b, c"]}
    assert http["HTML-Metadata"] == {
        "Head": {
            "Title": "The title",
            "Metas": [{"name": "author", "content": "A & B"}],
        },
        "Links": [{"path": "A@/href", "url": "/next"}],
    }


def test_decodes_http_encodings_and_charsets(spark):
    html_header = "Content-Type: text/html"
    page = "<p>Café €</p>".encode()
    gzipped = gzip.compress(page)
    chunked = b"5;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    records = [
        make_response_record(
            chunked,
            f"{html_header}\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip",
        ),
        make_response_record(
            page,
            f"{html_header}\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip",
        ),
        make_response_record(
            zlib.compress(page), f"{html_header}\r\nContent-Encoding: deflate"
        ),
        make_response_record(
            zlib.compress(page, wbits=-15),
            f"{html_header}\r\nContent-Encoding: deflate",
        ),
        make_response_record(b"Caf\xe9 \x80", f"{html_header}; charset=ISO-8859-1"),
        make_response_record(b"<meta charset='iso-8859-15'>Caf\xe9 \xa4"),
        make_response_record("Café €".encode("utf-16"), "content-type: TEXT/PLAIN"),
        make_response_record(page, "Server: none"),
        make_response_record(page, f"{html_header}; charset=rot13"),
    ]
    derived = collect_derivatives(spark, records)
    assert [
        get_content_block(derived[i, "conversion"]).decode()
        for i in range(len(records))
    ] == ["Café €"] * len(records)


def test_reports_malformed_records_and_skips_non_responses(spark):
    expected_problems = {
        b"": "not a WARC record",
        make_response_record(
            b"text", WARC_Block_Digest="sha1:AAAA"
        ): "wrong block digest",
        make_response_record(b"text")[
            :-6
        ]: "wrong length; wrong block digest; wrong payload digest",
        make_response_record(
            gzip.compress(b"<" * 10_001), "Content-Encoding: gzip"
        ): "inflates beyond the limit",
        make_response_record(
            b"\x1f\x8bjunk", "Content-Encoding: gzip"
        ): "broken content coding",
        make_response_record(b"text", "Content-Encoding: br"): "unknown content coding",
        format_record([("WARC-Type", "response")], b"example.org. IN A"): "not HTTP",
        make_response_record(b"\x89PNG", "Content-Type: image/png"): None,
    }
    derived = collect_derivatives(
        spark,
        [*expected_problems, None, make_response_record(b"", WARC_Type="request")],
    )
    assert [
        derived[i, "metadata"].problems for i in range(len(expected_problems))
    ] == list(expected_problems.values())
    assert (
        sorted(i for i, record_type in derived if record_type == "conversion") == [1, 2]
        and len(derived) == len(expected_problems) + 2
    )


def test_handles_empty_large_and_duplicate_responses(spark):
    derived = collect_derivatives(
        spark,
        [
            make_response_record(b""),
            make_response_record(b"<p>word" * 400_000),
            make_response_record(b""),
        ],
    )
    assert (
        get_content_block(derived[0, "conversion"]) == b""
        and derived[0, "metadata"][1:] == derived[2, "metadata"][1:]
    )
    assert get_content_block(derived[1, "conversion"]).count(b"word") == 400_000
    empty_df = build_derivatives(spark.range(5).selectExpr("binary(NULL) AS record"))
    assert empty_df.isEmpty() and not get_shuffled_columns(get_physical_plan(empty_df))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'&#;! ax9\0",
                "<!--",
                "-->",
                "<script",
                "</script",
                "<a href",
                "&#xd800;",
            ]
        )
    )
)
def test_arbitrary_markup_parses_to_encodable_text(fragments):
    parse_html(decode_text("".join(fragments).encode() + b"\xff", "")).text.encode()


@pytest.mark.parametrize(
    "unit", ["<a ", '<a b="', "<!--", "<script>", "<title></title ", "<", "&#1", "1"]
)
def test_malformed_markup_parses_in_linear_time(unit):
    start = time.process_time()
    parse_html("&#" + unit * 200_000)
    assert time.process_time() - start < 5


def test_archives_round_trip(spark, tmp_path):
    records = [
        make_response_record(
            f"<p>page {i}\r\n\r\nWARC/1.1".encode(), WARC_Record_ID=f"<urn:uuid:{i}>"
        )
        for i in range(9)
    ]
    (tmp_path / "in box").mkdir()
    (tmp_path / "in box" / "a.warc").write_bytes(
        b"".join(records[:4]) + b"noise\n" + records[4]
    )
    (tmp_path / "in box" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[5:]))[:-30]
    )
    records_df = read_archives(spark, str(tmp_path / "in box"))
    *complete, truncated = sorted(bytes(row.record) for row in records_df.collect())
    assert complete == records[:8] and records[8].startswith(truncated)

    derived_df = build_derivatives(records_df)
    assert (
        write_archives(derived_df, str(tmp_path / "out"), file_bytes=3000).count() > 2
    )
    reloaded_df = read_archives(spark, str(tmp_path / "out"))
    assert sorted(row.record for row in reloaded_df.collect()) == sorted(
        row.record for row in derived_df.collect()
    )


def test_corrupt_gzip_member_does_not_affect_other_records(spark, tmp_path):
    bodies = [
        b"first",
        random.Random(0).randbytes(200_000),
        b"third",
        b"long " * 600_000,
    ]
    records = [make_response_record(body) for body in bodies]
    first, second, *rest = (gzip.compress(record, mtime=0) for record in records)
    corrupt_members = {
        "header": b"\0" + second[1:],
        "content": second[:5000] + bytes(8) + second[5008:],
        "checksum": second[:-8] + bytes(8),
        "cut_in_the_header": second[:5],
        "cut_in_half": second[:100_000],
    }
    for name, member in corrupt_members.items():
        (tmp_path / name).write_bytes(b"".join([first, member, *rest]))
    (tmp_path / "at_the_end").write_bytes(
        b"".join([first, *rest, corrupt_members["content"]])
    )
    (tmp_path / "one_member").write_bytes(gzip.compress(b"".join(records)))
    actual = {}
    for row in read_archives(spark, str(tmp_path)).collect():
        actual.setdefault(row.file.rpartition("/")[2], []).append(
            row.record and records.index(row.record)
        )
    expected = {"at_the_end": [0, 2, 3, None], "one_member": [0, 1, 2, 3]}
    assert actual == dict.fromkeys(corrupt_members, [0, None, 2, 3]) | expected
