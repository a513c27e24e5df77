"""Decode HTTP response bodies and extract page text, title and links in linear time."""

from __future__ import annotations

import codecs
import re
import zlib
from dataclasses import dataclass, field
from html import unescape

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|(script|style|title|template|noscript)(?=[\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    rf"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")

# HTML elements that start a new line, those that separate words, and the attributes that hold links.
_BLOCK_TAGS = (
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table tr ul"
).split()
_SEPARATORS = {slash + tag: "\0" for tag in _BLOCK_TAGS for slash in ("", "/")} | {
    "td": " ",
    "th": " ",
}
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}
_WEB_CODECS = (
    "utf-8",
    "utf-16",
    "iso",
    "cp",
    "koi8",
    "gb",
    "big5",
    "euc",
    "shift",
    "mac",
)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class BodyDecodingError(ValueError):
    """The body has an unsupported or corrupt content encoding, or exceeds the decompressed size limit."""


@dataclass
class Page:
    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def decode_http_body(body: bytes, headers: dict[str, str], max_bytes: int) -> bytes:
    """Dechunk and decompress an HTTP body. Archives often keep the encoding headers of already decoded bodies."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    encoding = headers.get("content-encoding", "").lower().removeprefix("x-")
    if (
        encoding in ("", "identity")
        or not body
        or (encoding == "gzip" and not body.startswith(b"\x1f\x8b"))
    ):
        return body
    if encoding not in ("gzip", "deflate"):
        raise BodyDecodingError("unknown content coding")
    is_raw_deflate = encoding == "deflate" and (
        body[0] & 0x0F != 8 or int.from_bytes(body[:2]) % 31
    )
    decompressor = zlib.decompressobj(
        -zlib.MAX_WBITS if is_raw_deflate else zlib.MAX_WBITS | 32
    )
    try:
        content = decompressor.decompress(body, max_bytes + 1)
    except zlib.error as error:
        raise BodyDecodingError("broken content coding") from error
    if len(content) > max_bytes:
        raise BodyDecodingError("inflates beyond the limit")
    return content


def decode_text(content: bytes, content_type: str) -> str:
    """Decode using the BOM, header charset or in-page charset, falling back to UTF-8 and then Windows-1252."""
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if content.startswith(bom):
            return content.decode(encoding, "replace")
    for source in (content_type.encode(), content[:1024]):
        if (charset_match := _CHARSET.search(source)) and (
            encoding := _resolve_charset(charset_match[1].decode())
        ):
            return content.decode(encoding, "replace")
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode("cp1252", "replace")


def parse_html(html: str) -> Page:
    """Extract the title, meta tags, links and visible text (one line per block, with whitespace collapsed)."""
    page = Page()
    parts = _MARKUP.split(html.replace("\0", ""))
    fragments = parts[:1]
    for hidden_tag, content, tag, attributes, text in zip(*[iter(parts[1:])] * 5):
        if tag:
            tag = tag.lower()
            fragments.append(_SEPARATORS.get(tag, ""))
            if tag == "meta":
                page.metas.append(_parse_attributes(attributes))
            elif tag in _LINK_ATTRIBUTES and (
                url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
            ):
                page.links.append(
                    {
                        "path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}",
                        "url": url.strip(),
                    }
                )
        elif hidden_tag and page.title is None and hidden_tag.lower() == "title":
            page.title = " ".join(_unescape(content).split())
        fragments.append(text)
    lines = "".join(
        _unescape(fragment) if "&" in fragment else fragment for fragment in fragments
    ).split("\0")
    page.text = "\n".join(
        filter(None, (" ".join(line.split()) for line in lines if line))
    )
    return page


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): _unescape(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in reversed(
            _ATTRIBUTE.findall(source)
        )
    }


def _unescape(text: str) -> str:
    """Unescape HTML character references.

    Overlong numeric references become U+FFFD: Python refuses to parse very long integers, which are
    not valid code points anyway.
    """
    return unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
        if offset == size_match.end() or offset >= len(body):
            break
    return b"".join(chunks) if chunks else body


def _resolve_charset(label: str) -> str | None:
    """Return the codec for a charset label, if supported. Latin-1 and ASCII map to Windows-1252, as in browsers."""
    try:
        name = codecs.lookup(label).name
    except LookupError:
        return None
    if name in ("iso8859-1", "ascii"):
        return "cp1252"
    return name if name.startswith(_WEB_CODECS) else None
