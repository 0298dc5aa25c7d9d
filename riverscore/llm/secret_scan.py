"""Find secrets in texts, also where they are wrapped in other encodings.

The text itself is the first layer. Each layer is scanned; every part of it
that decodes (percent escapes, Unicode escapes and character references,
base64, compressed bytes) becomes a further layer, unless the same part gave
the same layer before. Each layer knows which part of the text its stretches came
from, so that what is found inside is reported as a span of the text.
"""

from __future__ import annotations

import base64
import codecs
import html
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from io import StringIO
from itertools import chain
from urllib.parse import unquote_to_bytes

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riverscore.llm.batches import keyed_text, map_texts, text_slices
from riverscore.llm.worker_memory import forget

#: Kind, pattern, group that must be long enough, and its least length.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
_SCANS = [(place, re.compile(pattern, re.ASCII), group, least) for place, (_, pattern, group, least) in enumerate(KINDS)]

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};)+")
_UNICODE_ONE = re.compile(r"\\[ux]([0-9A-Fa-f]+)|(&#\w+;)")
LEAST_BASE64 = 16
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{%d,}={0,2}" % LEAST_BASE64)
#: How gzip and zlib data begin.
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
_BYTE_ESCAPE = re.compile(rb"\\(?:x([0-9A-Fa-f]{2})|(.))", re.DOTALL)
_NAMED_BYTES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"0": b"\0"}
#: Base64 that goes on over whole lines; a line that announces it, as in PEM, isn't part of it.
_WRAPPED = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?<!-----)(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]++(?=={0,2}(?:[ \t\r]*(?:\n|\Z)|[\"'<)])))+={0,2}"
)
_WRAPPED_LINE = re.compile(r"[A-Za-z0-9+/_-]+")

#: Packed content is read in pieces of about so many bytes, so that it needn't fit a worker.
PIECE_BYTES = 4 << 20
#: Where a piece may end: the last place that is neither inside a secret nor inside an encoded part.
_BREAK = re.compile(r".*(?:[^A-Za-z0-9+/_.=%\\&#;:'\"\s-]|\n(?=[ \t]*[A-Za-z0-9+/_-]+[ \t]+[^\s=]))", re.DOTALL)

PLACEHOLDER = "[secret]"


class _Origins:
    """Where a layer's characters came from, by stretches.

    A stretch was either taken over as it stood, character by character, or
    decoded from one part of the text.
    """

    def __init__(self) -> None:
        # First place in the layer; start in the text; end in the text, -1 if taken over.
        self.places, self.starts, self.ends = array("q"), array("q"), array("q")

    def add(self, place: int, start: int, end: int = -1) -> None:
        self.places.append(place)
        self.starts.append(start)
        self.ends.append(end)

    def span(self, start: int, end: int) -> tuple[int, int]:
        one, two = (bisect_right(self.places, place) - 1 for place in (start, end - 1))
        first = self.starts[one] + (start - self.places[one] if self.ends[one] < 0 else 0)
        return first, self.ends[two] if self.ends[two] >= 0 else self.starts[two] + end - self.places[two]

    def take(self, place: int, other: _Origins, start: int, end: int) -> None:
        """Add what ``other`` has from ``start`` to ``end``, at ``place``."""
        at = bisect_right(other.places, start) - 1
        while start < end:
            after = other.places[at + 1] if at + 1 < len(other.places) else end
            whole = other.ends[at] >= 0
            self.add(place, other.starts[at] + (0 if whole else start - other.places[at]), other.ends[at])
            place, start, at = place + min(after, end) - start, min(after, end), at + 1


@dataclass(frozen=True)
class _Layer:
    """Decoded text with its origins, or the span of the one encoded part that it all came from."""

    text: str
    origins: _Origins | None = None
    part: tuple[int, int] | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        return self.part or self.origins.span(start, end)


def _is_packed(raw: bytes) -> bool:
    return raw[:2] == b"\x1f\x8b" or (raw[:1] == b"\x78" and len(raw) > 2 and int.from_bytes(raw[:2]) % 31 == 0)


def _inflated(content: Iterator[bytes]) -> Iterator[bytes]:
    """What the zlib or gzip data in ``content`` holds, member after member, as far as it can be read.

    Bytes that belong to no member follow as they are.
    """
    member, rest = None, b""
    for chunk in content:
        rest += chunk
        while rest:
            if member is None:
                rest = rest.lstrip(b"\0")  # padding between members
                if len(rest) < 3:
                    break
                if not _is_packed(rest):
                    yield rest
                    yield from content
                    return
                member = zlib.decompressobj(wbits=zlib.MAX_WBITS | 32)
            some, rest = rest[: 1 << 16], rest[1 << 16 :]
            before = member.copy()
            try:
                yield member.decompress(some, PIECE_BYTES)
            except zlib.error:
                for place in range(len(some)):  # all that comes before the fault
                    try:
                        yield before.decompress(some[place : place + 1])
                    except zlib.error:
                        break
                yield some + rest
                yield from content
                return
            rest = (member.unused_data if member.eof else member.unconsumed_tail) + rest
            if member.eof:
                member = None
    yield member.flush() if member else rest


def _unpacked(content: Iterator[bytes], outer: tuple[bytes, ...] = ()) -> Iterator[bytes]:
    """``content`` without the zlib or gzip data around it, however often it was packed."""
    head = b""
    for chunk in content:
        head += chunk
        if len(head) >= 1 << 16:
            break
    # Some data unpacks to itself; it holds nothing else.
    if _is_packed(head) and head[: 1 << 16] not in outer:
        return _unpacked(_inflated(chain([head], content)), (*outer, head[: 1 << 16]))
    return chain([head], content)


def _pieces(content: Iterator[bytes], coding: str) -> Iterator[str]:
    """``content`` as text, in pieces that cut no secret and no encoded part."""
    decoder = codecs.getincrementaldecoder(coding)("replace")
    held, size = [], 0
    for chunk in chain(content, [None]):
        held.append(decoder.decode(chunk or b"", chunk is None))
        size += len(held[-1])
        if size >= PIECE_BYTES and (found := _BREAK.match(held[-1])):
            held, rest = [*held[:-1], found[0]], held[-1][found.end() :]
            yield "".join(held)
            held, size = [rest], len(rest)
    yield "".join(held)


def _texts(raw: bytes) -> Iterator[str]:
    """What ``raw`` holds as text, packed or not, whatever else is in it."""
    # Only UTF-16 writes plain letters with zero bytes.
    wide = any(b"\0" in chunk for chunk in _unpacked(iter([raw])))
    for coding in ("utf-8", "utf-16-le", "utf-16-be") if wide else ("utf-8",):
        yield from _pieces(_unpacked(iter([raw])), coding)


def _base64_texts(found: str) -> Iterator[str]:
    """What ``found`` holds as text.

    A path or a name may stand right before the encoded part and look like it, so
    each of the four places is tried where a group of characters can begin.
    """
    body = found.rstrip("=").replace("-", "+").replace("_", "/")
    for first in range(4):
        part = body[first:]
        if len(part) % 4 == 1:  # the last character holds no whole byte
            part = part[:-1]
        if len(part) < LEAST_BASE64:
            return
        raw = base64.b64decode(part + "=" * (-len(part) % 4))
        yield from _texts(raw)
        for packed in _PACKED.finditer(raw, 1):
            if _unpacks(raw, packed.start()):
                yield from _texts(raw[packed.start() :])


def _unpacks(raw: bytes, start: int) -> bool:
    try:
        return bool(zlib.decompressobj(wbits=zlib.MAX_WBITS | 32).decompress(raw[start : start + 1024], 64))
    except zlib.error:
        return False


def _unicode_text(found: str) -> str | None:
    def one(match: re.Match) -> str:
        return chr(int(match[1], 16)) if match[1] else html.unescape(match[2])

    text = _UNICODE_ONE.sub(one, found)
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if text else None


def _percent_text(found: str) -> str | None:
    return unquote_to_bytes(found).decode("utf-8", "replace")


def _escaped_bytes(found: str) -> bytes:
    """The bytes that a program writes as ``found``: plain characters, and escapes for the rest."""
    return _BYTE_ESCAPE.sub(lambda m: bytes([int(m[1], 16)]) if m[1] else _NAMED_BYTES.get(m[2], m[2]), found.encode("latin-1"))


def _program_string(quote: str) -> re.Pattern:
    """Packed bytes as a program shows them, up to the quote that they began with."""
    before, printable = (f"(?<={quote})", f"[^{quote}") if quote else ("(?<!['\"])", "[^'\"\x20")
    begin = r"(?:\\x1[fF]\\x8[bB]|(?:x|\\x78)(?:\\x01|\^|\\x5[eE]|\\x9[cC]|\\x[dD][aA]))"
    return re.compile(before + begin + r"(?:\\x[0-9A-Fa-f]{2}|\\[0nrt\\'\"]|" + printable + r"\\\x00-\x1F\x7F-\U0010FFFF])+")


#: Packed bytes written with percent escapes or as a program's string, which leave printable bytes as they are.
_PACKED_ESCAPES = (
    (
        re.compile(
            r"(?:%1[fF]%8[bB]|(?:x|%78)(?:%01|%5[eE]|\^|%9[cC]|%[dD][aA]))(?:%[0-9A-Fa-f]{2}|[A-Za-z0-9_.~!*'()/-])+"
        ),
        unquote_to_bytes,
    ),
    *((_program_string(quote), _escaped_bytes) for quote in ("'", '"', "")),
)


def _rewritten(layer: _Layer, pattern: re.Pattern, decode) -> _Layer | None:
    """``layer`` with each escape replaced by what it stands for."""
    if layer.part:
        text = pattern.sub(lambda match: decode(match[0]) or match[0], layer.text)
        return _Layer(text, part=layer.part) if text != layer.text else None
    made, origins, size, at = StringIO(newline=""), _Origins(), 0, 0
    for match in pattern.finditer(layer.text):
        if not (text := decode(match[0])):
            continue
        start, end = match.span()
        origins.take(size, layer.origins, at, start)
        size += made.write(layer.text[at:start])
        origins.add(size, *layer.span(start, end))
        size += made.write(text)
        at = end
    if not at:
        return None
    origins.take(size, layer.origins, at, len(layer.text))
    made.write(layer.text[at:])
    return _Layer(made.getvalue(), origins)


def _base64_parts(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and characters of what may be base64: single runs, and wrapped ones joined."""
    for match in _BASE64.finditer(text):
        yield *match.span(), match[0]
    for match in _WRAPPED.finditer(text):
        lines = [line.span() for line in _WRAPPED_LINE.finditer(text, *match.span())]
        # Lines of one width and a shorter last one belong together; other text may stand right before or after.
        blocks, at = [], 0
        while at < len(lines):
            first, width = at, lines[at][1] - lines[at][0]
            while at < len(lines) and lines[at][1] - lines[at][0] == width:
                at += 1
            if at < len(lines) and lines[at][1] - lines[at][0] < width:
                at += 1
            blocks.append(lines[first:at])
        if len(blocks) > 1:  # or the lines are just uneven
            blocks.append(lines)
        for block in blocks:
            if len(block) > 1:
                yield block[0][0], match.end() if block[-1] == lines[-1] else block[-1][1], "".join(text[a:b] for a, b in block)


def _opened(layer: _Layer) -> Iterator[_Layer]:
    """The layers directly inside ``layer``."""
    text = layer.text
    if "%" in text and (inner := _rewritten(layer, _PERCENT, _percent_text)):
        yield inner
    if ("\\" in text or "&#" in text) and (inner := _rewritten(layer, _UNICODE, _unicode_text)):
        yield inner
    for pattern, decode in _PACKED_ESCAPES:
        for match in pattern.finditer(text):
            for inside in filter(None, _texts(decode(match[0]))):
                yield _Layer(inside, part=layer.span(*match.span()))
    for first, last, found in _base64_parts(text):
        for inside in filter(None, _base64_texts(found)):
            yield _Layer(inside, part=layer.span(first, last))


def _scan(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind's place and end of each secret written plainly in ``text``."""
    for place, pattern, group, least in _SCANS:
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                yield match.start(), place, match.end()


def find_secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Secrets as (start, kind's place, end): those written plainly, and all."""
    plain = sorted(_scan(text))
    every = set(plain)
    origins = _Origins()
    origins.add(0, 0)
    # One layer is open at each depth, so that the pieces of a long one come and go.
    work, seen = [_opened(_Layer(text, origins))], set()
    while work:
        if not (inner := next(work[-1], None)):
            work.pop()
            continue
        known = xxhash.xxh3_128_digest(inner.text.encode("utf-8", "surrogatepass")), *inner.span(0, len(inner.text))
        if known not in seen:
            seen.add(known)
            work.append(_opened(inner))
            for start, place, end in _scan(inner.text):
                a, b = inner.span(start, end)
                every.add((a, place, b))
    return plain, sorted(every)


def secret_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every row: columns ``plain`` and ``spans``.

    Both are arrays of (kind, start, end), ordered by start and then kind;
    ``spans`` also has those found inside encoded parts. Offsets count code
    points from 0, the end exclusive. A null or empty text has none.
    """

    def named(found: list[tuple[int, int, int]]) -> list[dict]:
        return [{"kind": KINDS[place][0], "start": start, "end": end} for start, place, end in found]

    def run(_: list, texts: list[str | None]) -> dict[str, pa.Array]:
        found = [find_secrets(text or "") for text in texts]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return {
            "plain": pa.array([named(plain) for plain, _ in found], kind),
            "spans": pa.array([named(every) for _, every in found], kind),
        }

    span = "array<struct<kind: string, start: bigint, end: bigint>>"
    return map_texts(keyed_text(docs, key, text), run, f"plain {span}, spans {span}")


def redact(text: str) -> str:
    """``text`` with a placeholder for each secret; overlapping ones share it."""
    parts, at = [], 0
    for start, _, end in find_secrets(text)[1]:
        if start >= at:
            parts += text[at:start], PLACEHOLDER
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all rows and columns, secrets replaced in ``text``. Nulls stay null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for part in text_slices(batches, text):
            clean = [None if x is None else redact(x) for x in part.column(text).to_pylist()]
            yield part.set_column(part.schema.get_field_index(text), text, pa.array(clean, pa.string()))

    return docs.mapInArrow(run, docs.schema)


def joined_spans(spans: str) -> Column:
    """An array of spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in every document."""

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_report(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id",
        *(count(kind) for kind, *_ in KINDS),
        F.sha2(joined_spans("plain"), 256).alias("base_sha256"),
        joined_spans("spans").alias("spans"),
    )
