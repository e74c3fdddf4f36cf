"""Credentials in texts, also below layers of encoding.

A worklist starts with the text itself.  Each layer is scanned, then unwrapped:
URL and Unicode escapes are replaced in place, base64 runs are decoded, also
across line breaks and where other characters precede them, and compressed data
inside them is inflated.  What comes out is a new layer, until
nothing new appears; a layer already seen at the same place is a cycle and is
not entered again.  Every find is mapped back to the part of the text it came
from.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")

ESCAPES = re.compile(r"(?:%[0-9a-f]{2})+|(?:\\u[0-9a-f]{4})+|(?:\\x[0-9a-f]{2})+|&#(?:[0-9]{1,7}|x[0-9a-f]{1,6});", re.I | re.A)
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
LINE_BREAK = re.compile(r"[\x20\t]*\r?\n[\x20\t>]*")
SHORT_END = re.compile(r"[\x20\t]*\r?\n[\x20\t>]*([A-Za-z0-9+/_-]{1,15}={0,2})(?![A-Za-z0-9+/_=-])")
SHORT_START = re.compile(r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{1,15})[\x20\t]*\r?\n[\x20\t>]*\Z")
READABLE = re.compile(r"[^\x00-\x08\x0e-\x1f\x7f-\x9f\ufffd\udc80-\udcff]{12,}")
PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY|\xfd7zXZ\x00")
INFLATE_LIMIT = 64_000_000  # bytes that one compressed layer may inflate to

Span = tuple[str, int, int]


def scan(text: str) -> list[Span]:
    """``(kind, start, end)`` of every credential written openly in ``text``, leftmost and not overlapping within a kind."""
    spans: list[Span] = []
    low = text.lower()
    if any(word in low for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def listed(spans: set[Span] | list[Span]) -> str:
    """``kind:start:end`` joined by commas, by start, then kind in the order of ``KINDS``."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


class Layer:
    """A decoded text whose pieces know where they stood in the document.

    ``pieces`` holds ``(position here, start, end, copied)``; a copied piece
    maps character by character, any other as a whole."""

    def __init__(self, text: str, pieces: list[tuple[int, int, int, bool]]):
        self.text, self.pieces = text, pieces
        self.positions = [p[0] for p in pieces]

    def source(self, start: int, end: int) -> tuple[int, int]:
        at, first, _, copied = self.pieces[bisect_right(self.positions, start) - 1]
        to, low, high, also = self.pieces[bisect_right(self.positions, end - 1) - 1]
        return first + (start - at if copied else 0), low + end - to if also else high


def _unescape(run: str) -> str | None:
    try:
        if run[0] == "%":
            return bytes.fromhex(run.replace("%", "")).decode()
        if run[0] == "&":
            return chr(int(run[3:-1], 16) if run[2] in "xX" else int(run[2:-1]))
        if run[1] in "xX":
            return bytes.fromhex(re.sub(r"\\x", "", run, flags=re.I)).decode("latin-1")
        return bytes.fromhex(re.sub(r"\\u", "", run, flags=re.I)).decode("utf-16-be")
    except (ValueError, OverflowError):
        return None


def _inflate(data: bytes) -> bytes | None:
    """Compressed data in clear, or None if it is none or exceeds the limit."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        opener = zlib.decompressobj(wbits=47)
    elif data[:3] == b"BZh":
        opener = bz2.BZ2Decompressor()
    elif data[:6] == b"\xfd7zXZ\x00":
        opener = lzma.LZMADecompressor()
    else:
        return None
    try:
        clear = opener.decompress(data, INFLATE_LIMIT)
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        return None
    return clear if opener.eof else None


def _bytes(body: str) -> bytes:
    """What base64 characters stand for, without an incomplete last group."""
    body = body.translate({45: 43, 95: 47})
    return base64.b64decode(body[: len(body) - (len(body) % 4 == 1)] + "=" * (-len(body) % 4 % 3))


def _clear(data: bytes) -> str | None:
    """The text that ``data`` is, through compressed data if need be."""
    while (clear := _inflate(data)) is not None and clear != data:
        data = clear
    # Text of two bytes a character has zeros beside its ASCII letters, before or behind them.
    wide = "utf-16-be" if data[::2].count(0) > data[1::2].count(0) else "utf-16-le"
    for encoding in ("utf-8", wide) if 0 in data else ("utf-8",):
        try:
            text = data.decode(encoding).removeprefix("\ufeff")
        except UnicodeDecodeError:
            continue
        if text and sum(c.isprintable() or c.isspace() for c in text) >= 0.95 * len(text):
            return text
    return None


def _decode(run: str) -> str | None:
    """The text inside a base64 run."""
    try:
        return _clear(_bytes(run.rstrip("=")))
    except binascii.Error:
        return None


def _inner(run: str) -> Iterator[tuple[str, int, int]]:
    """``(text, start, end)`` of what base64 holds in parts of a run that is not
    base64 as a whole, such as a path that ends in it.  Each of the four ways to
    group the characters is decoded once and searched for text and compressed data."""
    body = run.rstrip("=")
    for skip in range(4):
        data = _bytes(body[skip:])
        for m in PACKED.finditer(data):
            if m.start() % 3 == 0 and _inflate(data[m.start() :]) is not None and (text := _clear(data[m.start() :])):
                yield text, skip + m.start() // 3 * 4, len(run)
        # Bytes that are no text stand for one character each, so places can be counted in bytes.
        wide = data.decode("utf-8", "surrogateescape")
        at = last = 0
        for m in READABLE.finditer(wide):
            at += len(wide[last : m.start()].encode("utf-8", "surrogateescape"))
            size = len(m[0].encode())
            yield m[0], skip + at // 3 * 4, min(len(run), skip + -(-(at + size) // 3) * 4)
            at, last = at + size, m.end()


def _wrapped(text: str, runs: list[re.Match]) -> Iterator[list[tuple[int, int]]]:
    """Spans of the lines of each base64 text that is broken into lines of one
    length; the first line may follow other text and the last may be shorter."""
    i = 0
    while i < len(runs):
        lines = [runs[i].span()]
        width = len(runs[i][0])
        while i + 1 < len(runs) and len(runs[i + 1][0]) <= width == len(runs[i][0]) and LINE_BREAK.fullmatch(text, runs[i].end(), runs[i + 1].start()):
            i += 1
            lines.append(runs[i].span())
        i += 1
        ends = [[]]
        if lines[-1][1] - lines[-1][0] == width and (m := SHORT_END.match(text, lines[-1][1])):
            ends.insert(0, [m.span(1)])
        first = runs[i - len(lines) - 1] if i > len(lines) else None
        starts = [[]]
        if first and LINE_BREAK.fullmatch(text, first.end(), lines[0][0]):
            starts.insert(0, [first.span()])
        elif m := SHORT_START.search(text[max(0, lines[0][0] - 80) : lines[0][0]]):
            shift = max(0, lines[0][0] - 80)
            starts.insert(0, [(m.start(1) + shift, m.end(1) + shift)])
        for start in starts:
            for end in ends:
                if len(found := start + lines + end) > 1:
                    yield found


def unwrap(layer: Layer) -> Iterator[Layer]:
    """The layers directly below: the text with its escapes replaced, and each decoded base64 run."""
    text = layer.text
    if "%" in text or "\\" in text or "&#" in text:
        parts, pieces, at, size = [], [], 0, 0
        for m in ESCAPES.finditer(text):
            clear = _unescape(m[0])
            if not clear:
                continue
            for piece, start, end, copied in ((text[at : m.start()], at, m.start(), True), (clear, *m.span(), False)):
                if piece:
                    pieces += [(size, start, end, copied)]
                    parts.append(piece)
                    size += len(piece)
            at = m.end()
        if parts:
            if at < len(text):
                pieces.append((size, at, len(text), True))
            yield Layer("".join(parts) + text[at:], _through(layer, pieces))
    runs = list(BASE64.finditer(text))
    for lines in _wrapped(text, runs):
        joined = "".join(text[start:end] for start, end in lines)
        if (clear := _decode(joined)) is not None:
            yield Layer(clear, [(0, *layer.source(lines[0][0], lines[-1][1]), False)])
        else:
            ends = list(accumulate(end - start for start, end in lines))
            for clear, start, end in _inner(joined):
                first, last = bisect_right(ends, start), bisect_left(ends, end)
                yield Layer(clear, [(0, *layer.source(lines[first][1] - ends[first] + start, lines[last][1] - ends[last] + end), False)])
    for m in runs:
        if (clear := _decode(m[0])) is not None:
            yield Layer(clear, [(0, *layer.source(*m.span()), False)])
        else:
            for clear, start, end in _inner(m[0]):
                yield Layer(clear, [(0, *layer.source(m.start() + start, m.start() + end), False)])


def _through(layer: Layer, pieces: list[tuple[int, int, int, bool]]) -> list[tuple[int, int, int, bool]]:
    """Pieces that point into ``layer``, pointed at the document instead."""
    found = []
    for position, start, end, copied in pieces:
        if not copied:
            found.append((position, *layer.source(start, end), False))
            continue
        i = bisect_right(layer.positions, start) - 1
        while start < end:
            at, first, last, also = layer.pieces[i]
            stop = min(end, layer.positions[i + 1] if i + 1 < len(layer.pieces) else end)
            found.append((position, first + start - at, first + stop - at, True) if also else (position, first, last, False))
            position, start, i = position + stop - start, stop, i + 1
    return found


def find_secrets(text: str | None) -> tuple[list[Span], set[Span]]:
    """Openly written credentials, and these with all found in deeper layers."""
    text = text or ""
    base = scan(text)
    found = set(base)
    work = [Layer(text, [(0, 0, len(text), True)])]
    seen = {(0, len(text), text)}
    while work:
        for below in unwrap(work.pop()):
            key = (below.pieces[0][1], below.pieces[-1][2], below.text)
            if key not in seen:
                seen.add(key)
                found.update((kind, *below.source(start, end)) for kind, start, end in scan(below.text))
                work.append(below)
    return base, found


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every find replaced by ``mark``; overlapping finds share one."""
    parts, at = [], 0
    merged: list[list[int]] = []
    for start, end in sorted(s[1:] for s in find_secrets(text)[1]):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    for start, end in merged:
        parts += [text[at:start], mark]
        at = end
    return "".join([*parts, text[at:]]) if parts else text


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            base, found = find_secrets(text)
            kinds = [s[0] for s in base]
            rows.append((doc_id, *map(kinds.count, KINDS), hashlib.sha256(listed(base).encode()).hexdigest(), listed(found)))
        yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: counts of openly written
    credentials by kind, a digest of their spans, and all spans, those of
    decoded layers included, in code points of the text.

    NULL and empty texts have no spans; repeated rows stay; further columns
    are ignored.  A compressed layer larger than ``INFLATE_LIMIT`` is not
    entered, as its data would not fit a task's memory."""
    return docs.select("doc_id", "text").mapInPandas(_report, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by a mark and
    ``n_chars`` counted anew; all other columns and rows as they were."""

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [redact(text) for text in batch["text"]]
            batch["n_chars"] = [len(text) if text is not None else None for text in batch["text"]]
            yield batch

    return docs.mapInPandas(clean, docs.schema)
