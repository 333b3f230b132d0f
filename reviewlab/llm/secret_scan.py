"""Find credentials in texts, and confirm encoded ones by their structure.

Plain patterns find assignments (``password=...``), access key ids and long hexadecimal
strings. Encoded candidates are only reported once decoding shows what they are:

* ``jwt``: three dotted parts whose first decodes to a JSON header that names an algorithm;
* ``key``: base64 or hexadecimal that decodes to a private key, either ASN.1 whose nested
  lengths add up exactly, or an OpenSSH key container. Armour lines count as part of the key,
  whose lines may be quoted or, as in JSON, end in an escaped line break, and may be encrypted;
* ``encoded``: base64 or hexadecimal that decodes to text (ASCII, UTF-8 or UTF-16) holding an
  assignment or access key.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlab.llm.mapping import map_texts, unused_name

KINDS = ("assign", "access", "hex", "jwt", "key", "encoded")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_JWT = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_ARMOUR = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:(?!-----).)+)-----END \1-----", re.DOTALL)
_LINE_BREAK = re.compile(r"(?:\s|\\+[rnt])*(?:[\r\n]|\\+[rn])(?:\s|\\+[rnt])*")
_QUOTED = re.compile(r"""^[\s>#*|+"']+|[\s"',+\\]+$""")
#: The shortest assignment, ``token=`` and six characters, has 16 in base64.
_CODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")

Span = tuple[int, int, int]


def _decoded(text: str) -> bytes:
    """Bytes behind hexadecimal or base64 (either alphabet, padding optional); empty if neither."""
    text = "".join(text.split())
    if len(text) % 2 == 0 and re.fullmatch(r"[0-9a-fA-F]+", text):
        return bytes.fromhex(text)
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    if len(text) % 4 == 1:
        return b""
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except ValueError:
        return b""


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the ASN.1 value at ``at``, or None if its length doesn't fit."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or start + width > len(data):
            return None
        size, start = int.from_bytes(data[start : start + width], "big"), start + width
    return (tag, start, start + size) if start + size <= len(data) else None


def _sequence(data: bytes) -> list[tuple[int, int]]:
    """Tag and size of each value in an ASN.1 sequence that the values fill exactly; else none."""
    outer = _element(data, 0)
    if not outer or outer[0] != 0x30 or outer[2] != len(data):
        return []
    at, found = outer[1], []
    while at < len(data):
        inner = _element(data, at)
        if not inner:
            return []
        found.append((inner[0], inner[2] - inner[1]))
        at = inner[2]
    return found


def is_private_key(data: bytes) -> bool:
    """An OpenSSH key container, or one ASN.1 sequence of a version and at least two other values."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    values = _sequence(data)
    return len(values) >= 3 and values[0] == (2, 1)


def is_armoured_key(name: str, body: str) -> bool:
    """Whether the lines between armour lines are a private key, plain or encrypted."""
    lines = [_QUOTED.sub("", line) for line in _LINE_BREAK.split(body)]
    data = _decoded("".join(line for line in lines if ":" not in line))
    if any("ENCRYPTED" in line for line in lines if ":" in line):
        return len(data) >= 16 and len(data) % 8 == 0  # whole cipher blocks
    if name.startswith("ENCRYPTED"):
        return [tag for tag, _ in _sequence(data)] == [0x30, 4]  # the method and the encrypted bytes
    return is_private_key(data)


def _is_signed_token(header: str) -> bool:
    try:
        found = json.loads(_decoded(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def _plain(text: str) -> list[Span]:
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def _coded_kind(code: str) -> int | None:
    """What base64 or hexadecimal hides: a key, text with a credential, or neither."""
    data = _decoded(code)
    if is_private_key(data):
        return 4
    # Credentials are ASCII, so that this reads UTF-8 and both kinds of UTF-16 alike.
    return 5 if any(kind < 2 for _, kind, _ in _plain(data.replace(b"\0", b"").decode("latin-1"))) else None


def find_secrets(text: str | None) -> list[Span]:
    """Spans ``(start, kind, end)`` in code points, in order; the kind is an index into KINDS."""
    text = text or ""
    found = _plain(text)
    found += [(m.start(), 3, m.end()) for m in _JWT.finditer(text) if _is_signed_token(m[1])]
    armoured = [(m.start(), 4, m.end()) for m in _ARMOUR.finditer(text) if is_armoured_key(m[1], m[2])]
    found += armoured
    for m in _CODED.finditer(text):
        if any(a <= m.start() < b for a, _, b in armoured):
            continue
        kind = _coded_kind(m[0])
        if kind:
            found.append((m.start(), kind, m.end()))
        elif "/" in m[0]:  # a path may stand right before the code, and the code may itself hold slashes
            parts = [(p.start() + m.start(), _coded_kind(p[0]), p.end() + m.start()) for p in re.finditer(r"[^/]{16,}", m[0])]
            parts = [p for p in parts if p[1]]
            if not parts and any(_coded_kind(m[0][k:]) for k in (1, 2, 3)):
                parts = [(m.start(), 5, m.end())]
            found += parts
    return sorted(found)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Append the secrets of every text: counts of the plain kinds, a digest of their spans, and all spans.

    ``n_assign, n_access, n_hex, base_sha256, spans``; a span reads ``kind:start:end``. Null
    and empty texts have none, and the digest of an empty list.
    """

    def start():
        def scan(texts: pa.Array) -> list[pa.Array]:
            found = [find_secrets(t) for t in texts.to_pylist()]
            counts = [pa.array([sum(k == kind for _, k, _ in spans) for spans in found], pa.int64()) for kind in range(3)]
            digests = [hashlib.sha256(_listed([s for s in spans if s[1] < 3]).encode()).hexdigest() for spans in found]
            return [*counts, pa.array(digests, pa.string()), pa.array([_listed(s) for s in found], pa.string())]

        return scan

    return map_texts(docs, text_col, start, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redacted(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with every secret replaced; overlapping spans become one mark."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace all secrets in ``text_col``; every row and column stays."""
    name = unused_name(docs, "redacted")

    def start():
        return lambda texts: [pa.array([redacted(t) for t in texts.to_pylist()], pa.string())]

    found = map_texts(docs.withColumn(text_col, docs[text_col].cast("string")), text_col, start, f"`{name}` string")
    return found.withColumn(text_col, found[name]).drop(name)
