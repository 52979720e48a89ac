"""Personal data in text, also where it is disguised, with spans in the original text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm.batches import bound_batches, free_worker

KINDS = ["email", "ip", "card", "phone"]
# An address can only start inside a run of its own characters just after an earlier match;
# elsewhere the look-behind keeps a long run from being tried at every character.
LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = re.compile(LOCAL + r"++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_START = re.compile(rf"(?<!{LOCAL})" + EMAIL.pattern)
# Only the first digit of a run can start an address.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like the Latin ones below them.
LOOKALIKES = "аеорсухіјѕԁԛԝАВЕКМНОРСТУХІЈЅαοιντυρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
LATIN_TWIN = "aeopcyxijsdqwABEKMHOPCTYXIJSaoivtupABEZHIKMNOPTYX"
TWINS = dict(zip(LOOKALIKES, LATIN_TWIN))
HIDDEN = "­​‌‍⁠﻿"
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9"}
# Anything that might be a disguise: a character outside Latin scripts that can stand for ASCII, a bracketed
# sign, an address spelled with words, or several digits in words.
ODD_CHARACTER = re.compile(rf"[{LOOKALIKES}{HIDDEN}！-～٠-٩۰-۹०-९]")
BRACKETED = re.compile(r"[\[({<]\s{0,3}(?:(at|@)|dot|\.)\s{0,3}[\])}>]", re.I)
SPELLED_ADDRESS = re.compile(rf"(?<={LOCAL})\s(at)\s[A-Za-z0-9-]{{1,63}}(?:(?:\sdot\s|\.)[A-Za-z0-9-]{{1,63}})+", re.I)
SPELLED_DOT = re.compile(r"\sdot\s", re.I)
WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
SPELLED_DIGITS = re.compile(rf"\b(?:plus[ -])?{WORD}(?:,?[ -](?:{WORD}|[0-9]+))+\b", re.I)
LEAST_SPELLED = 7

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Undisguised identifiers: leftmost matches of each kind that don't overlap, checked by value."""
    found: list[Span] = []
    if "@" in text:
        match = EMAIL_START.search(text)
        while match:
            found.append(("email", *match.span()))
            match = EMAIL.match(text, match.end()) or EMAIL_START.search(text, match.end())
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append(("phone", *match.span()))
    return found


def disguises(text: str) -> list[tuple[int, int, str]]:
    """Replacements that undo disguises: ``(start, end, plain text)`` in order, without overlaps."""
    edits = []
    if not text.isascii():
        for match in ODD_CHARACTER.finditer(text):
            char = match[0]
            digit = unicodedata.digit(char, None)
            plain = ("" if char in HIDDEN else TWINS.get(char) or (str(digit) if digit is not None else chr(ord(char) - 0xFEE0)))
            edits.append((*match.span(), plain))
    for match in BRACKETED.finditer(text):
        start, end = match.span()
        while start and text[start - 1] == " ":
            start -= 1
        while end < len(text) and text[end] == " ":
            end += 1
        edits.append((start, end, "@" if match[1] else "."))
    lower = text.lower()
    if "dot" in lower:
        for match in SPELLED_ADDRESS.finditer(text):
            if SPELLED_DOT.search(match[0]):
                edits.append((match.start(), match.end(1) + 1, "@"))
                edits += [(match.start() + m.start(), match.start() + m.end(), ".") for m in SPELLED_DOT.finditer(match[0])]
    for match in SPELLED_DIGITS.finditer(text) if any(word in lower for word in DIGIT_WORDS) else ():
        words = re.findall(r"[a-z]+|[0-9]+", match[0].lower())
        sign = "+" if words[0] == "plus" else ""
        digits = "".join(DIGIT_WORDS.get(w, w) for w in words[bool(sign):])
        if len(digits) >= LEAST_SPELLED:
            edits.append((*match.span(), sign + digits))
    kept, end = [], 0
    for edit in sorted(edits):
        if edit[0] >= end:
            kept.append(edit)
            end = edit[1]
    return kept


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that only show once disguises are undone, as spans of the original text."""
    edits = disguises(text)
    if not edits:
        return []
    pieces, starts, sources, at = [], [], [], 0
    size = 0
    for start, end, plain in [*edits, (len(text), len(text), "")]:
        for piece, source in ((text[at:start], (at, None)), (plain, (start, end))):
            if piece:
                pieces.append(piece)
                starts.append(size)
                sources.append(source)
                size += len(piece)
        at = end

    def original(position: int, is_end: bool) -> int:
        """Where a character of the plain text starts or ends in the original."""
        i = bisect_right(starts, position) - 1
        begin, end = sources[i]
        return begin + position - starts[i] + is_end if end is None else end if is_end else begin

    found = []
    changed = [e[0] for e in edits]
    for kind, a, b in plain_spans("".join(pieces)):
        start, end = original(a, False), original(b - 1, True)
        first = bisect_right(changed, start - 1)
        if first < len(changed) and changed[first] < end:
            found.append((kind, start, end))
    for start, end, plain in edits:
        # Ten digits in words are a number to call, with or without a country sign.
        if plain.isdigit() and plain.isascii() and 10 <= len(plain) <= 15 and not any(s < end and start < e for _, s, e in found):
            found.append(("phone", start, end))
    return found


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans with disguised ones added where they overlap none of the same kind."""
    text = text or ""
    order = lambda span: (span[1], KINDS.index(span[0]))
    plain = sorted(plain_spans(text), key=order)
    added = [s for s in disguised_spans(text) if not any(s[0] == p[0] and s[1] < p[2] and p[1] < s[2] for p in plain)]
    return plain, sorted(plain + added, key=order)


def personal_spans(text: Column) -> Column:
    """Spans found in a whole text, in order: ``kind``, ``start`` and ``end`` in characters, and ``disguised``.

    Null and empty texts have none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))

    @F.arrow_udf("array<struct<kind:string,start:long,end:long,disguised:boolean>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for item in texts:
                plain, spans = find_spans(item.as_py())
                found.append([{"kind": k, "start": a, "end": b, "disguised": (k, a, b) not in plain} for k, a, b in spans])
            yield pa.array(found, kind)

    return find(text)


def redact(text: str | None, spans: list[Span]) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redacted(text: Column) -> Column:
    """A text column with all personal data replaced by its kind in brackets; null stays null."""

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        free_worker()
        for texts in batches:
            yield pa.array([redact(t, find_spans(t)[1]) for t in (x.as_py() for x in texts)], pa.string())

    return clean(text)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document under ``base``: undisguised finds by kind and digest, and all spans."""
    bound_batches(spark)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text(plain).cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("found")).alias("spans"))
