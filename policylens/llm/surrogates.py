"""Replace personal data by surrogates of the same kind.

Each entity found in a text is mapped by a keyed permutation of all strings of its
format: letters stay letters of the same script, case and kind (vowel or consonant),
digits stay digits, and everything else stays in place.  A name keeps its last letter and
its form of address, which carry its gender; a card number keeps its check digit right or
wrong.  As a permutation never maps two strings to one, different entities keep different
surrogates, and the same entity gets the same surrogate in every text, without a table of
entities to be looked up.  The permutation is a single cycle, so nothing maps to itself.
Names are replaced word by word and whatever their case, so "Maria Rossi" and a later
"Rossi" or "ROSSI" still are the same person.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policylens.llm.names import MORE_WORDS, PARTICLES, name_mentions

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
#: Forms of address before a name: English, German, French and Spanish.
_ADDRESS = r"Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|Don|Doña|Dr|Prof"
ENTITIES = re.compile("|".join((
    r"(?P<email>[\w.+-]++@[\w-]+(?:\.[\w-]+)+)",
    r"(?i:\b(?:token|secret|password|passwd|api[_-]?key)\b\s*[=:]\s*[\"']?)(?P<secret>[\w+/.~-]{8,})",
    rf"(?<![0-9.vV])(?<!ersion )(?P<ip>{_OCTET}(?:\.{_OCTET}){{3}})(?![0-9]|\.[0-9])",
    r"(?P<phone>\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])|(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9]))",
    r"(?<![0-9])(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])",
    r"(?<![0-9])(?P<card>[0-9](?:[ -]?[0-9]){12,18})(?![0-9])",
    rf"\b(?:{_ADDRESS})\b\.?\s(?:(?:{_ADDRESS})\b\.?\s)*+(?P<person>(?:[A-Z]\. ?){{0,2}}[^\W\d_]+{MORE_WORDS})",
)))
#: How the parts of ``ENTITIES`` begin, in forms that are searched for quickly.
_NUMBER_STARTS = re.compile(r"[+(]|[0-9]+")
_ADDRESS_STARTS = re.compile(rf"(?:{_ADDRESS})\b")
_SECRET_STARTS = re.compile(r"token|secret|passw|api", re.IGNORECASE)
_LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "çñšžýß", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
            "ąęėįųāēīūőűůěă", "łńśźćżčřďťňľĺŕğşțș", "αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ", "іїєґ")
#: First and last letter of scripts without case: Han, kana, Hangul, Hebrew, Arabic, Devanagari, Thai.
_CASELESS = ("一龥", "ぁゖ", "ァヺ", "가힣", "את", "ءغ", "في", "कह", "กฮ")
_CLASSES = {c: s for group in _LETTERS for s in (group, group.upper() if "ß" not in group else group.replace("ß", "").upper()) for c in s}
_CLASSES |= {c: s for a, b in _CASELESS for s in ["".join(map(chr, range(ord(a), ord(b) + 1)))] for c in s}
_CLASSES |= dict.fromkeys("0123456789", "0123456789")
_HEX = dict.fromkeys("abcdef", "abcdef") | dict.fromkeys("ABCDEF", "ABCDEF") | dict.fromkeys("0123456789", "0123456789")


def _rounds(key: bytes, label: str, bits: int, value: int, back: bool) -> int:
    """A keyed permutation of the numbers below 2 ** (2 * bits), or its inverse."""
    mask = (1 << bits) - 1
    left, right = value >> bits, value & mask
    if back:
        left, right = right, left
    for k in reversed(range(6)) if back else range(6):
        digest = hashlib.blake2b(f"{label}:{k}:{right}".encode(), key=key, digest_size=64).digest()
        left, right = right, left ^ int.from_bytes(digest * (bits // 512 + 1)) & mask
    if back:
        left, right = right, left
    return left << bits | right


def permuted(key: bytes, label: str, value: int, size: int) -> int:
    """The successor of ``value`` on a secret cycle through all numbers below ``size``."""
    if size < 2:
        return value
    bits = -(-(size - 1).bit_length() // 2)

    def walk(x: int, back: bool) -> int:
        x = _rounds(key, label, bits, x, back)
        while x >= size:
            x = _rounds(key, label, bits, x, back)
        return x

    return walk((walk(value, False) + 1) % size, True)


def _restyled(key: bytes, label: str, text: str, classes: dict[str, str], fixed: int = 0) -> str:
    """Permute the characters that have a class, but for the last ``fixed`` ones."""
    chars, stop = list(text), len(text) - fixed
    value, size, at = 0, 1, []
    for k in range(stop):
        if group := classes.get(chars[k]):
            value, size = value * len(group) + group.index(chars[k]), size * len(group)
            at.append((k, group))
    form = "".join(classes[c][0] if c in classes and k < stop else c for k, c in enumerate(chars))
    value = permuted(key, f"{label}:{form}", value, size)
    for k, group in reversed(at):
        value, place = divmod(value, len(group))
        chars[k] = group[place]
    return "".join(chars)


def _renamed(key: bytes, word: str) -> str:
    """The surrogate of one word of a name, in the word's own case."""
    if word in PARTICLES:
        return word
    low = "".join(c.lower() if len(c.lower()) == 1 else c for c in word)
    new = _restyled(key, "person", low, _CLASSES, min(1, len(word) - 1))
    return "".join(c if n == x else n if c == x else "ẞ" if n == "ß" else n.upper() for c, x, n in zip(word, low, new, strict=True))


def _check_digit(digits: str) -> int:
    """The last digit that makes a card number valid."""
    doubled = sum(sum(divmod(2 * int(c), 10)) if k % 2 == 0 else int(c) for k, c in enumerate(reversed(digits)))
    return -doubled % 10


#: Networks that are not public, by their first address and the bits of a host.
_PRIVATE = ((10 << 24, 24), (127 << 24, 24), (172 << 24 | 16 << 16, 20), (192 << 24 | 168 << 16, 16))


def _readdressed(key: bytes, address: int) -> int:
    """An address of the same private network, or a public one for a public one."""
    def network(value: int) -> tuple[int, int] | None:
        return next(((base, bits) for base, bits in _PRIVATE if value >> bits == base >> bits), None)

    if own := network(address):
        return own[0] | permuted(key, f"ip{own[0]}", address - own[0], 1 << own[1])
    address = permuted(key, "ip", address, 1 << 32)
    while network(address):  # going on along the cycle keeps different addresses different
        address = permuted(key, "ip", address, 1 << 32)
    return address


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one entity."""
    if kind == "email":
        return _restyled(key, kind, text, _CLASSES, len(text) - text.rindex("."))
    if kind == "person":
        return re.sub(r"[^\W\d_]{2,}|[^\W\d_](?=\.)", lambda word: _renamed(key, word[0]), text)
    if kind == "secret":
        return _restyled(key, kind, text, _HEX if all(c in _HEX for c in text) else _CLASSES)
    if kind == "ip":
        return ".".join(map(str, _readdressed(key, int.from_bytes(bytes(map(int, text.split("."))))).to_bytes(4)))
    # Numbers: the digits decide, however they are grouped; a country code stays.
    keep = len(re.match(r"\+[0-9]{1,3}(?=[ .(-])|\+[0-9]|", text)[0])
    digits = re.sub(r"[^0-9]", "", text[keep:])
    if kind == "card":
        offset = (int(digits[-1]) - _check_digit(digits[:-1])) % 10
        new = str(permuted(key, f"{kind}{len(digits)}", int(digits[:-1]), 10 ** (len(digits) - 1))).zfill(len(digits) - 1)
        new += str((_check_digit(new) + offset) % 10)
    else:
        new = str(permuted(key, f"{kind}{len(digits)}", int(digits), 10 ** len(digits))).zfill(len(digits))
    fresh = iter(new)
    return text[:keep] + re.sub(r"[0-9]", lambda _: next(fresh), text[keep:])


def _starts(text: str) -> list[tuple[int, int]]:
    """Where entities can start: the first and the last place of each such stretch."""
    starts = [(m.start(), m.start()) for m in _NUMBER_STARTS.finditer(text)]
    starts += [(m.start(), m.start()) for m in _ADDRESS_STARTS.finditer(text)]
    folded = text.casefold()
    if any(word in folded for word in ("token", "secret", "passw", "api")):
        starts += [(m.start(), m.start()) for m in _SECRET_STARTS.finditer(text)]
    at = text.find("@")
    while at >= 0:
        first = at
        while first and (text[first - 1].isalnum() or text[first - 1] in "_.+-"):
            first -= 1
        starts.append((first, at))
        at = text.find("@", at + 1)
    return sorted(starts)


def entity_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all that ``ENTITIES`` finds from left to right.  The pattern is
    tried only where one of its parts can start, which is a small share of a text."""
    spans, done = [], 0
    for first, last in _starts(text):
        if last >= done and (match := ENTITIES.match(text, max(first, done))):
            spans.append((*match.span(match.lastgroup), match.lastgroup))
            done = match.end()
    return spans


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and the kind, original and surrogate of every entity."""
    spans = entity_spans(text)
    names = name_mentions(text, [text[a:b] for a, b, kind in spans if kind == "person"], [(a, b) for a, b, _ in spans])
    if names:
        spans = sorted([*spans, *((a, b, "person") for a, b in names)])
    found, parts, done = [], [], 0
    for start, end, kind in spans:
        new = surrogate(kind, text[start:end], key)
        if new == text[start:end]:  # particles only, or letters without surrogates
            continue
        found.append((kind, text[start:end], new))
        parts += [text[done:start], new]
        done = end
    return ("".join([*parts, text[done:]]) if found else text), found


def with_surrogates(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` and the number of replaced entities in
    ``n_entities`` (in place of a column of that name).  All other columns and rows stay
    as they are; null texts stay null with no entities."""
    names = [c for c in docs.columns if c.lower() != "n_entities"]
    place = names.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, []) if t is None else replace_entities(t, key) for t in batch.column(place).to_pylist()]
            columns = [*batch.columns, pa.array([len(x[1]) for x in done], pa.int64())]
            columns[place] = pa.array([x[0] for x in done], pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_entities"])

    rows = docs.select(*names)
    return rows.mapInArrow(run, rows.withColumn("n_entities", F.lit(0).cast("long")).schema)


def collisions(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Surrogates that stand for more than one entity of the corpus: none, unless two
    spellings of one number are both present."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {e for t in batch.column(0).to_pylist() if t for e in replace_entities(t, key)[1]}
            yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in found], pa.string()) for k in range(3)], ["kind", "original", "surrogate"])

    pairs = docs.select(text_col).mapInArrow(run, "kind string, original string, surrogate string").distinct()
    return pairs.groupBy("kind", "surrogate").agg(F.count("*").alias("originals")).where("originals > 1")
