"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vaultspark.llm.tables import map_texts, read

ROUNDS = 8

# Every alternative starts only where the character before can't belong to it, so long words cost no more than short ones.
PERSONAL = re.compile(r"""
    (?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))
  | (?P<date>(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w/-]))
  | (?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
  | (?P<iban>(?<![A-Za-z0-9])[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))
  | (?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)
             |(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w))
  | (?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?!\w))
""", re.VERBOSE | re.ASCII)

# First digits and lengths of card issuers. Parts of a longer row of digits must have them, in groups of three or more,
# or be written as one block: among the many parts of a table of numbers, some meet the check digit by chance.
ISSUED = re.compile(r"""
    4(?:\d{12}|\d{15}|\d{18}) | (?:5[1-5]|2[2-7])\d{14} | 3[47]\d{13} | 3[0689]\d{12,17} | 35\d{14,17}
  | (?:50|5[6-9]|6\d)\d{11,17} | (?:8[12]|9792)\d{12,14}
""", re.VERBOSE | re.ASCII)
SHORTEST_IBAN = 15
SPLIT, SEPARATOR, SHORT_GROUP = ("card", "iban"), re.compile("[ -]"), re.compile(r"(?<![0-9])[0-9]{1,2}[ -]")

# Country calling codes of one and two digits; all others have three.
COUNTRY_CODE = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}", re.ASCII)

FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
LETTERS, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 .. size-1: a Feistel network on the next even number of bits, repeated until in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for step in range(ROUNDS):
            digest = blake2b(f"{kind}:{size}:{step}:{right}".encode(), key=key, digest_size=32).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _same_shape(text: str, key: bytes, kind: str) -> str:
    """Permute letters among letters and digits among digits, all together; other characters and case stay."""
    alphabets = [DIGITS if c in DIGITS else LETTERS if c.lower() in LETTERS else "" for c in text]
    value = size = 0
    for c, alphabet in zip(text.lower(), alphabets, strict=True):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(c), max(size, 1) * len(alphabet)
    if not size:
        return text
    value, out = permuted(value, size, key, kind), []
    for c, alphabet in zip(reversed(text), reversed(alphabets), strict=True):
        if alphabet:
            value, place = divmod(value, len(alphabet))
            c = alphabet[place].upper() if c.isupper() else alphabet[place]
        out.append(c)
    return "".join(reversed(out))


def _filled(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c in DIGITS else c for c in shape)


def luhn_digit(payload: str) -> str:
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = "".join(filter(str.isdigit, text))
    if luhn_digit(digits[:-1]) != digits[-1] or not int(digits):
        return None
    payload = _same_shape(digits[:-1], key, "card")
    return _filled(text, payload + luhn_digit(payload))


def _ip(text: str, key: bytes) -> str | None:
    parts = list(map(int, text.split(".")))
    return ".".join(map(str, permuted(int.from_bytes(parts, "big"), 1 << 32, key, "ip").to_bytes(4, "big"))) if max(parts) < 256 else None


def _date(text: str, key: bytes) -> str | None:
    """Dates with slashes are day-first, or month-first where only that is a date; the order stays."""
    for order in {"-": ("%Y-%m-%d",), "/": ("%d/%m/%Y", "%m/%d/%Y"), ".": ("%d.%m.%Y",)}[text[4] if text[4] == "-" else text[2]]:
        try:
            day = datetime.strptime(text, order).date()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            new = FIRST_DAY + timedelta(permuted((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, key, "date"))
            return new.strftime(order)
    return None


def _ssn(text: str, key: bytes) -> str | None:
    def valid(digits: str) -> bool:
        return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"
    digits = text.replace("-", "")
    if not valid(digits):
        return None
    digits = _same_shape(digits, key, "ssn")
    while not valid(digits):
        digits = _same_shape(digits, key, "ssn")
    return _filled(text, digits)


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = _same_shape(plain[4:], key, "iban")
    new = iter(plain[:2] + f"{98 - number(body + plain[:2] + '00') % 97:02d}" + body)
    return "".join(c if c == " " else next(new) for c in text)


def _phone(text: str, key: bytes) -> str:
    """The country code stays; one number written in different ways, with or without the code, keeps one pseudonym."""
    digits = "".join(filter(str.isdigit, text))
    code = COUNTRY_CODE.match(digits).end() if text[0] == "+" else 0
    return _filled(text, digits[:code] + _same_shape(digits[code:], key, "phone"))


def _email(text: str, key: bytes) -> str:
    name, _, domain = text.partition("@")
    return f"{_same_shape(name, key, 'email')}@{domain}"


PSEUDONYM = {"email": _email, "ip": _ip, "date": _date, "ssn": _ssn, "iban": _iban, "phone": _phone, "card": _card}


def _parts(kind: str, text: str, inside: bool) -> Iterator[str]:
    """What may be the value that starts ``text``, longest first; ``inside`` is true within a longer match that wasn't valid."""
    if kind not in SPLIT:
        yield text
        return
    for end in (len(text), *(m.start() for m in reversed([*SEPARATOR.finditer(text)]))):
        plain = SEPARATOR.sub("", text[:end])
        if kind == "iban":
            likely = len(plain) >= SHORTEST_IBAN
        else:
            likely = len(plain) == end >= 13 or ISSUED.fullmatch(plain) and not SHORT_GROUP.search(text, 0, end)
        if likely or end == len(text) and not inside:
            yield text[:end]


def pseudonymised(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and (kind, start, end) of each value replaced, in the text as it was.

    Cards and IBANs may stand next to other digits and capitals: where a match
    isn't valid, its shorter parts are tried, then the later starts in it.
    """
    out, spans, at, copied, failed = [], [], 0, 0, 0
    while match := PERSONAL.search(text, at):
        kind, start = match.lastgroup, match.start()
        for part in _parts(kind, match[0], start < failed):
            new = PSEUDONYM[kind](part, key)
            if new is not None:
                at = start + len(part)
                spans.append((kind, start, at))
                out += text[copied:start], new
                copied = at
                break
        else:
            failed = max(failed, match.end())
            later = SEPARATOR.search(text, start, match.end()) if kind in SPLIT else None
            at = (later or match).end()
    return "".join(out) + text[copied:], spans


def _replace(key: bytes, column: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = re.compile(r"[0-9@]")
        for batch in batches:
            done = [pseudonymised(t, key) if t and marked.search(t) else (t, []) for t in batch.column("text").to_pylist()]
            columns = [pa.array([t for t, _ in done], pa.string()) if i == column else c for i, c in enumerate(batch.columns)]
            columns = [c for c, name in zip(columns, batch.schema.names, strict=True) if name in names]
            yield pa.RecordBatch.from_arrays([
                *columns, pa.array([len(s) for _, s in done], pa.int64()),
                pa.array([",".join(f"{k}:{a}:{b}" for k, a, b in s) for _, s in done], pa.string())], names=names)
    return run


def with_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, plus ``n_replaced`` and ``replaced``.

    Cards (Luhn), IBANs (mod 97), social security numbers, IP addresses and
    dates are replaced only when valid, and their pseudonyms are valid too;
    phone numbers keep their country code and e-mail addresses their domain.
    One value has one pseudonym in the whole corpus under one ``key``.
    ``replaced`` lists kind:start:end in code points of the original text.  A
    null text stays null; input columns with the new names are replaced.
    """
    docs = docs.drop("n_replaced", "replaced")
    schema = StructType([*docs.schema.fields, StructField("n_replaced", LongType()), StructField("replaced", StringType())])
    return map_texts(docs, _replace(key, docs.columns.index("text"), schema.names), schema)


def document_pseudonyms(spark: SparkSession, folder: str, key: bytes) -> DataFrame:
    """``documents`` with pseudonyms in place of personal data; who knows ``key`` can undo them."""
    return with_pseudonyms(read(spark, folder, "documents").select("doc_id", F.col("text")), key)
