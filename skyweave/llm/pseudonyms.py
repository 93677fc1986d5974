"""Format-preserving pseudonyms for personal data and credentials.

A value is a number within its format: the digits of a card, the days of a
calendar, the letters and digits of a mail name.  A keyed Feistel network permutes
these numbers, so a pseudonym has the same format and passes the same checks, and
equal values stay equal across documents.  Shifting by one between two passes of
the network leaves no value in place.
"""

from __future__ import annotations

import datetime
import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.llm.text_arrays import add_up, slices, split_words

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()
LETTERS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
           "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"]
HEX = ["0123456789abcdef"]

PATTERN = (
    r"(?P<email>(?<![\w.+-])[\w.+-]{1,64}(?=@(?:[\w-]+\.)+[^\W\d_]{2,}))"
    r"|(?P<key>\bAKIA(?=[0-9A-Z]{16}\b))"
    r"|(?P<secret>(?i:\b(?:password|passwd|secret|token|api[_-]?key)\b[\"']?\s{0,3}[=:]\s{0,3}[\"']?)"
    r"(?=[A-Za-z_+/-]*[0-9])(?=[\w+/-]{8}))"
    r"|(?P<phone>(?<![\w+])(?:\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
    r"|\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{1,4}\)?){2,5}|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4})(?![0-9]))"
    r"|(?P<iban>\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<date>(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9/-]))"
    r"|(?P<address>(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9]))"
    r"|(?P<social>(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))"
    r"|(?P<card>(?<![0-9.])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9]))")
FOUND = re.compile(PATTERN)
# Each kind alone, for places where another kind's match isn't valid.
KINDS = [re.compile(part) for part in re.split(r"\|(?=\(\?P<)", PATTERN)]
TOKEN = re.compile(r"\w+|\W")
SECRET = re.compile(r"[\w+/-]+")
DATES = {"-": "%Y-%m-%d", "/": "%m/%d/%Y", ".": "%d.%m.%Y"}


# Characters of an IBAN by country.
IBAN_LENGTHS = {country: int(length) for length, countries in (part.split(":") for part in (
    "15:NO 16:BE 18:DK,FI,FO,GL,NL 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA "
    "23:AE,GI,IL,IQ,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:PT,ST 26:IS,TR 27:FR,GR,IT,MC,MR,SM "
    "28:AL,AZ,BY,CY,DO,GT,HU,LB,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU 31:MT,SC 32:LC").split())
    for country in countries.split(",")}


def luhn_digit(digits: str) -> str:
    """The check digit that makes a card number valid."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def iban_rest(iban: str) -> int:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


class Pseudonyms:
    """Replaces personal values under one secret key."""

    def __init__(self, key: bytes):
        self.key = key

    def _network(self, value: int, half: int, kind: str, back: bool) -> int:
        left, right = value >> half, value & ((1 << half) - 1)
        for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
            seen = left if back else right
            digest = blake2b(f"{kind}:{half}:{i}:{seen}".encode(), key=self.key, digest_size=min(64, half // 8 + 1))
            turn = int.from_bytes(digest.digest()) & ((1 << half) - 1)
            left, right = (right ^ turn, left) if back else (right, left ^ turn)
        return left << half | right

    def permute(self, value: int, size: int, kind: str) -> int:
        """A keyed permutation of range(size) that keeps no value in place."""
        half = ((size - 1).bit_length() + 1) // 2 or 1
        for back in (True, False):
            value = self._network(value, half, kind, back)
            while value >= size:
                value = self._network(value, half, kind, back)
            if back:
                value = (value + 1) % size
        return value

    def characters(self, text: str, kind: str, alphabets: list[str] = LETTERS) -> str:
        """Permute a text's letters and digits, each staying in its alphabet."""
        return self._within(text, [next((a for a in alphabets if c in a), "") for c in text], kind)

    def _within(self, text: str, owns: list[str], kind: str) -> str:
        """Permute a text whose characters each have an alphabet of their own, or none."""
        value, size = 0, 1
        for c, own in zip(text, owns):
            if own:
                value, size = value * len(own) + own.index(c), size * len(own)
        if size > 1:
            value = self.permute(value, size, f"{kind}:{size}")
        out = []
        for c, own in zip(reversed(text), reversed(owns)):
            if own:
                value, at = divmod(value, len(own))
                c = own[at]
            out.append(c)
        return "".join(reversed(out))

    def _like(self, digits: str, shape: str) -> str:
        """Write digits into the places that digits have in ``shape``."""
        following = iter(digits)
        return "".join(next(following) if c.isdigit() else c for c in shape)

    def replace(self, kind: str, value: str) -> str | None:
        """The pseudonym of a value, or None if the value isn't valid."""
        digits = re.sub("[^0-9]", "", value)
        if kind == "card":
            if luhn_digit(digits[:-1]) != digits[-1] or not int(digits):
                return None
            body = self.characters(digits[:-1], kind)
            return self._like(body + luhn_digit(body), value)
        if kind == "phone":
            if not 8 <= len(digits) <= 15:
                return None
            country = re.match(r"\+(?:1|[0-9]{1,3}(?![0-9])|[0-9]{2})|", value)[0]
            number = value[len(country):]
            places = [i for i, c in enumerate(number) if c.isdigit()]
            owns = [LETTERS[0] if c.isdigit() else "" for c in number]
            if country in ("", "+1") and len(places) == 10 and min(number[places[0]], number[places[3]]) > "1":
                # North American area codes and exchanges begin with 2 to 9.
                owns[places[0]] = owns[places[3]] = "23456789"
            return country + self._within(number, owns, kind)
        if kind == "address":
            parts = [int(x) for x in value.split(".")]
            if max(parts) > 255:
                return None
            moved = self.permute(int.from_bytes(bytes(parts)), 1 << 32, kind)
            return ".".join(map(str, moved.to_bytes(4)))
        if kind == "date":
            shape = next(DATES[c] for c in value if c in DATES)
            try:
                day = datetime.datetime.strptime(value, shape).date().toordinal()
            except ValueError:
                return None
            if not FIRST_DAY <= day <= LAST_DAY:
                return None
            moved = self.permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, kind)
            return datetime.date.fromordinal(FIRST_DAY + moved).strftime(shape)
        if kind == "iban":
            plain = value.replace(" ", "")
            if not 15 <= len(plain) <= 34 or iban_rest(plain) != 1:
                return None
            account = self.characters(plain[4:], kind)
            check = 98 - iban_rest(f"{plain[:2]}00{account}")
            following = iter(f"{plain[:2]}{check:02}{account}")
            return "".join(c if c == " " else next(following) for c in value)
        if kind == "social":
            area, group, serial = map(int, value.split("-"))
            if area in (0, 666) or area >= 900 or not group or not serial:
                return None
            # Numbered without the areas, groups and serials that are never given out.
            place = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
            rest, serial = divmod(self.permute(place, 898 * 99 * 9999, kind), 9999)
            area, group = divmod(rest, 99)
            return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"
        hexadecimal = kind == "secret" and not value.strip("0123456789abcdef")
        return self.characters(value, kind, HEX if hexadecimal else LETTERS)

    def _other(self, text: str, start: int, failed: re.Match) -> tuple[int, str | None]:
        """End and pseudonym of another value that starts where a match wasn't valid.

        Without one, the end of the first token there and None.
        """
        for pattern in KINDS:
            match = pattern.match(text, start)
            if not match or match.lastgroup in ("secret", "key"):
                continue
            kind, value = match.lastgroup, match[0]
            values = [value] if kind != failed.lastgroup else []
            if kind == "iban":
                # The match may have taken words that follow the number.
                values = [value[:i] for i in range(len(value), 0, -1) if value[i:i + 1] in ("", " ")]
                values.sort(key=lambda v: len(v.replace(" ", "")) != IBAN_LENGTHS.get(v[:2]))
            for value in values:
                if (new := self.replace(kind, value)) is not None:
                    return start + len(value), new
        return TOKEN.match(text, start).end(), None

    def text(self, text: str) -> tuple[str, int]:
        """The text with its personal values replaced, and how many there were."""
        out, at, count = [], 0, 0
        for match in iter(lambda: FOUND.search(text, at), None):
            kind, start, end = match.lastgroup, *match.span()
            if kind in ("secret", "key"):
                start, end = end, SECRET.match(text, end).end()
            new = self.replace(kind, text[start:end])
            if new is None:
                end, new = self._other(text, start, match)
            out += [text[at:start], text[start:end] if new is None else new]
            count += new is not None
            at = end
        return "".join([*out, text[at:]]), count


def pseudonymise(docs: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """Replace personal data and credentials in every whole text.

    Mail names, phone and card numbers, IBANs, US social security numbers, IPv4
    addresses, dates, and values given as passwords, tokens or access keys get
    pseudonyms of the same format.  Numbers that fail their format's check stay.
    Keeps all columns and rows and adds ``n_replaced``, with as many ``_`` after it as set
    it apart from the columns given; a null text stays null.
    """
    kept, count = docs.columns, "n_replaced"
    while count in map(str.lower, kept):
        count += "_"

    def run(batches):
        names = Pseudonyms(key)
        for part in slices(batches, text_column):
            column = part.column(text_column)
            raw = split_words(column.cast(pa.binary()))
            hints = add_up(((raw.data >= 48) & (raw.data <= 57)) | (raw.data == 64), raw.bounds)
            changed = [names.text(text.as_py()) if hint else (text.as_py(), 0) for text, hint in zip(column, hints)]
            columns = {name: part.column(name) for name in kept}
            columns[text_column] = pa.array([text for text, _ in changed], column.type)
            columns[count] = pa.array([n for _, n in changed], pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    schema = docs.select(*(F.col(f"`{c}`") for c in kept), F.lit(0).cast("long").alias(count)).schema
    return docs.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, schema)
