"""Personal data in texts, plain or disguised, at its place in the source.

Plain patterns find e-mail and IP addresses, card and phone numbers. Texts with
signs of disguise are rewritten by small transducers, which turn look-alike
letters, spelled digits and written-out ``at`` and ``dot``, in English, German,
French and Spanish, into plain characters and remember where each came from. What the same patterns find in the rewritten
text is reported at its place in the source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm import spans, tables
from cohortlens.llm.spans import Span

KINDS = ("email", "ip", "card", "phone")
LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

# Letters and signs that look like plain ones: Cyrillic, Greek and accent-free forms.
LOOKALIKES = dict(zip("аеорсухіјѕԁһӏΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρ＠．＋․。", "aeopcyxijsdhlABEZHIKMNOPTYXovp@.+..", strict=True))
LOOKALIKES |= {chr(0xFF10 + k): str(k) for k in range(10)} | {chr(0xFF21 + k + s): chr(65 + k + s) for k in range(26) for s in (0, 32)}
# Digits as English, German, French and Spanish words.
DIGITS = {
    word: str(digit)
    for digit, spelled in enumerate((
        "zero oh null zéro cero", "one eins un uno", "two zwei zwo deux dos", "three drei trois tres", "four vier quatre cuatro",
        "five fünf fuenf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho", "nine neun neuf nueve",
    ))
    for word in spelled.split()
}
LOOKALIKE = re.compile(f"[{''.join(LOOKALIKES)}]")
DOT_WORD, AT_WORD = "dot|punkt|point|punto", "at|ät|klammeraffe|arobase|arrobase|arroba"
DOT = rf"(?:\s*[\[({{<]\s*(?:{DOT_WORD}|\.)\s*[\])}}>]\s*|\s+(?:{DOT_WORD})\s+)"
AT = rf"(?:\s*[\[({{<]\s*(?:{AT_WORD}|@)\s*[\])}}>]\s*|\s+(?:{AT_WORD})\s+)"
# "At" is an everyday word, as are "point" and "punto": bare, they do not make an address together ("at this point in").
PLAIN_AT = r"\s+at\s+(?![A-Za-z0-9-]+\s+(?:point|punto)\s)"
BRACKET_AT = rf"\s*[\[({{<]\s*(?:{AT_WORD}|@)\s*[\])}}>]\s*"
OTHER_AT = rf"\s+(?:{AT_WORD[3:]})\s+"
NAME = r"[A-Za-z0-9-]++"
# Names joined by dots, as far as they go, and what makes an address of them.
DOTTED_NAME = re.compile(rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9_%+-]++(?:(?:\.|{DOT})[A-Za-z0-9_%+-]++)*+", re.I)
AT_DOMAIN = re.compile(
    rf"{PLAIN_AT}{NAME}(?:{DOT}{NAME})++|(?:{BRACKET_AT}|{OTHER_AT}){NAME}(?:(?:\.|{DOT}){NAME})++|@{NAME}(?:{DOT}{NAME})++", re.I
)
SIGN = re.compile(rf"({AT})|({DOT})", re.I)
# Numbers in a row, as numerals or spelled, with plain or disguised signs between them.
SPELLED = rf"(?<!\w)(?:{'|'.join(DIGITS)})(?!\w)"
PLUS = r"(?<!\w)(?:plus|m[aá]s)[\s-]+"
NUMBERS = re.compile(rf"(?:{PLUS})?(?:{SPELLED}|[0-9]++)(?:(?:{DOT}|[\s.()-]*+)(?:{SPELLED}|[0-9]++))+", re.I)
NUMBER_PART = re.compile(rf"(?P<plus>{PLUS})|(?P<spelled>{SPELLED})|(?P<numeral>[0-9]+)|(?P<dot>{DOT})|(?P<gap>[\s.()-]+)", re.I)
# A disguised address has one of these; other texts need no rewriting for it.
HINT = re.compile(rf"\b(?:{DOT_WORD}|{AT_WORD[3:]})\b|[\[({{<]\s*(?:at|@|\.)\s*[\])}}>]", re.I)


def luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> list[Span]:
    """E-mail addresses, found from each ``@`` so that long runs of letters cost nothing."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        name = text[last:at]
        size = len(name) - len(name.rstrip(LOCAL))
        rest = DOMAIN.match(text, at) if size else None
        if rest:
            found.append(("email", at - size, rest.end()))
        last = rest.end() if rest else at + 1
        at = text.find("@", last)
    return found


def base_spans(text: str) -> list[Span]:
    found = emails(text)
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return found


class Rewritten:
    """A text in rewriting, with the source span of every character."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.edits: list[tuple[int, int, str]] = []

    def replace(self, start: int, end: int, new: str) -> None:
        self.edits.append((start, end, new))

    def finish(self) -> tuple[str, list[int], list[int]]:
        """Rewritten text with the source start and end of each character."""
        out, starts, ends, at = [], [], [], 0
        for start, end, new in [*sorted(self.edits), (len(self.text), len(self.text), "")]:
            if start < at:
                continue
            out.append(self.text[at:start] + new)
            starts += [*range(at, start), *[start] * len(new)]
            ends += [*range(at + 1, start + 1), *[end] * len(new)]
            at = end
        return "".join(out), starts, ends


def plain_numbers(work: Rewritten, run: re.Match) -> None:
    """Rewrite spelled digits and disguised dots in a run of numbers.

    Spelled digits join each other and keep a space to numerals. Plain dots
    between them only part groups, unless the run is one IP address.
    """
    parts = [*NUMBER_PART.finditer(run.string, *run.span())]
    kinds = [part.lastgroup for part in parts]
    if "spelled" not in kinds and "dot" not in kinds:
        return
    new, dotted = [], []
    for k, (part, kind) in enumerate(zip(parts, kinds, strict=True)):
        text = part[0]
        if kind == "gap" and "spelled" in kinds[k - 1 : k + 2]:
            text = "" if kinds[k - 1] == kinds[k + 1] else " "
        new.append({"plus": "+", "dot": "."}.get(kind) or (DIGITS[text.lower()] if kind == "spelled" else text))
        dotted.append("." if kind == "gap" and "." in part[0] else new[-1])
    joined = "".join(dotted)
    address = ("ip", 0, len(joined)) in base_spans(joined)
    for part, text in zip(parts, dotted if address else new, strict=True):
        if text != part[0]:
            work.replace(*part.span(), text)


def disguised_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of disguised e-mail addresses; no name is read twice, however long the text."""
    at = 0
    while name := DOTTED_NAME.search(text, at):
        at = name.end()
        if domain := AT_DOMAIN.match(text, at):
            at = domain.end()
            yield name.start(), at


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only rewriting shows; those that touch a plain one are left out."""
    source = "".join(LOOKALIKES.get(c, c) for c in text) if not text.isascii() and LOOKALIKE.search(text) else text
    work = Rewritten(source)
    if HINT.search(source):
        for start, end in disguised_addresses(source):
            for sign in SIGN.finditer(source, start, end):
                work.replace(*sign.span(), "@" if sign[1] else ".")
    for run in NUMBERS.finditer(source):
        plain_numbers(work, run)
    if source is text and not work.edits:
        return []
    new, starts, ends = work.finish()
    found = [(kind, starts[a], ends[b - 1]) for kind, a, b in base_spans(new)]
    return spans.apart_from(found, plain)


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every text of ``documents`` (doc_id, text).

    Returns doc_id, the number of plain e-mail and IP addresses, card and phone
    numbers, a digest of their spans, and all spans, disguised ones too, as
    ``kind:start:end`` in code points. Null and empty texts have none; repeated
    rows are scanned each; other columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(spans.scan_texts(base_spans, disguised_spans, KINDS, 4), SCHEMA)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of the table ``documents``."""
    return personal_data(tables.read(spark, data_dir, "documents"))
