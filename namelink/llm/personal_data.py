"""Personal data in texts, plain or disguised, with its place in the original text.

Plain e-mail addresses, IP addresses, card and phone numbers are found by pattern.  A
second pass rewrites disguises: look-alike letters, digits of other scripts, spelled
digits, "at" and "dot".  What is found there only is mapped back to the characters it
came from.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.top_level_domains import TOP_LEVEL_DOMAINS
from namelink.llm.word_blocks import cut

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins; saying so keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, and the Latin letters.
LOOKALIKES = str.maketrans("АВЕКМНОРСТХаеіјорсухԁѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeijopcyxdsABEZHIKMNOPTYXo")
# Full-width forms of the printable ASCII characters, and Arabic and Persian digits.
LOOKALIKES |= {0xFEE0 + c: c for c in range(0x21, 0x7F)} | {start + d: 48 + d for start in (0x660, 0x6F0) for d in range(10)}
DIGIT_NAMES = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789"))
DIGIT = "|".join(DIGIT_NAMES)
# Endings that make an unbracketed "at ... dot ..." an address and not prose.
DOMAINS = "|".join(TOP_LEVEL_DOMAINS)
# Words that make "at ... dot" prose: no host is called so.
NO_HOST = "the|a|an|this|that|these|those|each|every|one|some|any|which|my|your|his|her|its|our|their"
DISGUISES = re.compile(
    rf"(?P<at>\s*[\[({{<]\s*at\s*[\])}}>]\s*|(?<=[a-z0-9])\s+at\s+(?!(?:{NO_HOST})\s+dot\s)(?=[a-z0-9-]+(?:\s+dot\s+[a-z0-9-]+)*\s+dot\s+(?:{DOMAINS})\b))"
    rf"|(?P<dot>\s*[\[({{<]\s*dot\s*[\])}}>]\s*|(?<=[a-z0-9])\s+dot\s+(?=[a-z0-9]))"
    rf"|(?P<digits>\b(?:{DIGIT})(?:[\s,-]+(?:{DIGIT}))*\b)",
    re.IGNORECASE,
)
# White space of all scripts, as the second pass knows it; the first one's engine has only ASCII.
SPACE = r"\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}"
# Found in any text that the second pass could change.
SUSPECT = rf"(?i)[\[({{<][{SPACE}]*(?:at|dot)[{SPACE}]*[\])}}>]|[{SPACE}]dot[{SPACE}]|\b(?:{DIGIT})[{SPACE},().-]+(?:{DIGIT}|[0-9])|[0-9][{SPACE},().-]+(?:{DIGIT})\b|[" + "".join(map(chr, LOOKALIKES)).replace("\\", "").replace("]", "").replace("-", "") + "]"


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of ``EMAIL``, found from the @ signs."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            found.append(match.span())
            end = match.end()
        at = text.find("@", max(at + 1, end))
    return found


def luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of plain identifiers, by kind and place."""
    found = [(0, *span) for span in emails(text)]
    for m in IP.finditer(text):
        if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(digits_of(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def undisguise(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text with disguises resolved, and the rewritten stretches as (new start, new end, old start, old end)."""
    text = text.translate(LOOKALIKES)
    parts, edits, last, size = [], [], 0, 0
    for m in DISGUISES.finditer(text):
        if m.lastgroup == "digits":
            names = [(m.start() + n.start(), m.start() + n.end(), DIGIT_NAMES[n[0].lower()]) for n in re.finditer(DIGIT, m[0], re.IGNORECASE)]
        else:
            names = [(*m.span(), "@" if m.lastgroup == "at" else ".")]
        for k, (start, end, new) in enumerate(names):
            if not k:
                parts.append(text[last:start])
                size += start - last
            parts.append(new)
            edits.append((size, size + 1, start, end))
            size += 1
            last = end
    parts.append(text[last:])
    return "".join(parts), edits


def hidden_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Disguised identifiers at their place in ``text``, leaving out what overlaps a plain one of its kind.

    An address that reaches beyond the plain ones it overlaps is reported as well.
    """
    clear, edits = undisguise(text)
    begins = [e[0] for e in edits]

    def back(position: int, end: bool) -> int:
        i = bisect_right(begins, position) - 1
        if i < 0:
            return position + end
        new_start, new_end, old_start, old_end = edits[i]
        if position < new_end:
            return old_end if end else old_start
        return old_end + position - new_end + end

    found = []
    for kind, start, end in plain_spans(clear):
        a, b = back(start, False), back(end - 1, True)
        over = [(x, y) for k, x, y in plain if k == kind and a < y and x < b]
        if not over or KINDS[kind] == "email" and not any(x <= a and b <= y for x, y in over):
            found.append((kind, a, b))
    return found


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and spans per document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_hidden``.

    Counts and ``base_sha256`` cover plain identifiers; ``spans`` lists all as
    ``kind:start:end``, in code points, end exclusive; ``n_hidden`` counts the disguised
    ones among them.  Null and empty texts have none.
    """
    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS), ("base_sha256", pa.string()), ("spans", pa.string()), ("n_hidden", pa.int64())])

    def run(batches):
        for batch in cut(batches):
            texts = pc.fill_null(batch.column("text"), "")
            may_be_plain = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
            suspect = pc.match_substring_regex(texts, SUSPECT).to_pylist()
            rows = []
            for doc_id, text, look, doubt in zip(batch.column("doc_id").to_pylist(), texts, may_be_plain, suspect):
                text = text.as_py() if look or doubt else ""
                plain = plain_spans(text) if look else []
                hidden = hidden_spans(text, plain) if doubt else []
                counts = [sum(s[0] == k for s in plain) for k in range(len(KINDS))]
                rows.append((doc_id, *counts, hashlib.sha256(written(plain).encode()).hexdigest(), written(sorted(plain + hidden)), len(hidden)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    columns = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string, n_hidden bigint"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, columns)


def document_personal_data(spark, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
