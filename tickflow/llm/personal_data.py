"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.shared import read_documents

# Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban")

_EMAIL_NAME_END = re.compile(r"[A-Za-z0-9._%+-]")
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that fails at the first digit of a run fails at the others too, so runs are tried once.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}")
_IN_WORD = re.compile(r"[A-Za-z0-9]")
# Characters of an account number by country; other countries' numbers may have 15 to 34.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_DIGIT = re.compile(r"[0-9]")

# How sure a confirmed pattern is by itself, and words nearby that make it surer.
_BASE_SCORE = {"email": 0.9, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.9}
_CONTEXT = {
    "email": re.compile(r"e-?mail|contact|write|@", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|login)\b", re.I),
    "card": re.compile(r"card|visa|credit|payment|karte|tarjeta|carte", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax|telefon", re.I),
    "iban": re.compile(r"iban|bank|account|konto|cuenta|compte", re.I),
}
_AGAINST = re.compile(r"\b(?:example|version|order|invoice|part|isbn|test)\b", re.I)
CONTEXT_CHARS = 40


def luhn(digits: str) -> bool:
    """The check sum of payment cards: every second digit from the right counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def mod97(code: str) -> bool:
    """The check sum of bank account numbers: country and check digits moved last, letters from A = 10."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, which end where their country's length says.

    Capitals and digits may follow after a blank, as in "... 00 BIC ...", so the
    pattern alone can't tell where a number ends. For a country without a known
    length it is the last end of a word at which the check sum is right.
    """
    done = 0
    while match := _IBAN.search(text, done):
        start = match.start()
        done = start + 4
        length, size, ends = _IBAN_LENGTHS.get(match[0][:2]), 0, []
        for end, letter in enumerate(match[0], start + 1):
            size += letter != " "
            if letter != " " and size >= 15 and length in (None, size) and not _IN_WORD.match(text, end):
                ends.append(end)
        for end in reversed(ends):
            if mod97(text[start:end].replace(" ", "")):
                yield start, end
                done = end
                break


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from the @ signs, so that long runs of letters are never scanned twice."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _EMAIL_NAME_END.match(text, start - 1):
            start -= 1
        match = _EMAIL_DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done
        else:
            done = at + 1
        at = text.find("@", done)


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Personal data of a text as (kind, start, end, score), by start and kind.

    Offsets count code points, ``end`` is exclusive. A pattern's matches do not
    overlap; a match that its check rejects is dropped without looking for
    another one inside it (account numbers excepted). Null and empty texts hold
    none. Context moves the score between 0 and 1; it never removes a confirmed
    span.
    """
    if not text:
        return []
    spans = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        spans += [
            ("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) <= 255 for p in (g.lstrip("0") for g in m.groups()))
        ]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
        spans += [("iban", *span) for span in _accounts(text)]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [(kind, start, end, _score(text, kind, start, end)) for kind, start, end in spans]


def _score(text: str, kind: str, start: int, end: int) -> float:
    around = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
    score = _BASE_SCORE[kind]
    if _CONTEXT[kind].search(around):
        score += (1 - score) / 2
    if _AGAINST.search(around):
        score /= 2
    return score


SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
_ARROW_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row with the ``spans`` of personal data in its whole text.

    Null and empty texts have none. Repeated rows each give a row, other
    columns are ignored, and an empty table gives an empty result.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [dict(zip(("kind", "start", "end", "score"), span, strict=True)) for span in find_spans(text.as_py())]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _ARROW_SPANS)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, spans {SPANS_TYPE}")
    return found.withColumnRenamed("id", id_col)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and scores of personal data in every document; one score for each span."""
    found = personal_data(read_documents(spark, data_dir))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "iban")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
        count("iban").alias("n_iban"),
    )
