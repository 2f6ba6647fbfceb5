"""Personal data: patterns propose spans, checksums confirm them, context moves their score.

Everything is a built-in Spark expression. A regular expression function returns
what it matched but not where, so the places come from the lengths of the
matches and of the text between them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.llm.tables import read_table, text_of

THRESHOLD = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.3
TOTALS_PER_BLOCK = 500


def digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]+", "")


def is_card(span: Column) -> Column:
    """16 to 19 digits with a valid Luhn check digit."""
    number = digits(span)
    return F.length(number).between(16, 19) & F.call_function("luhn_check", number)


def is_iban(span: Column) -> Column:
    """ISO 13616: with the first four characters last and letters as 10 to 35, the number is 1 modulo 97."""
    code = F.replace(span, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(code, 5, 34), F.substring(code, 1, 4))
    characters = F.regexp_extract_all(moved, F.lit("."), F.lit(0))

    def add(remainder: Column, character: Column) -> Column:
        value = F.ascii(character)
        return F.when(value >= 65, (remainder * 100 + value - 55) % 97).otherwise((remainder * 10 + value - 48) % 97)

    return F.length(code).between(15, 34) & (F.aggregate(characters, F.lit(0), add) == 1)


# Characters of an account number by country, as registered under ISO 13616.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def iban_pattern() -> str:
    """An account number of its country's length, or else of any length.

    Without the length, a short word in capitals after the number would count as its last group.
    """
    known = "|".join(
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        + (rf" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else "") for length, countries in IBAN_LENGTHS.items())
    other = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"(?<![A-Za-z0-9])(?:(?:{known})|{other})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Detector:
    """One kind of personal data.

    `hint` is text without which the pattern can't match. Patterns use possessive
    repeats, which match the same spans but never backtrack through long runs.
    A confirmed span counts if its score reaches the threshold; one of the
    context words shortly before it, or before the list it stands in, adds to
    the score.
    """

    kind: str
    hint: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


LOCAL = "A-Za-z0-9._%+-"
DETECTORS = (
    # A match starts where a run of its characters starts, or where the last match ended (\G).
    Detector("email", "@", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             lambda span: F.lit(True), 0.9, "mail|contact|write"),
    Detector("ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
             lambda span: span.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"),
             0.6, "ip|host|server|address"),
    Detector("card", "", r"[0-9](?:[ -]?[0-9])++", is_card, 0.7, "card|visa|credit|karte|carte|tarjeta"),
    Detector("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", lambda span: F.length(digits(span)).between(8, 15),
             0.6, "phone|call|tel|mobil|fax"),
    Detector("iban", "", iban_pattern(), is_iban, 0.8, "iban|account|konto|compte|cuenta"),
    # Without a country code a number is only taken for a phone number near a word that says so.
    Detector("local_phone", "0", r"(?<![0-9A-Za-z+.-])\(?0[0-9]{2,4}\)?[ /-][0-9][0-9 -]{4,9}[0-9](?![0-9])",
             lambda span: F.length(digits(span)).between(8, 12), 0.3, "phone|call|tel|mobil|fax"),
)
KINDS = tuple(d.kind for d in DETECTORS)


def running_totals(numbers: Column, add: Callable[[Column, Column], Column] = lambda a, b: a + b) -> Column:
    """Sums up to each element of a non-empty array; another `add` gives other totals, such as the largest so far.

    Appending copies an array, so totals are built in blocks: first within each
    block, then over the blocks, which stays quick for very many elements.
    """
    def totals(array: Column) -> Column:
        return F.aggregate(array, F.array().cast("array<int>"), lambda sums, x: F.concat(
            sums, F.array(add(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)), x))))

    starts = F.sequence(F.lit(1), F.size(numbers), F.lit(TOTALS_PER_BLOCK))
    blocks = F.transform(starts, lambda at: totals(F.slice(numbers, at, TOTALS_PER_BLOCK)))
    ends = totals(F.transform(blocks, lambda block: F.element_at(block, -1)))
    shifted = F.zip_with(blocks, F.concat(F.array(F.lit(0)), ends), lambda block, before: F.transform(
        F.coalesce(block, F.array().cast("array<int>")), lambda x: add(x, before)))
    return F.flatten(shifted)


def _with_spans(table: DataFrame, detector: Detector) -> DataFrame:
    """Adds a column named after the kind: its spans as (kind, start, end, score), in order."""
    kind, text = detector.kind, F.col("text")
    matches, gaps, ends = F.col("matches"), F.col("gaps"), F.col("ends")
    may_match = F.contains(text, F.lit(detector.hint)) if detector.hint else F.lit(True)
    table = table.withColumn("matches", F.when(
        may_match, F.regexp_extract_all(text, F.lit(detector.pattern), F.lit(0))))
    found = F.size("matches") > 0
    table = table.withColumn("gaps", F.when(found, F.split(text, detector.pattern, -1)))
    table = table.withColumn("ends", F.when(found, running_totals(
        F.transform(matches, lambda m, i: F.length(m) + F.length(gaps[i])))))

    def span(match: Column, i: Column) -> Column:
        # Earlier matches don't count as context, so one word can introduce a whole list. Every gap that
        # matters has a character at least, so this many gaps hold enough of them.
        near = F.slice(gaps, F.greatest(i + 2 - CONTEXT_CHARACTERS, F.lit(1)), F.least(i + 1, F.lit(CONTEXT_CHARACTERS)))
        before = F.lower(F.substring(F.array_join(near, ""), -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS))
        score = F.lit(detector.score) + F.when(before.rlike(detector.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            F.lit(kind).alias("kind"), (ends[i] - F.length(match)).alias("start"), ends[i].alias("end"),
            F.when(detector.confirm(match), score).otherwise(0.0).alias("score"))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    spans = F.filter(F.transform(matches, span), lambda s: s["score"] >= THRESHOLD)
    return table.withColumn(kind, F.when(found, spans).otherwise(none)).drop("matches", "gaps", "ends")


def find_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Every input row as (document, text, email, ip, card, phone, iban, local_phone).

    `document` is a struct of the original columns, so no names can clash; `text`
    has NULL as empty text. Each kind has an array of spans (kind, start, end,
    score) counted in code points, `end` exclusive, in order. Spans of one kind
    never overlap, those of different kinds may. Repeated rows give repeated
    results and an empty table an empty one.
    """
    table = documents.select(F.struct("*").alias("document"), text_of(text_column).alias("text"))
    for detector in DETECTORS:
        table = _with_spans(table, detector)
    return table


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def redact(text: Column, spans: Column) -> Column:
    """The text with each stretch of personal data replaced by its kind, like <EMAIL>.

    Overlapping spans become one stretch with the kind of the first. The text is
    cut in two steps, into blocks and then inside each block, because finding a
    place in a text takes time in proportion to what lies before it.
    """
    def replaced(ordered: Column) -> Column:
        return once(running_totals(F.transform(ordered, lambda s: s["end"]), F.greatest), lambda ends: F.concat(
            F.array_join(F.flatten(once(marks(ordered, ends), blocks)), ""),
            F.substring(text, F.element_at(ends, -1) + 1, F.length(text))))

    def marks(ordered: Column, ends: Column) -> Column:
        # `rest` is where the stretch before this span ends; a span that starts earlier belongs to it.
        return F.transform(ordered, lambda s, i: F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"), F.when(i > 0, ends[i - 1]).otherwise(0).alias("rest")))

    def blocks(found: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(found))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(found), size), lambda at: once(
            F.slice(found, at, size), lambda block: once(
                F.substring(text, block[0]["rest"] + 1, F.element_at(block, -1)["start"] - block[0]["rest"]),
                lambda part: F.transform(block, lambda s: F.when(s["start"] >= s["rest"], F.concat(
                    F.substring(part, s["rest"] - block[0]["rest"] + 1, s["start"] - s["rest"]),
                    F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise("")))))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return F.when(F.size(spans) > 0, once(ordered, replaced)).otherwise(text)


def listed(*kinds: str) -> Column:
    """Spans as kind:start:end, joined by commas, kind by kind."""
    spans = F.concat(*kinds) if len(kinds) > 1 else F.col(kinds[0])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document of the whole documents table."""
    base = ("email", "ip", "card", "phone")
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "document.doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(*base), 256).alias("base_sha256"), listed(*KINDS).alias("spans"))
