"""Personal data against Python's regular expressions and plain checksum loops."""

import random
import random
import re
import time

from pyspark.sql import functions as F

from seawake.llm.pii import KINDS, find_personal_data, listed, redact, running_totals


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def count(span):
    return sum(c.isdigit() for c in span)


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9](?:[\x20-]?[0-9])+",
             lambda s: 16 <= count(s) <= 19 and luhn(re.sub("[ -]", "", s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= count(s) <= 15),
}

# Everything below is made up for the test; no number or address belongs to anyone.
TEXTS = [
    None, "", "no data here", "Ünï a.b+c@mail-1.example.com, x@y, a@b.com_x@y.z a@b@c.de 🙂 q@q.q",
    "1.2.3.4 999.1.1.1 1.2.3.4.5.6.7.8 000255.0.0.1 256.1.1.1",
    "4111 1111 1111 1111, 4111111111111112 4111-1111-1111-1111 1 2", "4" * 30_000, "a" * 30_000 + "@", "+" * 500,
    "call +1 (202) 555-0143 or +49 30 5550 1234567890, +1 555 12x", "+1 555 123 4567@x.example.org",
    " ".join(f"u{i}@e.org" for i in range(1300)),
]


def made_up(n):
    rng = random.Random(4)
    return ["".join(rng.choices("01459.@+- ()ab\n", k=rng.randrange(90))) for _ in range(n)]


def base_spans(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in BASE.items()
            for m in re.finditer(pattern, text or "") if valid(m.group())]


def test_base_spans_match_python(spark):
    texts = TEXTS + made_up(3000)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("email", F.lit(1))
    found = find_personal_data(table).select("document.doc_id", listed(*BASE).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in found} == {i: ",".join(base_spans(t)) for i, t in enumerate(texts)}
    assert find_personal_data(table.limit(0)).count() == 0


def test_checksums_and_context(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB82 WEST 1234 5698 7654 33.", "Tel. 030 555 12345", "No. 030 555 12345"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(table).select("document.doc_id", listed("iban", "local_phone").alias("spans")).collect()
    assert {r.doc_id: r.spans for r in found} == {0: "iban:5:32", 1: "", 2: "local_phone:5:18", 3: ""}


def test_account_numbers_before_words_in_capitals(spark):
    # Published sample numbers, not real accounts.
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034",
               "PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]
    texts = [f"{number}{after}" for number in numbers for after in (" BIC", " BANK AG", " 12", ".", f" {numbers[0]}")]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.text: r.iban for r in find_personal_data(table).select("text", "iban").collect()}
    for text in texts:
        number = next(n for n in numbers if text.startswith(n))
        assert [text[s.start:s.end] for s in found[text]] == [number] + [numbers[0]] * text[len(number):].count("ES91"), text


def test_lists_of_local_numbers(spark):
    # Made-up numbers.
    numbers = [f"030 76543{i}" for i in range(10, 22)]
    texts = ["Tel. " + ", ".join(numbers), "No. " + ", ".join(numbers), "Tel. 030 1234567" + " and so on" * 9 + " 030 7654321"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(table).select("document.doc_id", "text", "local_phone").collect()
    spans = {r.doc_id: [r.text[s.start:s.end] for s in r.local_phone] for r in found}
    assert spans == {0: numbers, 1: [], 2: ["030 1234567"]}


def test_redaction(spark):
    texts = {"Mail é a@b.org, now": "Mail é <EMAIL>, now", "+1 555 123 4567@x.example.org!": "<PHONE>!", "clean": "clean"}
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = find_personal_data(table).select("document.text", redact(F.col("text"), F.concat(*KINDS)).alias("clean"))
    assert {r.text: r.clean for r in found.collect()} == texts


def test_redaction_of_many_and_overlapping_spans(spark):
    """Against a plain loop, and quick for a text with very many matches."""
    rng = random.Random(4)
    text = "".join(rng.choice("ab é🙂") for _ in range(3000))
    starts = [(rng.randrange(2900), rng.randrange(1, 60), rng.choice("xyz")) for _ in range(90)]
    expected, end = "", 0
    for start, size, kind in sorted(starts):
        if start >= end:
            expected += text[end:start] + f"<{kind.upper()}>"
        end = max(end, start + size)
    table = spark.createDataFrame(
        [(text, [(k, a, a + n) for a, n, k in starts])], "text string, spans array<struct<kind:string,start:int,end:int>>")
    assert table.select(redact(F.col("text"), F.col("spans"))).first()[0] == expected + text[end:]

    # Made-up addresses.
    many = spark.createDataFrame([(" ".join(f"user{i}@example{i}.org" for i in range(20_000)),)], "text string")
    began = time.time()
    found = find_personal_data(many).select(redact(F.col("text"), F.concat(*KINDS))).first()[0]
    assert found == " ".join(["<EMAIL>"] * 20_000) and time.time() - began < 60


def test_running_totals(spark):
    row = spark.range(1).select(running_totals(F.sequence(F.lit(1), F.lit(1234))).alias("sums")).first()
    assert row.sums == [i * (i + 1) // 2 for i in range(1, 1235)]
