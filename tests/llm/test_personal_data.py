"""Personal data: the plain patterns, discovery by context, and redaction."""

from __future__ import annotations

import hashlib
import random
import re

from weblex.llm.personal_data import personal_data, redacted, summary

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def expected(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_spans_by_rule_are_those_of_the_plain_patterns(spark):
    # Identifiers made up for the test.
    rng = random.Random(4)
    bits = ["a@b.c", "x.y%+@a-b.co.uk", "@", ".", "_", "é", "🙂", " ", " ", "\n", "+1 (555) 010-9999", "+49", "12345678", "4111 1111 1111 1111",
            "4111-1111-1111-1112", "1.2.3.4", "256.1.1.1", "0001.02.3.255", "7", "-", "(", "word"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [None, "", "a" * 60_000, "1" * 60_000, "1 " * 30_000, "a." * 30_000 + "@x.y", "+" + "1-" * 30_000, "1.2.3.4 " * 500]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, base string").repartition(4)
    for r in summary(personal_data(docs)).collect():
        want = expected(texts[r.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), texts[r.doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == x for x, _, _ in want) for k in PLAIN]
        assert set(joined.split(",")) <= set(r.spans.split(","))


def contexts():
    """Made-up texts: numbers after 'call me' are phones, those after 'order no' are not."""
    rows = [f"Please call me +1 555 010 {1000 + i} soon" for i in range(30)]
    rows += [f"You can call me 555-010-{2000 + i} today" for i in range(4)]
    rows += [f"The order no 555-010-{3000 + i} is late" for i in range(30)] + ["And of the 555-010-7777 there"]
    return list(enumerate(rows + ["nothing here"] * 20))


def test_context_finds_numbers_in_other_forms(spark):
    docs = spark.createDataFrame(contexts(), "doc_id long, text string")
    got = {r.doc_id: r for r in summary(personal_data(docs)).collect()}
    assert all(got[i].spans == "phone:16:28" and got[i].n_phone == 0 for i in range(30, 34))
    assert all(got[i].spans == "" for i in range(34, len(got)))


def test_discoveries_lead_to_further_ones(spark):
    # Made-up numbers: only those after 'call me' are found by rule, and each group of others links two contexts.
    first, second, third = ([f"555-010-{k + i}" for i in range(n)] for k, n in ((2000, 8), (3000, 6), (4000, 2)))
    texts = [f"Please call me +1 555 010 {1000 + i} soon" for i in range(30)] + [f"Please call me {x} soon" for x in first]
    texts += [f"Please ring me {x} soon" for x in first + second] + [f"Please page us {x} soon" for x in second + third]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in summary(personal_data(docs)).collect()}
    assert all(got[i] == "phone:15:27" for i in range(30, len(texts)))


def test_redaction(spark):
    rows = [(1, "Mail a@b.co, or 1.2.3.4!", "x"), (2, None, "x"), (3, "🙂 é +1 (555) 010-9999.", None), (4, "4111 1111 1111 1111", "x"), (5, "plain", "x"),
            (6, "+4111111111111111 x", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string")
    out = redacted(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {
        1: "Mail <email>, or <ip>!", 2: None, 3: "🙂 é <phone>.", 4: "<card>", 5: "plain", 6: "+<card> x"}
    assert redacted(docs.where("false")).count() == 0
