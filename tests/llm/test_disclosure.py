import hashlib
import re

from odd_rows import documents

from tidemark.llm import disclosure

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, match):
    digits = [int(c) for c in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "") if holds(k, m[0])]


def check(rows, texts):
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        assert [s for s in r.spans.split(",") if s and not s.startswith("term:")] == spans
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in spans) for k in PLAIN]


def test_values_in_the_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = disclosure.personal_data_job(spark, sf001).collect()
    assert len(rows) == len(texts)
    check(rows, texts)


def test_odd_rows(spark):
    # Made-up addresses and numbers, with matches that touch, overlap or fail their checks.
    texts = {
        1: None, 2: "", 3: "a@b.c_d@e.f x@y x@y.z. 😀é q.w@e-r.t.y@u.i", 4: "1.2.3.4.5.6.7.8 256.1.1.1 000.01.0255.9 1.1.1.0000256",
        5: "4111 1111 1111 1111, 4111-1111-1111-1112 4111  1111", 6: "+1 (555) 010-9999 +12 +1--------1 ++44 20 7946 0958)",
        7: "1" * 2000, 8: "a" * 2000, 9: "1.1.1.1 " * 4000, 10: "a@b.c," * 4000, 11: "+1" * 20_000, 12: "1 " * 60_000,
    }
    docs = documents(spark, list(texts.items()))
    rows = disclosure.personal_spans(docs).collect()
    assert len(rows) == len(texts)
    check(rows, texts)
    long = disclosure.personal_spans(documents(spark, [(1, "1" * 500_000), (2, "a" * 500_000), (3, "a.1-" * 100_000)])).collect()
    assert [r.spans for r in long] == ["", "", ""]
    assert disclosure.personal_spans(docs.limit(0)).count() == 0
    again = disclosure.personal_spans(documents(spark, [(5, texts[5]), (5, texts[5]), (None, texts[5])])).collect()
    assert [r.n_card for r in again] == [1, 1, 1]


def test_terms_that_give_a_value_away(spark):
    # Made-up people: only texts with this address mention the nickname, until one does without it.
    rows = [(i, f"Write to Zorbo at zed@mail.example about item {i}") for i in range(40)]
    rows += [(100 + i, f"Nothing to write about item {i} at all") for i in range(200)] + [(999, "Where is zorbo now?")]
    docs = documents(spark, rows)
    telling = disclosure.telling_terms(docs)
    assert [r.term for r in telling.collect()] == ["zorbo"]
    spans = {r.doc_id: r.spans for r in disclosure.personal_spans(docs, telling).collect()}
    assert spans[999] == "term:9:14" and spans[0] == "email:18:34,term:9:14" and spans[100] == ""
    clean = disclosure.sanitised(docs, telling)
    text = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == docs.columns and text[999] == "Where is [word] now?" and text[100] == rows[40][1]
    assert text[0] == "Write to [word] at [email] about item 0"


def test_terms_far_from_the_value_count(spark):
    # Made-up people: the nickname stands sentences away from the address, or in a text without spaces.
    far = "This sentence only keeps the two of them well apart from each other. " * 3
    rows = [(i, f"Zorbo wrote item {i}. {far}Answers go to zed@mail.example") for i in range(20)]
    rows += [(100 + i, f"佐藤太郎。{'この文は長いだけです、' * 9}+1 555 010 9999") for i in range(20)]
    rows += [(200 + i, f"Someone wrote item {i}. {far}Answers go nowhere, この文は長いだけです") for i in range(200)]
    assert {(r.term, r.kind, r.share) for r in disclosure.telling_terms(documents(spark, rows)).collect()} == {("zorbo", "email", 1.0), ("佐藤太郎", "phone", 1.0)}
