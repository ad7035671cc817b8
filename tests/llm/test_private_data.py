"""What patterns may name, and known formats against Python's own expressions over the given documents."""

import os
import re

from cashflux.llm import private_data

DOCS = "doc_id long, text string"
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(re.sub(r"\D", "", v)) <= 19 and luhn(re.sub(r"\D", "", v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub(r"\D", "", v)) <= 15),
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_known_formats_over_given_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = 0
    for row in private_data.with_base_spans(docs.select("text")).collect():
        text = row.text or ""
        want = sorted((m.start(), i, kind, m.end()) for i, (kind, (form, valid)) in enumerate(PLAIN.items()) for m in re.finditer(form, text) if valid(m[0]))
        assert [(s.start, s.place, s.kind, s.end) for s in row._base] == want
        found += len(want)
    assert found > 50


def test_patterns_name_only_what_fits_their_kind(spark):
    # Made-up people, numbers and addresses.
    rows = [(i, f"please call me at +1 (202) 555-01{i:02d}") for i in range(6)] + [(10 + i, f"or write me under ana{i}@example.org") for i in range(6)]
    said = {20: "please call me at 7pm today", 21: "please call me at 202 555-0199", 22: "or write me under 3rd street", 23: "or write me under ana42 then", 24: "please call me at room12"}
    clean = {r.doc_id: r.text for r in private_data.redacted(spark.createDataFrame(rows + list(said.items()), DOCS)).collect()}
    assert [clean[i] for i in (20, 22, 24)] == [said[i] for i in (20, 22, 24)]
    assert clean[21] == "please call me at [phone]" and clean[23] == "or write me under [email] then"
