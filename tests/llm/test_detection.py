"""Personal data, secrets and licenses against plain regular expressions. All matches are made up for the tests."""

from __future__ import annotations

import random
import re
from dataclasses import replace

from pyspark.sql import functions as F

from cadenza.llm.licenses import TEMPLATES, aligned, find_licenses, with_licenses
from cadenza.llm.pii import KINDS, find_personal_data, luhn, with_personal_data
from cadenza.llm.secrets import RULES, open_ledger, scan_versions

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _size(text: str) -> int:
    return len(re.sub("[^0-9]", "", text))


def _plain(text: str) -> list[tuple[str, int, int]]:
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= _size(m[0]) <= 19 and luhn(m[0])]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= _size(m[0]) <= 15]
    return [(KINDS[k], s, e) for s, k, e in sorted(found)]


def test_personal_data_equals_regular_expressions_on_random_texts():
    draw = random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choices("0123456789011..@@a-+ (%_é", k=draw.randint(0, 60)))
        assert [s for s in find_personal_data(text) if s[0] in KINDS[:4]] == _plain(text), text


def test_personal_data_of_cues_and_logins():
    text = "see ftp://anna:pw@host.example/x and Account no. 1234-5678-90, recount 12345678"
    assert [(k, text[s:e]) for k, s, e in find_personal_data(text) if k in KINDS[4:]] == [
        ("address", "ftp://anna:pw@host.example"), ("account", "1234-5678-90")]
    # Identifiers made up for the test.
    for cue in ("Tax ID: ", "Customer ID: ", "customer Id ", "IBAN ", "É Account Number: ", "Acct No. "):
        assert [(k, s) for k, s, _ in find_personal_data(cue + "12-3456789")] == [("account", len(cue))], cue


def test_personal_data_keeps_rows_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, "é a@b.co", "x"), (3, "é a@b.co", "x"), (None, "1" * 50_000, "y")],
                                 "doc_id long, text string, kind string")
    got = sorted((str(r.doc_id), [tuple(s) for s in r.spans]) for r in with_personal_data(rows).collect())
    assert got == [("1", []), ("2", []), ("3", [("email", 2, 8)]), ("3", [("email", 2, 8)]), ("None", [])]
    assert with_personal_data(rows.limit(0)).count() == 0


def test_secrets_are_scanned_once_and_found_on_all_paths(spark, tmp_path):
    texts = ["Token = 'abcdefg' é", "secret: token: abcdefgh", "é " + "a1" * 12, "AKIA" + "B" * 16 + " and deadbeef", None, "", "key" * 9000]
    ledger = str(tmp_path / "ledger")
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts + texts[:1])] + [(None, texts[0], 0)], "path long, text string, blob long")
    got = {r.path: [tuple(s) for s in r.spans] for r in scan_versions(docs, ledger, ["path"]).collect()}
    assert got == {0: [("assign", 0, 16)], 1: [], 2: [("hex", 2, 26)], 3: [("access", 0, 20)], 4: [], 5: [], 6: [], 7: [("assign", 0, 16)],
                   None: [("assign", 0, 16)]}
    scanned = open_ledger(spark, ledger).count()
    assert scanned == 6
    more = docs.unionByName(spark.createDataFrame([(9, "passwd=longenough", 0)], docs.schema))
    assert {r.path: len(r.spans) for r in scan_versions(more, ledger, ["path"]).collect()}[9] == 1
    assert open_ledger(spark, ledger).count() == scanned + 1
    assert scan_versions(docs.limit(0), ledger, ["path"], rules=RULES[:1]).count() == 0


def test_license_alignment_and_coverage(spark):
    assert aligned(list("abxcd"), list("abcd")) == [(0, 0), (1, 1), (3, 2), (4, 3)]
    assert aligned(list("aab"), []) == []
    for name, wording in TEMPLATES.items():
        text = f"Ünrelated words. {wording} More words. {wording}"
        found = find_licenses(text, TEMPLATES, 0.8)
        assert [n for n, *_ in found] == [name, name] and found[0][3] == 1.0
        assert text[found[0][1]:found[0][2]] in wording
    assert find_licenses("a driving licence is not a notice", TEMPLATES, 0.8) == []
    # Usual notices, with a holder and wording of their own.
    for name in ("MIT-text", "BSD-3-Clause-text", "GPL-3.0-header", "GPL-3.0-or-later", "BSD-grant"):
        text = "int x; /* (c) 2020 A. Person\n * " + TEMPLATES[name].replace("copyright holder", "Example Project").replace("\n", "\n * ") + " */ int y;"
        assert [n for n, *_ in find_licenses(text, TEMPLATES, 0.8)] == [name]
    rows = spark.createDataFrame([(1, None), (2, "Released under the MIT License."), (2, "Released under the MIT License.")], "doc_id long, text string")
    assert sorted(r.n for r in with_licenses(rows).select(F.size("notices").alias("n")).collect()) == [0, 1, 1]


def test_address_parts_with_any_number_of_zeros():
    # Longer than the numbers that Python converts from text.
    zeros = "0" * 5000
    assert find_personal_data(f"{zeros}1.2.3.4")[0] == ("ip", 0, 5007)
    assert [s for s in find_personal_data(f"1.{zeros}.3.{zeros}256") if s[0] == "ip"] == []


def test_ledger_reports_only_the_current_version_of_a_rule(spark, tmp_path):
    # Secrets made up for the test.
    docs = spark.createDataFrame([(1, "token=abcd5678"), (2, "token=abcd567890 " + "0a" * 12)], "path long, text string")
    ledger = str(tmp_path / "ledger")

    def found(rules):
        return {r.path: [tuple(s) for s in r.spans] for r in scan_versions(docs, ledger, ["path"], rules=rules).collect()}

    every = {1: [("assign", 0, 14)], 2: [("assign", 0, 16), ("hex", 17, 41)]}
    assert found(RULES) == every
    stricter = (replace(RULES[0], least=10, version=2), *RULES[1:])
    assert found(stricter) == {1: [], 2: every[2]}
    assert found(RULES) == every
