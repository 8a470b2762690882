"""The filter audit against a plain simulation of every order."""

from __future__ import annotations

import re
from itertools import permutations

from pitwall.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int"


def simulated(rows, labels):
    """rows: (doc_id, text, part). Apply the filters one by one in every order."""
    first = {}
    for i, text, _ in sorted(rows):
        first.setdefault(text or "", i)
    fails = {}
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {letter for letter, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < i}.items() if bad}
    out = {}
    for part in {p or "" for _, _, p in rows}:
        ids = [i for i, _, p in rows if (p or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in fails[i]}
                left -= gone
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in fails[i] for i in ids) - len(gone), sum(fails[i] == {f} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for key in [k for k in out if k[0] == part]:
            out[key].append(shapley[key[1][key[2] - 1]])
    return out


def test_audit_equals_a_simulation(spark, docs, texts):
    # Made-up texts that pass all filters but some: long, varied, few capitals.
    varied = " ".join(f"v{i}" for i in range(300))
    more = {200: varied, 201: varied, 202: varied + " #", 203: varied.upper(), 204: varied + " & " + varied}
    rows = [(r.doc_id, r.text, r.source) for r in docs.select("doc_id", "text", "source").collect()]
    rows += [(i, t, "s0" if i % 2 else None) for i, t in more.items()]
    labels = {i: (i % 2, i % 3 == 0) for i, _, _ in rows if i % 5}
    labelled = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(5, None, None), (9999, 1, 1)], LABELS)
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    extra = table.selectExpr("*", "1 AS failed", "'x' AS part", "2 AS n", "3 AS words", "4 AS id")
    found = filter_audit.audit(filter_audit.text_failures(extra, labelled), "ABCDE")
    got = {(r.part, r.filter_order, r.step): [r[c] for c in filter_audit.COUNTS] for r in found.collect()}
    assert got == simulated(rows, labels)


def test_an_empty_table_gives_no_rows(spark, no_docs):
    labels = spark.createDataFrame([], LABELS)
    assert filter_audit.audit(filter_audit.text_failures(no_docs, labels), "ABCDE").count() == 0


def test_large_counts_do_not_run_over(spark):
    n = 1 << 40
    rows = spark.createDataFrame([("p", 0b11, True, False, n), ("p", 0b01, False, False, n), ("p", 0, False, True, 5)],
                                 "part string, failed int, good boolean, toxic boolean, n long")
    found = {(r.filter_order, r.step): (r.kept, r.removed, r.good_lost) for r in filter_audit.audit(rows, "AB").collect()}
    assert found == {("AB", 1): (5, 2 * n, n), ("AB", 2): (5, 0, 0), ("BA", 1): (n + 5, n, n), ("BA", 2): (5, n, 0)}
