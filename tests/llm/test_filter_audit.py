"""Filter interactions, against applying the filters one after another."""

import re
from itertools import permutations

from eventlake.llm import filter_audit as A


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


def apply_in_order(docs, labels):
    """Removes documents filter by filter, for every order."""
    docs = [(i, lang or "", text or "") for i, lang, text in docs]
    failing = [(i, lang, {f for f, bad in fails(t).items() if bad} | ({"E"} if any(j < i and t == u for j, _, u in docs) else set()))
               for i, lang, t in docs]
    out = {}
    for part in {lang for _, lang, _ in docs}:
        mine = [(i, f) for i, lang, f in failing if lang == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in mine) - len(gone), sum(f == {name} for _, f in mine),
                    sum((i, "good") in labels for i, _ in gone), sum((i, "toxic") in labels for i, _ in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_matches_filters_applied_in_turn(spark):
    many = " ".join(f"w{i}" for i in range(250))
    texts = [many, many, many + " #", "w " * 300, "W" * 5, None, "", many.upper(), many.upper() + "\t|", "a\x0bb\x0cc", "é" * 10,
             "w " * 300, many + " x", "x|", "X " * 200 + "$", "short"]
    docs = [(100 - i, [None, "en", "de", ""][i % 4], t) for i, t in enumerate(texts * 2)] + [(100, None, many), (7, "en", "short")]
    known = [(i, i % 2, i % 3 % 2) for i in range(60, 101)] + [(99, 0, 0)]
    labels = {(i, "good") for i, q, _ in known if q} | {(i, "toxic") for i, _, t in known if t}
    marked = A.mark_documents(spark.createDataFrame(docs, "doc_id long, lang string, text string"),
                              spark.createDataFrame(known, "doc_id long, quality int, toxic int"))
    got = A.audit_filters(marked, list("ABCDE"), "lang", ["good", "toxic"])
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = {(r.part, r.filter_order, r.step): [r[c] for c in columns] for r in got.collect()}
    assert found == apply_in_order(docs, labels) and len(found) == got.count() == 3 * 600
    assert A.audit_filters(marked.limit(0), list("ABCDE"), "lang").count() == 0


def test_very_long_text(spark):
    docs = spark.createDataFrame([(1, "en", "word " * 2_000_000), (2, "en", "word " * 2_000_000)],
                                 "doc_id long, lang string, text string")
    marked = A.mark_documents(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).orderBy("doc_id")
    assert [(r.A, r.B, r.C, r.D, r.E) for r in marked.collect()] == [(False, True, False, False, False), (False, True, False, False, True)]
