"""Filter orders against filters applied one after another in Python."""

import re
from collections import Counter
from itertools import permutations

from claimlens.llm.audit import failure_cells, filter_interactions

SCHEMA = "doc_id long, text string, source string, mask string, part string, good long"


def failures(rows):
    """The letters that each row fails, by the filters' definitions."""
    out = []
    for doc, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same = [d for d, t, *_ in rows if (t or "") == text and d is not None and doc is not None and d < doc]
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": bool(same),
        }
        out.append({x for x, failed in tests.items() if failed})
    return out


def test_orders_equal_filters_applied_in_turn(spark):
    good = " ".join(f"word{k}" for k in range(250))
    texts = [good, good, good + " &", "Short TEXT", None, "", "", good + "\n" + good + "\n" + good, good + "É" * 9, "so " * 90000, good]
    rows = [(k, t, "one" if k % 3 else None, "m", "p", 7) for k, t in enumerate(texts)]
    rows += [(3, "Short TEXT", "two", "m", "p", 7), (None, good, "", "m", "p", 7), (None, good, "two", "m", "p", 7)]
    docs = spark.createDataFrame(rows, SCHEMA)
    marks = [(0, 1, 0), (1, 1, 1), (3, 0, 1), (3, None, 1), (7, None, None), (10, 1, 1), (99, 1, 1), (None, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): r for r in filter_interactions(failure_cells(docs, labels)).collect()}
    fails = failures(rows)
    labelled = lambda doc, k: any(d == doc and d is not None and m[k] == 1 for d, *m in marks)
    orders = ["".join(p) for p in permutations("ABCDE")]
    assert len(found) == 3 * 120 * 5
    for part in ("", "one", "two"):
        mine = [k for k, row in enumerate(rows) if (row[2] or "") == part]
        shapley, wanted = Counter(), {}
        for order in orders:
            left = set(mine)
            for step, letter in enumerate(order, 1):
                failing = {k for k in mine if letter in fails[k]}
                gone = left & failing
                left -= gone
                shapley[letter] += len(gone)
                lost = [sum(labelled(rows[k][0], n) for k in gone) for n in (0, 1)]
                alone = sum(fails[k] == {letter} for k in mine)
                wanted[order, step] = (len(left), len(gone), len(failing - gone), alone, *lost)
        for (order, step), figures in wanted.items():
            assert found[part, order, step][3:] == (*figures, shapley[order[step - 1]])
    assert filter_interactions(failure_cells(docs.limit(0), labels)).count() == 0
