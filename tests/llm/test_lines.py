"""Boilerplate lines on small hosts built for the test."""

from claimlens.llm.lines import drop_boilerplate

SCHEMA = "doc_id long, text string, source string, n_chars long, host string, boilerplate string"


def row(doc, text, source):
    return doc, text, source, None if text is None else len(text), "a", "b"


def test_frequent_lines_go_and_everything_else_stays(spark):
    rows = [row(k, f"page {k}\n Menu \nbody {k}\n\nMenu", "one") for k in range(10)]
    rows += [row(20, "Menu\npage", "two"), row(21, "Menu", "one"), row(22, None, "one"), row(23, "Menu\nx", None), row(24, "", "one")]
    rows += [row(30 + k, "copied page\nwith two lines", "one") for k in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in drop_boilerplate(docs, ratio=0.5, min_pages=5).collect()}
    assert len(found) == len(rows) and drop_boilerplate(docs).columns == docs.columns
    assert found[3].text == "page 3\nbody 3\n" and found[3].n_chars == len("page 3\nbody 3\n")
    for doc, text, *_ in rows[10:]:
        assert found[doc].text == ("" if doc == 21 else text)
    assert found[21].n_chars == 0
    assert drop_boilerplate(docs.limit(0)).count() == 0


def test_small_hosts_have_no_boilerplate(spark):
    docs = spark.createDataFrame([row(1, "same\nx", "one"), row(2, "same\ny", "one")], SCHEMA)
    assert {r.text for r in drop_boilerplate(docs).collect()} == {"same\nx", "same\ny"}


def test_a_line_on_a_few_per_cent_of_a_large_host_goes(spark):
    rows = [row(k, f"page {k}\nfooter" if k < 9 else f"page {k}\npair" if k < 11 else f"page {k}", "one") for k in range(300)]
    found = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {doc: text.removesuffix("\nfooter") for doc, text, *_ in rows}


def test_copies_with_other_blanks_count_as_one_page(spark):
    rows = [row(k, f"a copied page\n{' ' * k}with two lines", "one") for k in range(30)] + [row(30 + k, f"page {k}", "one") for k in range(30)]
    assert {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()} == {doc: text for doc, text, *_ in rows}


def test_small_hosts_lose_what_three_pages_carry(spark):
    rows = [row(k, f"menu\npage {k}", f"host {k // 4}") for k in range(12)]
    found = drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in found} == {k: f"page {k}" for k in range(12)}


def test_lines_that_open_a_key_stay(spark):
    # The keys are made up for the test.
    rows = [row(k, f"-----BEGIN PRIVATE KEY-----\nmadeup{k}\n-----END PRIVATE KEY-----", "one") for k in range(5)]
    found = drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in found} == {k: f"-----BEGIN PRIVATE KEY-----\nmadeup{k}" for k in range(5)}


def test_near_copies_keep_their_text(spark):
    body = [f"paragraph {k} of a text that was copied with small edits" for k in range(20)]
    copies = ["\n".join([*body[:k], f"edit {k}", *body[k + 1 :], "menu"]) for k in range(6)]
    rows = [row(k, text, "one") for k, text in enumerate(copies)] + [row(10 + k, f"page {k} has words of its own\nmenu", "one") for k in range(90)]
    found = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {doc: text.removesuffix("\nmenu") for doc, text, *_ in rows}
