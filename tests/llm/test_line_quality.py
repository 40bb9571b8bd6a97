import re

from hierforecast.llm.line_quality import quality_rules

FOOTER = "Subscribe to our letter of the week 2021 and read more"
BODY = "\n".join(" ".join(f"{{0}}x{i}y{j}" for j in range(8)) for i in range(4))


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside), failed)


def test_rules(spark):
    rows = [(i, f"{BODY.format(chr(97 + i))}\n{FOOTER.replace('2021', str(i))}", "a") for i in range(20)]
    rows += [(100 + i, f"{FOOTER}\nonly this is new {i}", "a") for i in range(5)]
    rows += [(200, f"{FOOTER}\nother host {BODY.format(7)}", "b"), (201, f"{FOOTER}", None), (202, None, "a"), (203, "", "a"), (204, " \n\t\n", None)]
    rows += [(205, "a b c d e f g " * 3 + BODY.format(1), "a"), (206, "x y z v w x y z v w é €uro #1 *** \x0b q" + "\nsame\nsame\n same", "a")]
    rows += [(207, "la la la la la la la la la la la la", "a"), (None, BODY.format("n"), "a"), rows[0], (208, "long words " * 30_000, "b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, n_words int")
    got = sorted(quality_rules(docs).collect(), key=lambda r: str(r.doc_id))
    by_id = {r.doc_id: r for r in got}
    for i, text, _ in rows[:-1]:
        assert tuple(by_id[i])[1:7] == measures(text), i
    assert len(got) == len(rows) and by_id[208].base_failed
    kept = {i for i, r in by_id.items() if r.kept}
    assert kept == {*range(20), 200, 201, None} | {i for i in (205, 206) if not by_id[i].base_failed}
    assert by_id[3].n_boilerplate == 11 == by_id[101].n_boilerplate and by_id[200].n_boilerplate == 0
    assert quality_rules(docs.limit(0)).count() == 0


def test_common_lines_of_a_large_host_are_taken_out(spark):
    rows = [(i, f"first {chr(97 + i)}\n\n  {FOOTER.upper()} \nlast {chr(97 + i)}" if i < 12 else f"page {'x' * (i % 50)} {chr(200 + i)}", "a") for i in range(1500)]
    docs = spark.createDataFrame([*rows, (-1, FOOTER, "b"), (-2, None, "a")], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert all(got[i].n_boilerplate == 11 and got[i].text == f"first {chr(97 + i)}\n\nlast {chr(97 + i)}" for i in range(12))
    assert all(got[i].text == text for i, text, _ in rows[12:]) and got[-1].text == FOOTER and got[-2].text is None
