"""Personal data against plain regular expressions; all identifiers here are made up for the test."""

import random
import re

from parcelbook.llm.personal_data import KINDS, find_personal_data, personal_data_report

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain(text):
    out = []
    for k, (kind, form) in enumerate(PLAIN.items()):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) or kind == "phone" and 10 <= len(digits) <= 15
                    or kind == "card" and 14 <= len(digits) <= 19 and _luhn(digits)):
                out.append((m.start(), k, m.end()))
    return sorted(out)


def test_forms_match_plain_expressions(spark):
    rng = random.Random(8)
    bits = ["a.b@c.de", "x@y", "@", "..", ".", "+1 (555) 010-0199", "+", "-", " ", "10.0.0.1", "999.1.1.1", "4111 1111 1111 1111", "4111111111111111",
            "é😀", "12", "0", "\n", "a_%b", "(", "word "]
    rows = [(i, "".join(rng.choices(bits, k=rng.randrange(1, 25)))) for i in range(1500)]
    rows += [(-1, None), (-2, ""), (-3, "7" * 30_000), (-4, "1 " * 30_000), (-5, "a." * 20_000 + "@" + "b." * 20_000 + "c")]
    got = {r.doc_id: [tuple(s) for s in r.certain] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: _plain(t) for i, t in rows}


def test_trusted_words_reveal_other_forms(spark):
    rows = [(i, f"some text, phone me: +1 555 01001{i:02d} soon") for i in range(20)]
    rows += [(50, "phone me: 555-0100-77 now"), (51, "about the 555-0100-77 case"), (52, "it was 20240101-77 then"), (None, "phone me: 555-0100-77")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kind int")
    got = {r.doc_id: (len(r.certain), [(s.begin, KINDS[s.kind], s.end) for s in r.spans]) for r in find_personal_data(docs).collect()}
    assert got[50] == (0, [(10, "phone", 21)])
    assert got[51] == got[52] == got[None] == (0, [])
    assert all(got[i][0] == len(got[i][1]) == 1 for i in range(20))
    assert find_personal_data(docs.limit(0)).count() == 0


def _found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id for r in find_personal_data(docs).collect() if len(r.spans) > len(r.certain)}


def test_unseen_identifiers_do_not_speak_against_their_words(spark):
    texts = [f"please phone me: +1 555 0100{i:03d} soon" for i in range(100)] + [f"please phone me: 555-01{i:02d}-77 soon" for i in range(12)]
    assert _found(spark, texts) == set(range(100, 112))


def test_contrary_evidence_speaks_against_words(spark):
    kinds = [f"it was {x} then" for i in range(10) for x in (f"+1 555 01001{i:02d}", f"a{i}@example.org")] + ["it was 555-0100-77 then"]
    dates = [f"so now {x} then" for i in range(10) for x in (f"+1 555 01002{i:02d}", f"2024-01-{i + 10}")]
    dates += [f"{words} 2024-01-{i + 10} then" for i in range(10) for words in ("filed on the", "dated as of", "due before the")]
    assert _found(spark, kinds + dates) == set()


def test_words_are_followed_until_nothing_is_added(spark):
    steps = ["call this", "dial our", "ring their", "reach my", "text your", "fax his", "page her"]
    texts = [f"{steps[0]} +1 555 01001{i:02d} soon" for i in range(60)]
    texts += [f"{words} 555-0{k}{i}0-77 soon" for k in range(len(steps) - 1) for i in range(6) for words in steps[k:k + 2]]
    assert _found(spark, texts) == set(range(60, len(texts)))


def test_report_counts_every_kind(spark, tmp_path):
    text = "10.0.0.1 a@b.org c@d.org +1 555 0100199 or 10.0.0.2"
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = personal_data_report(spark, str(tmp_path)).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (2, 2, 0, 1)
