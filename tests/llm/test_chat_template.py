"""Templates, and exact round trips of made-up chat turns that hold control strings."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelbook.llm.chat_template import (CONTROL, compile_template, conversation_digests, escape, fold, parse, read_turns, unescape,
                                          unescape_spans)

pieces = st.lists(st.sampled_from([*CONTROL, *(c[0] for c in CONTROL), *(c[1:] for c in CONTROL), "\\", " ", "\n", "é😀", "ok"]), max_size=8).map("".join)
turns = st.lists(st.fixed_dictionaries({"role": st.sampled_from(["user", "assistant", "system", "", "</s>"]), "text": pieces}), max_size=6)


@settings(max_examples=800, deadline=None)
@given(turns)
def test_turns_and_loss_text_read_back_exactly(made_up):
    text, learned = compile_template()(made_up)
    assert read_turns(text) == [(t["role"], t["text"]) for t in made_up]
    said = [unescape_spans(text, [{"begin": b, "end": e}]) for b, e in learned]
    assert said == [t["text"] for t in made_up if t["role"] == "assistant"]
    assert all(unescape(escape(t["text"])) == t["text"] for t in made_up)


def test_constants_are_folded():
    tree = fold(parse("a{{ 'b' + 'c' }}{% if 'x' == 'y' %}no{% elif 'x' == 'x' %}yes{% else %}no{% endif %}d"))
    assert [(n.kind, n.values) for n in tree] == [("text", ["abcyesd"])]


@pytest.mark.parametrize("template", ["{{ turn.__class__ }}", "{{ open('x') }}", "{% for x in y %}{% endfor %}", "{% if 'a' %}{% endif %}",
                                      "{% generation %}", "{% endif %}", "{{ 'a' == 'a' }}"])
def test_anything_else_is_refused(template):
    with pytest.raises(ValueError):
        compile_template(template)


def test_digests_of_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, None, None, None), (1, 1, "assistant", "b"), (None, 0, "user", "x")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1].n_turns == 4 and got[1].loss_chars == 2 and got[None].n_turns == 1
    assert got[1].turns_sha256 == hashlib.sha256(b"\n\nuser\na\nassistant\nb\nassistant\nb\n").hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(b"bb").hexdigest()
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string, turns int")).count() == 0
