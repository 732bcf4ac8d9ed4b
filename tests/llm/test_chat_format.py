"""Chat formatting against turns written out in Python. All chat turns are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from labflow.llm import chat_format
from labflow.llm.chat_format import Template, Turn

TURNS = "conv_id long, turn long, role string, text string, segments int"
CONTROLS = ["[INST]", "[/INST]", "</s>", "<s>", "[SYS]", "[ROLE]", " [/ROLE]", "[/TURN]"]


def read_back(spark, rows, template=Template()):
    found = chat_format.format_chats(spark.createDataFrame([(*r, 1) for r in rows], TURNS), template)
    return {r.conv_id: r for r in found.select(
        "conv_id", "n_turns", "wrong_turn", "segments", chat_format.formatted_text("segments").alias("formatted"),
        chat_format.read_turns(chat_format.formatted_text("segments"), template).alias("turns"),
        chat_format.learned_text("segments", template).alias("learned")).collect()}


def test_segments_carry_loss_flags(spark):
    chat = read_back(spark, [(1, 1, "assistant", "hello"), (1, 0, "user", "hi")])[1]
    assert chat.formatted == "[INST] hi [/INST]<s> hello</s>"
    assert [tuple(s) for s in chat.segments if s.loss] == [("hello", True)]
    assert (chat.n_turns, chat.wrong_turn) == (2, None)


def test_texts_with_control_strings_come_back(spark):
    hard = CONTROLS + [c.replace(c.strip()[0], c.strip()[0] + "\\" * n) for c in CONTROLS for n in (1, 2)]
    hard += ["[[INST]", "<<s>>", "[INST", "\\", "[\\", " ", "", None, "a\n[/INST] [INST] b", "[INST][/INST]</s><s>", "é🙂</s>é", "$1 \\1"]
    rows = [(i, t, role, text) for i, text in enumerate(hard) for t, role in enumerate(["user", "assistant", "tool", None, text])]
    found = read_back(spark, rows)
    for i, text in enumerate(hard):
        assert [tuple(t) for t in found[i].turns] == [(role or "", text or "") for role in ("user", "assistant", "tool", None, text)]
        assert found[i].learned == (text or "")


def test_roles_follow_the_state_machine(spark):
    orders = {"su": 2, "sua": None, "ua": None, "uaua": None, "au": 0, "uu": 1, "usa": 1, "sa": 1, "uas": 2, "x": 0, "u": 1}
    names = {"s": "system", "u": "user", "a": "assistant", "x": None}
    rows = [(i, t, names[r], "text") for i, order in enumerate(orders) for t, r in enumerate(order)]
    found = read_back(spark, rows)
    assert {order: found[i].wrong_turn for i, order in enumerate(orders)} == orders


def test_odd_rows(spark):
    rows = [(1, 0, "user", "same"), (1, 0, "user", "same"), (1, None, "user", "first"), (None, 3, "user", "x"), (2, 5, None, None)]
    found = read_back(spark, rows)
    assert [t.text for t in found[1].turns] == ["first", "same", "same"] and set(found) == {1, 2, None}
    assert chat_format.format_chats(spark.createDataFrame([], TURNS)).count() == 0


def test_own_templates(spark):
    plain = Template(turns={"q": Turn("{Q}", "{END}"), "a": Turn("{A}", "{STOP}", loss=True)},
                     follows={"start": ("q",), "q": ("a",)}, ends=("a",), other=Turn("", "{OUT}"), name_marks=("{N}", "{/N}"))
    chat = read_back(spark, [(1, 0, "q", "{A} 1+1?"), (1, 1, "a", "2{STOP}")], plain)[1]
    assert chat.formatted == "{Q}{\\A} 1+1?{END}{A}2{\\STOP}{STOP}" and chat.learned == "2{STOP}"
    assert [t.text for t in chat.turns] == ["{A} 1+1?", "2{STOP}"]
    with pytest.raises(ValueError):
        Template(turns={"q": Turn("<a<b>", "</q>")})


def test_main_path_has_no_python_workers(spark):
    chats = chat_format.format_chats(spark.createDataFrame([], TURNS)).select(F.size("segments"))
    plan = chats._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))
