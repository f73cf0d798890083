"""Merged tables whose records have different chat layouts. All turns are made up for the test."""

from __future__ import annotations

from tractml.llm.chat import formatted, read_back, turns_of

SCHEMA = ("conv_id int, system string, prompt string, response string, completion string, instruction string, "
          "input string, output string, messages array<struct<role:string,content:string>>, source string")


def read(spark, rows):
    names = [x.split()[0] for x in SCHEMA.replace("role:string,content", "x").split(", ")]
    records = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMA)
    out = formatted(turns_of(records)).select("conv_id", read_back().alias("turns")).collect()
    return {r.conv_id: [tuple(t) for t in r.turns] for r in out}


def test_each_record_is_read_by_the_layout_it_fills(spark):
    assert read(spark, [
        {"conv_id": 1, "prompt": "p", "response": "r", "messages": []},
        {"conv_id": 2, "messages": [("user", "m"), ("assistant", None)], "prompt": "", "response": ""},
        {"conv_id": 3, "instruction": "i", "input": "more", "output": "o"},
        {"conv_id": 4, "instruction": "i", "output": "o", "system": "be brief"},
        {"conv_id": 5, "prompt": "p", "completion": "c", "system": ""},
        {"conv_id": 6, "messages": [("user", "m")], "system": "be kind"},
    ]) == {
        1: [("user", "p"), ("assistant", "r")],
        2: [("user", "m"), ("assistant", "")],
        3: [("user", "i\n\nmore"), ("assistant", "o")],
        4: [("system", "be brief"), ("user", "i"), ("assistant", "o")],
        5: [("user", "p"), ("assistant", "c")],
        6: [("system", "be kind"), ("user", "m")],
    }


def test_a_system_prompt_without_messages_is_kept(spark):
    rows = [(1, "be brief", None), (2, None, None)]
    turns = turns_of(spark.createDataFrame(
        rows, "conv_id int, system string, messages array<struct<role:string,content:string>>"))
    assert [tuple(r) for r in turns.collect()] == [(1, 0, "system", "be brief")]
