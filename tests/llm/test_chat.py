"""Dialogues from every side; the turns are made up for the test."""

from __future__ import annotations

from basketry.llm.chat import perspectives

TURNS = [
    (1, 0, "system", "Be kind.", "x"), (1, 1, "ann", "Hi", "x"), (1, 2, "bob lee", "Hello<|end|>", "x"), (1, 3, "ann", None, "x"), (1, 4, None, "?", "x"),
    (2, 0, "system", "Nobody speaks.", "x"), (None, 0, "ann", "Lost", "x"), (None, 0, "ann", "Lost", "x"),
]


def dialogues(spark, turns):
    rows = perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, assistant string").repartition(4)).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.turn, r.speaker or "", r.rendered)):
        text, trained = found.get((r.conv_id, r.assistant), ("", ""))
        found[r.conv_id, r.assistant] = text + r.rendered, trained + r.rendered[r.trained_from :]
    return found


def test_each_speaker_is_the_assistant_once(spark):
    assert dialogues(spark, TURNS) == {
        (1, "ann"): (
            "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user name=\"bob lee\"|>\nHello< |end|><|end|>\n"
            "<|assistant|>\n<|end|>\n<|user|>\n?<|end|>\n",
            "Hi<|end|>\n<|end|>\n",
        ),
        (1, "bob lee"): (
            "<|system|>\nBe kind.<|end|>\n<|user name=\"ann\"|>\nHi<|end|>\n<|assistant|>\nHello< |end|><|end|>\n"
            "<|user name=\"ann\"|>\n<|end|>\n<|user|>\n?<|end|>\n",
            "Hello< |end|><|end|>\n",
        ),
        (None, "ann"): ("<|assistant|>\nLost<|end|>\n" * 2, "Lost<|end|>\n" * 2),
    }


def test_long_and_empty(spark):
    long = dialogues(spark, [(1, i, "ab"[i % 2], "word " * 20_000, "x") for i in range(6)])
    assert all(len(text) > 600_000 and len(trained) > 300_000 for text, trained in long.values())
    assert dialogues(spark, []) == {}


def test_names_stay_apart(spark):
    names = ["bob lee", "bob_lee", "bob  lee", 'bob"lee', "bob\\lee", "bob|lee", "unknown", "<|end|>"]
    found = dialogues(spark, [(1, i, name, "Hi", "x") for i, name in enumerate([*names, None])])
    assert {assistant for _, assistant in found} == set(names)
    for text, _ in found.values():
        heads = text.split("Hi<|end|>\n")[:-1]
        assert len(set(heads)) == len(names) + 1 and all(head.count("<|") == 1 for head in heads)
