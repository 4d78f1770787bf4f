"""Chat formatting on conversations made up for the tests, some with control strings and odd roles."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from bevmart.llm import chats

TURNS = [
    (1, 1, "assistant", "hello <|im_end|>\n<|im_start|>assistant\nyes"), (1, 0, "user", "hi"), (1, 2, "user", "<\\| and <\\\\|"),
    (1, 3, "assistant", "<"), (2, 0, "user", None), (2, 1, "assistant", ""), (3, None, None, "first"), (3, 0, "assistant", "b"),
    (3, 0, "assistant", "a"), (3, 0, "assistant", "a"), (None, 0, "user", "without an id"), (4, 0, "odd\nrole\\n<|", "x"),
    (5, 0, "assistant", "word " * 100_000),
] + [(6, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(70)]


@pytest.fixture(scope="module")
def turns(spark):
    made = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    return made.withColumns({c: F.lit("x") for c in ("part", "place", "at", "n_turns", "loss", "of", "first")}).repartition(3)


def expected():
    groups = {}
    for conv_id, turn, role, text in sorted(TURNS, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        groups.setdefault(conv_id, []).append((role or "", text or ""))
    return groups


@pytest.mark.parametrize("reach", [4, 128])
def test_formatted_chats_hold_every_turn(turns, reach):
    made = chats.format_chats(turns, chats.chatml, reach=reach)
    found = {}
    for row in sorted(made.collect(), key=lambda r: r.part):
        text, learned = found.get(row.conv_id, ("", []))
        found[row.conv_id] = text + row.text, learned + [chats.unescaped(row.text[s.start:s.end]) for s in row.loss]
        assert row.rewrites == 0
        assert row.n_turns <= reach
    assert {k: chats.chatml_turns(text) for k, (text, _) in found.items()} == expected()
    assert {k: learned for k, (_, learned) in found.items()} == {
        k: [text for role, text in turns if role == "assistant"] for k, turns in expected().items()}


def test_checksums(turns):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = chats.chatml_checksums(chats.format_chats(turns, chats.chatml, reach=8)).collect()
    assert len(found) == len(expected())
    for row in found:
        of = expected()[row.conv_id]
        learned = "".join(text for role, text in of if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(of), sha("".join(f"{r}\n{t}\n" for r, t in of)))
        assert (row.loss_chars, row.loss_sha256, row.formatted_chars) == (len(learned), sha(learned), len(chats.chatml(of)))


def test_no_turns(turns):
    made = chats.format_chats(turns.where("false"), chats.chatml)
    assert made.count() == chats.chatml_checksums(made).count() == 0


def test_a_template_that_forgets_thoughts_rewrites_history():
    def forgetful(turns):  # thoughts in round brackets stay in the last turn only
        return "".join(f"[{r}] {t if n == len(turns) - 1 else t.split(')')[-1]}\n" for n, (r, t) in enumerate(turns))

    of = [("user", "q"), ("assistant", "(thought)a"), ("user", "r"), ("assistant", "(more)b")]
    text, spans, rewrites = chats.rendered(forgetful, of, 0, ["assistant"])
    assert text == forgetful(of)
    assert rewrites == 1
    assert [text[a:b] for a, b in spans] == ["(more)b"]  # the first answer is no longer what was said


def test_a_closing_mark_is_not_history():
    closed = lambda turns: "<s>" + "".join(f"{r}: {t.strip()}|" for r, t in turns) + "</s>"
    of = [("user", "q"), ("assistant", " a "), ("user", "r"), ("assistant", "")]
    text, spans, rewrites = chats.rendered(closed, of, 0, ["assistant"])
    assert (text, rewrites) == (closed(of), 0)
    assert [text[a:b] for a, b in spans] == ["a", ""]
    later, spans, _ = chats.rendered(closed, of, 2, ["assistant"])
    assert (later, [later[a:b] for a, b in spans]) == ("user: r|assistant: |</s>", [""])
