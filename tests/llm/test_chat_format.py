"""Chats survive formatting: turns, loss mask and attachments come back as they went in. All chats are made up."""

import hashlib
import random

from parcelcast.llm import chat_format
from parcelcast.llm.chat_format import PART

TURNS = f"conv_id long, turn int, role string, parts array<{PART}>, formatted string"


def text(value):
    return ("text", value, None, None, None, None, None)


def test_texts_with_markers_round_trip(spark):
    rng = random.Random(7)
    pieces = ["</s>", "<s>", "[INST] ", " [/INST]", "\\", "[", "<", "]", "/", "[IMG]", "[TURN] x\n", "\n", " ", "é日", "s>", "", "$1", "[\\INST]"]
    chats, rows = {}, []
    for chat in range(150):
        turns = []
        for place in range(rng.randint(1, 7)):
            role = rng.choice(["user", "assistant", "system", "tool", "odd [/TURN] role", ""])
            turns.append((role, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))))
            rows.append((chat, place, role, turns[-1][1]))
        chats[chat] = turns
    rng.shuffle(rows)
    got = chat_format.chat_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert len(got) == len(chats)
    for r in got:
        turns = chats[r["conv_id"]]
        said = "".join(t for role, t in turns if role == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), digest("".join(f"{role}\n{t}\n" for role, t in turns)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(said), digest(said))


def test_attachments_leave_placeholders_and_token_counts(spark):
    picture = ("image", None, "a.png", 28, 15, None, None)
    sound = ("audio", None, "b.wav", None, None, 2.1, None)
    paper = ("document", None, "c.pdf", None, None, None, 3)
    rows = [(1, 1, "assistant", [text("A cat."), picture], ""), (1, 0, "user", [text("What is "), picture, sound, text("?")], ""),
            (1, None, "user", [paper], "")]
    row = chat_format.format_chats(spark.createDataFrame(rows, TURNS)).first()
    assert row["formatted"] == ("<s>[INST] What is [IMG][AUDIO]? [/INST] A cat.[IMG]</s>[INST] [DOCUMENT] [/INST]")
    assert [tuple(a) for a in row["attachments"]] == [
        (1, 1, "image", "a.png", 4), (1, 2, "audio", "b.wav", 27), (2, 1, "image", "a.png", 4), (3, 0, "document", "c.pdf", 3072)]
    assert [row["formatted"][s["start"]:s["start"] + s["length"]] for s in row["loss_spans"]] == ["A cat.[IMG]"]


def test_odd_turns(spark):
    long = "word [INST] " * 50_000
    rows = [(None, 0, None, None, "x"), (2, 0, "user", [text(None)], "x"), (2, 0, "user", [text(None)], "x"),
            (3, 0, "assistant", [text(long)], "x"), (4, 5, "user", [text("b")], "x"), (4, 5, "user", [text("a")], "x")]
    made = chat_format.format_chats(spark.createDataFrame(rows, TURNS))
    read = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in
            made.select("conv_id", chat_format.read_turns(made["formatted"]).alias("turns")).collect()}
    assert read == {None: [("", "")], 2: [("user", "")] * 2, 3: [("assistant", long)], 4: [("user", "a"), ("user", "b")]}
    assert chat_format.format_chats(spark.createDataFrame([], TURNS)).collect() == []
