"""Chat formatting, conversation repair and spelling variants against plain versions of them, on
small rows that the tests make up."""

from __future__ import annotations

import hashlib
import itertools
import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from estatelake.llm import chat_format, spelling
from estatelake.llm.conversation_repair import repair_conversations, repair_report

# ---------------------------------------------------------------- chat formatting

TURNS = [("user", "Hi"), ("assistant", "Hello")]
# made-up chats of one content in many layouts
RECORDS = [
    ({"messages": [{"role": "user", "content": "Hi", "id": 4}, {"role": "assistant", "content": "Hello"}]}, TURNS),
    ({"messages": [{"role": "user", "content": {"text": "Hi"}}, {"role": "assistant", "content": {"text": "Hello"}}]}, TURNS),
    ({"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]}, TURNS),
    ({"instruction": "Hi", "output": "Hello", "source": "x"}, TURNS),
    ({"instruction": "Add", "input": "1 2", "output": "3"}, [("user", "Add\n\n1 2"), ("assistant", "3")]),
    ({"instruction": "Add", "input": None, "output": 3}, [("user", "Add"), ("assistant", "3")]),
    ({"system": "Be kind", "prompt": "Hi", "response": "Hello"}, [("system", "Be kind"), *TURNS]),
    ({"data": {"prompt": "Hi", "completion": "Hello"}}, TURNS),
    ({"role": "user", "text": None}, [("user", "")]),
    ({"messages": []}, []),
]


def chats(spark, records):
    return spark.createDataFrame([(i, None, text, "x") for i, text in enumerate(records)],
                                 "conv_id long, turn long, record string, role string")


def test_layouts_give_the_same_turns(spark):
    rows = chat_format.canonical_turns(chats(spark, [json.dumps(record) for record, _ in RECORDS])).collect()
    for i, (_, turns) in enumerate(RECORDS):
        assert [(r.role, r.text) for r in sorted((r for r in rows if r.conv_id == i), key=lambda r: r.part)] == turns


def test_records_without_a_layout_are_kept_apart(spark):
    odd = ['{"a": 1}', "no json", None, "[]", '{"messages": 3}', '{"prompt": "Hi"}']
    rows = chat_format.canonical_turns(chats(spark, odd)).collect()
    assert [(r.role, r.text) for r in sorted(rows, key=lambda r: r.conv_id)] == [(None, text) for text in odd]


def test_texts_with_control_strings_come_back(spark, tmp_path):
    parts = ["<", "\\", "s>", "[", "/INST]", "<SYS>>", "|im_end|>"]
    texts = [*map("".join, itertools.product(parts, repeat=4)), "", "$1\\", None, "é<|im_start|>user\n" * 5000]
    turns = spark.createDataFrame([(i, 0, 0, role, text) for i, text in enumerate(texts) for role in ("assistant", "user")],
                                  "conv_id long, turn long, part int, role string, text string")
    path = str(tmp_path / "chats")
    chat_format.write_chats(turns, path)
    rows = chat_format.read_chats(spark, path).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        text = texts[r.conv_id] or ""
        assert r.text == text and r.learnt == (text if r.role == "assistant" else "")
        assert not re.search(r"<\|im_\w+\|>|</?s>|\[/?INST]|<</?SYS>>", r.piece[len(chat_format.START):-len(chat_format.END)])


def test_report_of_chats(spark, tmp_path):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 2, "assistant", "é</s>"), (None, None, "user", None)]
    records = spark.createDataFrame([(i, turn, json.dumps({"role": role, "text": text})) for i, turn, role, text in rows],
                                    "conv_id long, turn long, record string")
    chat_format.write_chats(chat_format.canonical_turns(records), str(tmp_path / "chats"))
    found = {r.conv_id: r for r in chat_format.chat_report(chat_format.read_chats(spark, str(tmp_path / "chats"))).collect()}
    turns = "user\na\nassistant\nb\nassistant\né</s>\n"
    assert found[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars) == (3, 6)
    assert found[1].loss_sha256 == hashlib.sha256("bé</s>".encode()).hexdigest()
    assert (found[None].n_turns, found[None].loss_chars) == (1, 0)


# ---------------------------------------------------------------- conversation repair

def follows(state: str, initial: str) -> bool:
    return initial != "" and initial in {"": "su", "s": "u", "u": "a", "a": "u"}[state]


def plain_repair(rows):
    """Costs, edits and lines by plain dynamic programming over whole edit strings."""
    seen, best = set(), {"": (0, "", ())}

    def put(table, state, way):
        if state not in table or way[:2] < table[state][:2]:
            table[state] = way

    def inserted(table):
        for _ in range(3):
            for state, (cost, edits, lines) in list(table.items()):
                for role in ("user", "assistant"):
                    if follows(state, role[0]):
                        put(table, role[0], (cost + 5, edits + "I", (*lines, f"{role}:")))
        return table

    best = inserted(best)
    for role, text in rows:
        bare, gone = text.strip(" \t\n\v\f\r"), (role, text) in seen
        seen.add((role, text))
        new = {}
        for state, (cost, edits, lines) in best.items():
            put(new, state, (cost + 2, edits + "D", lines))
            if bare and not gone:
                stays = cost + (0 if bare[-1] in ".!?" else 5)
                if follows(state, role[:1]):
                    put(new, role[0], (stays, edits + "K", (*lines, f"{role}:{text}")))
                for name in ("user", "assistant"):
                    if follows(state, name[0]):
                        put(new, name[0], (stays + 1, edits + "R", (*lines, f"{name}:{text}")))
        best = inserted(new)
    cost, edits, lines = min((best[state] for state in ("", "a") if state in best), key=lambda way: way[:2])
    return cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations(spark):
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None], ["a.", "b!", "c?", "d", "", " \n", None]
    rows = [(c if c else None, rng.randrange(40) if rng.random() < 0.95 else None, rng.choice(roles),
             rng.choice([*texts, *(f"{i}." for i in range(30))]), "x") for c in range(50) for _ in range(rng.randrange(1, 50))]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")


@pytest.mark.parametrize("turns_per_chunk", [1, 5, 4096])
def test_repairs_are_the_cheapest(conversations, turns_per_chunk):
    rows = (conversations.fillna("", ["role", "text"])
            .withColumn("hash", F.md5(F.to_json(F.struct("conv_id", "role", "text")))).collect())
    rows.sort(key=lambda r: (r.turn is not None, r.turn or 0, r.role, r.hash))
    found = repair_report(conversations, turns_per_chunk).collect()
    assert {r.conv_id for r in found} == {r.conv_id for r in rows} and len(found) == 50
    for r in found:
        assert (r.cost, r.audit, r.repaired_sha256) == plain_repair([(x.role, x.text) for x in rows if x.conv_id == r.conv_id])


def test_long_runs_of_deleted_rows_cross_chunks(spark):
    """Rows that all have to go tell a chunk nothing of what follows, so the true costs pass through."""
    rows = [(1, 0, "user", "Hi.")] + [(1, i, "user", "Hi.") for i in range(1, 60)] + [(1, 60, "user", "More.")]
    df = spark.createDataFrame([*rows, *[(1, 60, "user", "More.")] * 20], "conv_id long, turn long, role string, text string")
    for turns_per_chunk in (7, 4096):
        r = repair_report(df, turns_per_chunk).first()
        assert (r.cost, r.audit, r.duplicate) == (2 * 79 + 1, "K" + "D" * 59 + "R" + "D" * 20, 79)


def test_no_conversations(conversations):
    assert repair_conversations(conversations.limit(0)).count() == 0


# ---------------------------------------------------------------- spelling variants

def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(4)
    stems = ["".join(rng.choice("abeéß") for _ in range(rng.randrange(5, 9))) for _ in range(60)]
    counts = Counter({"ä" * 300: 9, "ä" * 299: 4, "b" * 66: 3, "b" * 65: 30, "÷aaaa": 7})
    for stem in stems:
        word = stem
        for _ in range(5):
            counts[word] += rng.randrange(1, 200)
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "zb"]) + word[i + 1:]
    words = {word: n for word, n in counts.items() if len(word) >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    close = {a: [b for b in words if near(a, b)] for a in words}
    forms = {a: best if (best := min(close[a], key=lambda b: (-words[b], b), default=None)) and words[best] >= 2 * words[a]
             else None for a in words}
    rows = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(rows) == len(words) and sum(map(bool, forms.values())) > 50
    for r in rows:
        root = r.word
        while forms[root]:
            root = forms[root]
        assert (r.form, r.root, r.n_near, r.form_n) == (forms[r.word], root, len(close[r.word]), words.get(forms[r.word]))


def test_words_and_empty_vocabulary(spark):
    texts = spark.createDataFrame([("Café-ÉTÉ d'or 3x",), (None,), ("",), ("abcde " * 3,)], "text string")
    found = texts.select(F.explode(spelling.words_of(F.col("text"))).alias("word"))
    assert [r.word for r in found.collect()][:5] == ["café", "ÉtÉ", "d", "or", "x"]
    assert [tuple(r) for r in spelling.vocabulary(found).collect()] == [("abcde", 3)]
    assert spelling.spelling_variants(spelling.vocabulary(found.limit(0))).count() == 0


def test_full_filters_only_cost_time(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LEAST_BLOCKS", 1)
    assert max(spelling.filter_blocks({5: 10_000, 6: 40}, 64).values()) <= 4
