"""Spelling variants, collocations and chat formats against brute force, on data made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelflow.llm import chat_format, phrases, spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_variants(count, ratio=5):
    form = {}
    for w, n in count.items():
        close = sorted((v for v in count if near(w, v)), key=lambda v: (-count[v], v))
        form[w] = (close[0] if close and count[close[0]] >= ratio * n else None, len(close))
    out = set()
    for w, (f, n_near) in form.items():
        root = w
        while form[root][0]:
            root = form[root][0]
        out.add((w, f, root, count[w], n_near, count[f] if f else None))
    return out


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(7)
    count = {}
    for _ in range(60):
        word = "".join(rng.choices("aabé", k=rng.randint(6, 8)))
        for _ in range(8):
            count[word] = rng.choice([5, 6, 30, 31, 160, 900])
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "b", word[i] * 2]) + word[i + 1:]
    count = {w: n for w, n in count.items() if len(w) >= 6}
    rows = spark.createDataFrame([(w, n) for w, n in count.items()] + [("rareword", 4), ("short", 50), (None, 9), ("", 9)], "word string, n int")
    words = rows.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("n"))
    got = spelling.variants(words).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(got) == len(count) and set(map(tuple, got)) == brute_variants(count)


def test_runs_of_letters_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Straße-CAFÉ, x2y\n"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.word_runs(docs).collect()] == [(1, "straße"), (1, "cafÉ"), (1, "x"), (1, "y")]
    assert spelling.variants(spelling.word_runs(docs.limit(0))).count() == 0
    assert phrases.collocations(docs.select("*", F.lit("en").alias("lang")).limit(0)).count() == 0


def brute_collocations(docs, least, top):
    seen, total = {}, Counter()
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            seen.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in seen.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {q[i:i + k] for q, a in chosen.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if a >= f[q[i:i + k]]}
        rows = []
        for p, a in chosen.items():
            if p not in gone:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_brute_force(spark, top):
    rng = random.Random(11)
    vocabulary = ["The", "the", "a", "été", "big", "\x1cw", "über-all", "x", "of", " "]
    fixed = ["a big big big x", "of the été über-all a of", "x x x x x x x"]
    docs = [(None, None), ("en", ""), ("en", " \t "), ("de", "...!")]
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(vocabulary) for _ in range(rng.randint(1, 40))]
        docs.append((rng.choice(["en", "en", "de", None, "und"]), "".join(p + rng.choice([" ", " ", " ", "\t ", ". ", "\n", "\r"]) for p in parts)))
    rows = spark.createDataFrame([(*d, "clash") for d in docs], "lang string, text string, phrase string").repartition(5)
    got = phrases.collocations(rows, min_count=6, top=top)
    assert sorted(map(tuple, got.collect())) == brute_collocations(docs, 6, top)


CHAT = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\<|im_end|><|im_sep|>\\"), ("", ""), ("assistant", "[\\\\/INST] [ INST] é𝄞\n<|im_start|>user")]


def test_chats_come_back_from_their_text(spark):
    # Made-up turns that imitate the marks of a template.
    rows = [(1, i, role or None, text or None, "clash") for i, (role, text) in enumerate(CHAT)] + [(2, None, "user", "b", None), (2, 0, "user", "a", None), (2, 0, "user", "a", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string").repartition(3)
    chats = chat_format.format_chats(chat_format.canonical_turns(table))
    got = {r["conv_id"]: r for r in chat_format.read_chats(chats).collect()}
    assert [(t["role"], t["text"]) for t in got[1]["turns"]] == CHAT
    assert [t["learned"] for t in got[1]["turns"]] == [text if role == "assistant" else "" for role, text in CHAT]
    assert [t["text"] for t in got[2]["turns"]] == ["b", "a", "a"]
    for r in got.values():
        assert sum(m["chars"] for m in r["loss_mask"]) == len(r["formatted"])
        assert r["formatted"].count("<|im_end|>") == len(r["turns"]) and "[INST]" not in r["formatted"]
    assert chat_format.format_chats(chat_format.canonical_turns(table.limit(0))).count() == 0


@pytest.mark.parametrize("schema, row, turns", [
    ("messages array<struct<role:string,content:string,id:int>>, source string", ([("user", "a", 1), (None, None, 2)], "s"), [("user", "a"), ("", "")]),
    ("messages array<struct<role:string,content:string>>, prompt string", (None, "p"), []),
    ("conversations array<struct<from:string,value:string>>", ([("human", "a"), ("gpt", "b"), ("tool", "c")],), [("user", "a"), ("assistant", "b"), ("tool", "c")]),
    ("instruction string, input string, output string", ("do", "this", "done"), [("user", "do\nthis"), ("assistant", "done")]),
    ("instruction string, input string, output string, system string", ("do", None, "done", ""), [("user", "do"), ("assistant", "done")]),
    ("system_prompt string, question string, response string", ("s", "q", None), [("system", "s"), ("user", "q"), ("assistant", "")]),
    ("prompt string, completion string, score double", ("p", "c", 1.0), [("user", "p"), ("assistant", "c")]),
])
def test_the_fields_of_a_table_tell_its_layout(spark, schema, row, turns):
    table = spark.createDataFrame([(5, *row)], f"conv_id long, {schema}")
    got = chat_format.canonical_turns(table).collect()
    assert [(r["conv_id"], [tuple(t) for t in r["turns"]]) for r in got] == [(5, turns)]


def test_unknown_layouts_and_unsafe_marks_are_refused(spark):
    with pytest.raises(ValueError, match="no chat layout"):
        chat_format.canonical_turns(spark.range(1))
    with pytest.raises(ValueError, match="control string"):
        chat_format.Template(start="<<user>>")
