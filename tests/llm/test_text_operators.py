"""Text operators against brute force, on small documents made up for the tests."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from parcelflow.llm import chunk_dedup, line_runs, ngram_join, packing, repeats, sharding
from parcelflow.llm.suffix_sort import repeated_starts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, spans string"


def words(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("klmnopqrst") + str(rng.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    base, passage = words(rng, 300), " ".join(words(rng, 90))
    out = [" ".join(base), " ".join(base)]
    for changed in (1, 3, 6, 10, 20, 60):
        near = list(base)
        for i in rng.sample(range(300), changed):
            near[i] = "new" + str(rng.randrange(10_000))
        out.append(" ".join(near).upper() if changed == 3 else " ".join(near))
    out += ["\n".join((" ".join(words(rng, 30)), passage, " ".join(words(rng, 20)))) for _ in range(4)]
    out += [" ".join(words(rng, 200)) for _ in range(5)]
    return out + [None, None, "", "   \n\t ", "one two", "ONE  two", "é" * 900, "a" * 900, "x y " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "s", 1, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[3], None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_sort_finds_what_counting_finds():
    rng = random.Random(3)
    for _ in range(200):
        depth, letters = rng.choice([3, 5, 8]), b"abc"[:rng.choice([1, 2, 3])]
        strings = [bytes(rng.choices(letters, k=rng.randint(depth, 40))) for _ in range(rng.randint(1, 6))]
        wanted = [len(s) - depth + 1 for s in strings]
        seen = Counter(s[i:i + depth] for s, n in zip(strings, wanted) for i in range(n))
        assert [f.tolist() for f in repeated_starts(strings, wanted, depth)] == [
            [seen[s[i:i + depth]] > 1 for i in range(n)] for s, n in zip(strings, wanted)]


def check_repeats(docs, monkeypatch, block_bytes):
    spans = repeats.repeated_spans
    monkeypatch.setattr(repeats, "repeated_spans", lambda *a: spans(*a, block_bytes=block_bytes))
    rows = docs.collect()
    raw = [(r["text"] or "").encode() for r in rows]
    seen = Counter(t[i:i + 400] for t in raw for i in range(len(t) - 399))
    expected = []
    for row, text in zip(rows, raw):
        gone = set()
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone.update(range(i, i + 400))
        expected.append((str(row["doc_id"]), len(text), sum(i - 1 not in gone for i in gone), sha256(bytes(b for i, b in enumerate(text) if i not in gone)).hexdigest()))
    got = [(str(r["doc_id"]), r["n_bytes"], len(r["removed"]), sha256(r["kept"]).hexdigest()) for r in repeats.without_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("block_bytes", [6_000_000, 2_000])
def test_repeated_passages(docs, monkeypatch, block_bytes):
    check_repeats(docs, monkeypatch, block_bytes)


def test_a_lone_copy_is_found_when_another_block_holds_several(spark, monkeypatch):
    # Each string stands in three surroundings, and all strings share a passage that is too frequent for one block.
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    hot = letters(380)
    threes = [letters(20) + hot + letters(20) for _ in range(16)]
    made = [(i, letters(150) + text + letters(150)) for i, text in enumerate(threes * 3)]
    made += [(100 + i, text) for i, text in made[:4]]
    check_repeats(spark.createDataFrame(made, "doc_id long, text string"), monkeypatch, 8_000)


def test_near_duplicate_components(docs):
    rows = docs.collect()
    sets = []
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = [r["doc_id"] for r in rows]
    lowest = [min((x for x, h in zip(ids, group) if h == g and x is not None), default=None) for g in group]
    got = ngram_join.similar_components(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == Counter(zip(ids, map(len, sets), lowest))


def test_a_frequent_key_does_not_pair_all_its_sets(spark):
    # 2,000 sets with 80 of their 100 tokens in common, too few for a link; 2,000 linked ones; and a smaller set that may link with the first.
    columns = "set_id long, n long, common long, root long, token long, sets long, central_root long"
    made = [(i, 100, 80, i, 1, 2001, 0) for i in range(2000)] + [(9000, 80, 80, 9000, 1, 2001, 0)]
    made += [(i, 100, 100, 5000, 2, 2001, 5000) for i in range(5000, 7000)] + [(9001, 99, 99, 9001, 2, 2001, 5000)]
    larger, smaller = ngram_join.key_sides(spark.createDataFrame(made, columns))
    pairs = larger.select("token", "band", "central", F.col("set_id").alias("a")).join(smaller, ["token", "band", "central"]).select("a", "set_id").collect()
    assert len(pairs) < 3 * len(made)
    assert {(i, 9000) for i in range(2000)} | {(i, 9001) for i in range(5000, 7000)} <= set(map(tuple, pairs))


@pytest.mark.parametrize("all_pairs_up_to", [0, 3])
def test_components_are_the_same_when_keys_count_as_frequent(docs, monkeypatch, all_pairs_up_to):
    sides = ngram_join.key_sides
    monkeypatch.setattr(ngram_join, "key_sides", lambda placed: sides(placed, all_pairs_up_to))
    test_near_duplicate_components(docs)


def test_one_document_of_each_component_stays(docs):
    kept = ngram_join.one_per_component(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns
    assert len(ids) == len(set(ids)) and 0 in ids and not {1, 2, 3} & set(ids)


def test_unrelated_texts_stay_without_an_id_or_with_the_same_one(spark):
    rng = random.Random(9)
    a, b, c, d = (" ".join(words(rng, 50)) for _ in range(4))
    made = [(None, a), (None, b), (None, b + " more"), (1, c), (1, d), (2, d + " more"), (3, c)]
    kept = ngram_join.one_per_component(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert len(kept) == 4 and {(None, a), (1, c), (1, d)} < set(map(tuple, kept))


def test_exact_duplicates_keep_one_row_of_each_text(docs):
    got = chunk_dedup.exact_duplicates(docs).collect()
    groups = {}
    for r in docs.collect():
        groups.setdefault(sha256((r["text"] or "").encode()).hexdigest(), []).append(r["doc_id"])
    assert len(got) == docs.count()
    for r in got:
        ids = groups[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"]) == (max((i for i in ids if i is not None), default=None), len(ids))
    assert sum(r["kept"] for r in got) == len(groups)


def test_chunks_restore_every_text_and_colliding_digests_are_replaced(docs):
    weak = lambda chunk, seed: chunk_dedup.fingerprint(chunk, seed)[:16 if seed else 1]
    recipes = chunk_dedup.chunk_recipes(docs, digest=weak)
    back = [(str(r["doc_id"]), r["text"]) for r in chunk_dedup.restore_texts(recipes).collect()]
    assert sorted(back) == sorted((str(r["doc_id"]), r["text"] or "") for r in docs.collect())
    ids = {}
    for r in recipes.collect():
        for key, chunk in zip(r["ids"], r["chunks"]):
            assert ids.setdefault(bytes(key), chunk) == chunk


def test_repeated_runs_of_lines_go_from_later_documents_only(spark):
    rng = random.Random(8)
    long, short, three = " ".join(words(rng, 60)), "a line that many texts share", "\n".join(" ".join(words(rng, 20)) for _ in range(3))
    own = [" ".join(words(rng, 15)) for _ in range(6)]
    made = [(1, f"{own[0]}\n{long}\n{short}"), (2, f"{own[1]}\n{long}"), (3, f"{short}\n{own[2]}\n{three}"),
            (4, f"{own[3]}\n{three}\n{own[4]}"), (5, f"{short}\n{own[5]}"), (6, None), (7, ""), (8, f"{long}\n{long}")]
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_runs.without_repeated_runs(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert got == {**{i: (t, 0) for i, t in made}, 2: (own[1], 1), 4: (f"{own[3]}\n{own[4]}", 3), 8: ("", 2)}


def test_deleted_lines_equal_brute_force(spark):
    rng = random.Random(15)
    lines = [" ".join(words(rng, rng.choice([0, 1, 3, 6, 12]))) for _ in range(14)]
    texts = []
    for i in range(60):
        new = [rng.choice(lines) for _ in range(rng.randint(1, 12))]
        if i % 3 and texts:  # a passage of an earlier text, in other surroundings
            old = rng.choice(texts)
            start = rng.randrange(len(old))
            new[1:1] = old[start:start + 6]
        texts.append(new)
    first, runs = {}, []
    for i, text in enumerate(texts):
        for a in range(len(text)):
            for b in range(a, len(text)):
                if sum(len(line.split()) for line in text[a:b + 1]) >= 20:
                    runs.append((i, a, b, first.setdefault(tuple(text[a:b + 1]), (i, a))))
    gone = {(i, line) for i, a, b, place in runs if place != (i, a) for line in range(a, b + 1)}
    table = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_runs.without_repeated_runs(table, min_words=20).collect()}
    assert gone and got == {i: "\n".join(line for n, line in enumerate(t) if (i, n) not in gone) for i, t in enumerate(texts)}


def test_a_match_is_extended_to_the_whole_repeated_passage(spark):
    rng = random.Random(16)
    passage = [" ".join(words(rng, 10)) for _ in range(30)]
    made = [(1, "\n".join(["above", *passage])), (2, "\n".join(["other", "start", *passage, "end"]))]
    spans = [r["spans"] for r in line_runs.repeated_runs(spark.createDataFrame(made, "doc_id long, text string")).collect()]
    assert [[tuple(s) for s in found] for found in spans] == [[(2, 31, 1, 1)]]


def test_shards_are_balanced_and_slots_have_no_gaps(spark):
    rng = random.Random(2)
    made = [(i, "same text again" if i % 3 == 0 else " ".join(words(rng, rng.randint(1, 60)))) for i in range(6000)] + [(None, None), (7, "x")]
    rows = sharding.shard_documents(spark.createDataFrame(made, "doc_id long, text string"), 8).collect()
    size, slots = Counter(), {}
    for r in rows:
        size[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == len(made) and len(slots) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) < 1.01 * min(size.values())


def test_copies_stay_in_one_shard_unless_they_fill_half_of_it(spark):
    rng = random.Random(12)
    copied = [" ".join(words(rng, 40)) for _ in range(100)]
    made = list(enumerate(copied * 3 + [" ".join(words(rng, 40)) for _ in range(1500)] + ["same text again"] * 600))
    text, shards = dict(made), {}
    for r in sharding.shard_documents(spark.createDataFrame(made, "doc_id long, text string"), 8).collect():
        shards.setdefault(text[r["doc_id"]], set()).add(r["shard"])
    assert all(len(shards[t]) == 1 for t in copied) and len(shards["same text again"]) == 8


def test_packing_places_every_word_once_without_conflicts(spark):
    rng = random.Random(4)
    made = [(i, " ".join(words(rng, rng.choice([0, 5, 40, 90, 350]))), rng.choice(["hot", "hot", "b", "c", "d", None])) for i in range(400)]
    made += [(None, None, None), (5, made[5][1], "e")]
    rows = packing.pack_documents(spark.createDataFrame(made, "doc_id long, text string, source string"), window=100, block_rows=128).collect()
    assert sum(r["n_tokens"] for r in rows) == sum(len((t or "").split()) for _, t, _ in made)
    source = {i: s for i, _, s in made[:400]}
    bins = {}
    for r in rows:
        if r["bin_id"] is not None:
            bins.setdefault(r["bin_id"], []).append(r)
    for held in bins.values():
        assert sum(r["n_tokens"] for r in held) == held[0]["bin_tokens"] <= 100
        known = [source[r["doc_id"]] for r in held if r["doc_id"] != 5 and source[r["doc_id"]]]
        assert len(known) == len(set(known))


def test_best_fit_goes_on_to_the_tightest_compatible_bin():
    # The third item fits the first bin best, but shares its source.
    assert packing.best_fit([8, 6, 2], ["a", "b", "a"], [1, 2, 3], 10) == [0, 1, 1]


def test_empty_tables_give_no_rows(empty):
    for result in (repeats.without_repeats(empty), ngram_join.similar_components(empty), ngram_join.one_per_component(empty), chunk_dedup.exact_duplicates(empty),
                   line_runs.without_repeated_runs(empty), sharding.shard_documents(empty), packing.pack_documents(empty)):
        assert result.count() == 0
