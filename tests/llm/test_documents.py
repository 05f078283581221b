"""Document operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import known_language
from stratiform.llm import near_duplicates
from stratiform.llm.arrow_text import short_batches
from stratiform.llm.components import connected_components
from stratiform.llm.decontamination import find_contamination
from stratiform.llm.language_id import fit_languages, language_of
from stratiform.llm.line_dedup import remove_repeated_passages
from stratiform.llm.near_duplicates import near_duplicate_components
from stratiform.llm.packing import pack_documents
from stratiform.llm.packing_plan import plan_sequences
from stratiform.llm.sharding import document_shards, write_shards
from stratiform.llm.shingles import shingle_sets
from stratiform.llm.simhash import fingerprints, with_following, within_radius
from stratiform.llm.tokens import WordIds

ODD_TEXTS = [None, "", " \n\t ", "one", "one two three", "One  TWO three", "é " * 3000, "x" * 30000]
SCHEMA = "doc_id long, text string, id string, bands int, length int"


def prose(draw, words):
    return " ".join("".join(draw.choices("abcdeghilnorst", k=draw.randint(2, 8))) for _ in range(words))


def frame(spark, texts):
    """Documents with further columns whose names an operator might use itself."""
    return spark.createDataFrame([(i, t, "z", 1, 2) for i, t in enumerate(texts)], SCHEMA)


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(4):
        words = prose(draw, 80).split()
        for edits in [0, 0, *range(1, 12)] + [3] * 25:
            copy = list(words)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = prose(draw, 1)
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    rows = near_duplicate_components(frame(spark, texts)).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), label[i]) for i in range(len(texts))}
    assert all(r["kept"] == (r["id"] == r["component_id"]) for r in rows)


@pytest.mark.parametrize("known", [near_duplicates.FREQUENT_SHINGLES, 40])
def test_unconnected_texts_spread_out_few_shingles(spark, monkeypatch, known):
    """A loose group gives all its similar pairs, whether all frequencies are known or few."""
    monkeypatch.setattr(near_duplicates, "FREQUENT_SHINGLES", known)
    draw = random.Random(6)
    words = prose(draw, 120).split()
    texts = []
    for i in range(60):
        copy = list(words)
        for _ in range(1 + i % 8):
            copy[draw.randrange(len(copy))] = prose(draw, 1)
        texts.append(" ".join(copy))
    sets = shingle_sets(pa.array(texts))
    rest = spark.createDataFrame([(i, len(s), i) for i, s in enumerate(sets)], "id long, size long, component long")
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1)
    found = {(r["a"], r["b"]) for r in near_duplicates._rare_pairs(rest, docs).collect()}
    brute = [shingles(t) for t in texts]
    similar = {
        (a, b) for b in range(60) for a in range(b) if 100 * len(brute[a] & brute[b]) >= 75 * len(brute[a] | brute[b])
    }
    assert similar and similar <= found

    every = sum(len(s) for s in sets)
    lists = pa.record_batch([pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["shingles"])
    counted = pa.Table.from_batches(near_duplicates._counted(iter([lists])))
    assert sum(counted["n"].to_pylist()) == every
    assert counted.num_rows < every / 2


def test_near_duplicates_of_nothing(spark):
    assert near_duplicate_components(frame(spark, []).limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_languages_are_told_apart(spark):
    draw = random.Random(1)
    sounds = {"xa": ["ka", "to", "mi"], "xb": ["schr", "ung", "eit"], "xc": ["ção", "nho", "lh"]}
    text = lambda lang: " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(30))
    known = [(text(lang), lang) for lang in sounds for _ in range(20)]
    model = fit_languages(spark.createDataFrame([*known, (None, "xa"), ("text", None)], "text string, lang string"))
    asked = [(lang, text(lang)) for lang in sounds for _ in range(10)] + [("und", t) for t in (None, "", "12 !")]
    rows = spark.createDataFrame(asked, "truth string, text string")
    found = rows.select("truth", language_of(model, rows.text).alias("found")).collect()
    assert all(r["truth"] == r["found"]["lang_pred"] and 0 <= r["found"]["score"] <= 1 for r in found)


def test_predicted_language_replaces_the_label(spark):
    draw = random.Random(2)
    text = lambda sounds: " ".join("".join(draw.choices(sounds, k=3)) for _ in range(30))
    xa, xb = ["ka", "to", "mi"], ["schr", "ung", "eit"]
    rows = [(i, text(xb if i % 2 else xa), "xb" if i % 2 else "xa") for i in range(80)]
    # Labels made wrong for the test.
    rows += [(100, text(xa), "xb"), (101, text(xb), "und"), (102, text(xa), None), (103, "12 !", "xa"), (104, None, "xa")]
    found = known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    assert {r["doc_id"]: r["lang"] for r in found if r["doc_id"] >= 100} == {100: "xa", 101: "xb", 102: "xa"}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_new_words_are_tokenized_in_bounded_groups(monkeypatch):
    ids = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encode, groups = ids._encode, []
    monkeypatch.setattr(ids, "_encode", lambda words: groups.append(len(words)) or encode(words))
    words = [f"w{i}é" for i in range(40_000)]
    text = " ".join(words).encode()
    found, rows = ids.of_texts(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert sum(groups) == len(words) and max(groups) <= 1 << 14
    assert found.tolist() == ids.tokenizer.encode(text.decode(), add_special_tokens=False).ids
    assert rows.tolist() == [0, len(found)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_whole_texts_reach_python_in_short_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(key)
    rows = spark.range(3000, numPartitions=1)
    sizes = lambda: rows.mapInArrow(lambda batches: (pa.record_batch({"id": [b.num_rows]}) for b in batches), "id long").collect()
    with short_batches(spark):
        assert [r["id"] for r in sizes()] == [1000] * 3
    assert spark.conf.get(key) == usual and [r["id"] for r in sizes()] == [3000]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(3)
    texts = [*ODD_TEXTS, "It's <|endoftext|>x 3.5 ΣΑΣ\x00y", *(prose(draw, draw.randint(1, 60)) for _ in range(80))]
    tokenizer = Tokenizer.from_file(path)
    sizes = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    rows = pack_documents(frame(spark, texts), path, capacity=64).collect()
    lengths, sequences = dict.fromkeys(sizes, 0), {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == lengths[r["doc_id"]] == 64 * r["piece"]
        lengths[r["doc_id"]] += r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert lengths == sizes
    for places in sequences.values():
        places.sort()
        ends = [offset + length for offset, length in places]
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= 64


def test_plans_use_every_piece_once():
    draw = random.Random(4)
    for _ in range(20):
        histogram = {draw.randint(1, 100): draw.randint(1, 50) for _ in range(draw.randint(0, 30))}
        plan = plan_sequences(histogram, 100)
        used = {}
        for count, inside in zip(plan.counts, plan.contents, strict=True):
            assert sum(inside) <= 100
            for length in inside:
                used[length] = used.get(length, 0) + count
        assert used == histogram


def test_repeated_passages_go_and_the_rest_stays(spark):
    draw = random.Random(6)
    long_line = prose(draw, 60)
    lines = [prose(draw, 6) for _ in range(12)]
    texts = [
        "first\n" + long_line + "\nown words", "second\n" + long_line + "\nother words", "\n".join(lines),
        "before\n" + "\n".join(lines) + "\nafter", "first", "first", None, "", "\n\n",
    ]
    rows = {r["doc_id"]: r for r in remove_repeated_passages(frame(spark, texts)).collect()}
    assert rows[1]["text"] == "second\nother words"
    assert [rows[i]["text"] for i in (0, 2, 4, 5, 6, 7, 8)] == [texts[i] for i in (0, 2, 4, 5, 6, 7, 8)]
    assert rows[3]["removed_chars"] > len("\n".join(lines)) / 2
    assert rows[3]["text"].startswith("before") and rows[3]["text"].endswith("after")


def test_passages_of_short_lines_go_whole(spark):
    draw = random.Random(12)
    texts, wanted = [], []
    for lines in (2, 3, 5, 6, 12) * 4:
        passage = "\n".join(prose(draw, 60 // lines + 1) for _ in range(lines))
        around = [prose(draw, draw.randint(5, 40)) for _ in range(4)]
        texts += [f"{around[0]}\n{passage}\n{around[1]}", f"{around[2]}\n{passage}\n{around[3]}"]
        wanted += [texts[-2], f"{around[2]}\n{around[3]}"]
    heading = "A common heading\n\n"
    plain = [heading + prose(draw, 45) for _ in range(4)]
    unspaced = "".join(chr(draw.randint(0x4E00, 0x9F00)) for _ in range(120))
    again = "\n".join([prose(draw, 25)] * 6)
    texts += [*plain, "a\n" + unspaced, "b\n" + unspaced, again]
    wanted += [*plain, "a\n" + unspaced, "b", "\n".join(again.split("\n")[:2])]
    rows = {r["doc_id"]: r["text"] for r in remove_repeated_passages(frame(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == wanted


def test_changed_names_and_numbers_are_caught(spark):
    question = "Alice buys 12 apples and then Alice gives 5 of them to her brother who already had three pears"
    reworded = question.replace("Alice", "Boris").replace("12", "31").replace("5", "8")
    mixed = question.replace("Alice", "Boris", 1)
    texts = ["intro text here " + question + " and more", reworded, mixed, "apples and pears", None, "", *["a b"] * 3]
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    found = find_contamination(frame(spark, texts), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} >= {(0, 1), (1, 1)}
    assert all(r["doc_id"] < 3 and r["covered"] < 1 for r in found if r["doc_id"] not in (0, 1))


def test_questions_are_found_in_any_case_and_length(spark):
    question = "Alice Brown buys 12 apples in Paris and then Alice Brown gives some of them to her brother in Rome"
    short, sums = "What is the capital of France?", "3 + 4 + 5 + 6 + 7 + 8 + 9 + 10 + 11"
    renamed = question.replace("Alice Brown", "Boris").replace("Paris", "New York").replace("Rome", "Los Angeles")
    texts = [question.upper(), question.lower(), renamed, f"Quiz: {short} Paris.", f"so {sums} is", "The capital of France", "3 + 4 + 5 + 6 + 7 + 8 + 9 + 10 + 12"]
    items = spark.createDataFrame([(1, question), (2, short), (3, sums)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_contamination(frame(spark, texts), items).collect()}
    assert found == {(0, 1), (1, 1), (2, 1), (3, 2), (4, 3)}


def test_fingerprints_follow_the_text(spark):
    draw = random.Random(8)
    base = prose(draw, 400)
    texts = [*ODD_TEXTS, base, base, base + " end", prose(draw, 400)]
    found = fingerprints(frame(spark, texts), ["doc_id"])
    prints = {r["doc_id"]: r["fingerprint"] for r in found.collect()}
    n = len(ODD_TEXTS)
    assert prints[n] == prints[n + 1] and prints[0] == prints[1]
    apart = lambda a, b: ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count()
    assert apart(n, n + 2) <= 3 < apart(n, n + 3)
    pairs = {(r["query"], r["found"]) for r in within_radius(found, found).collect()}
    assert pairs == {(prints[a], prints[b]) for a in prints for b in prints if apart(a, b) <= 3}


def test_following_document_wraps_round(spark):
    ids = [3, 900, 1003, 5000, 90000]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    rows = {r["doc_id"]: (r["next_id"], r["next_text"]) for r in with_following(docs).collect()}
    assert rows == {a: (b, f"t{b}") for a, b in zip(ids, ids[1:] + ids[:1], strict=True)}


def test_shards_hold_every_row_once(spark, tmp_path):
    docs = frame(spark, ODD_TEXTS * 5)
    write_shards(docs, str(tmp_path / "shards"), shards=3, bucket_bytes=20_000)
    rows = spark.read.parquet(str(tmp_path / "shards")).select("shard", "slot", "row.*").collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(3)}
    assert sorted(map(len, slots.values())) == [13, 13, 14]
    assert all(s == list(range(len(s))) for s in slots.values())
    digest = lambda rows: sorted(hashlib.md5(repr((r["doc_id"], r["text"])).encode()).hexdigest() for r in rows)
    assert digest(rows) == digest(docs.collect())


def test_shards_of_a_whole_table_and_of_none(spark, tmp_path):
    docs = frame(spark, ODD_TEXTS)
    for name, rows in (("some", docs), ("none", docs.limit(0))):
        rows.write.parquet(str(tmp_path / name / "documents.parquet"))
        found = {r["doc_id"]: r for r in document_shards(spark, str(tmp_path / name)).collect()}
        assert len(found) == rows.count()
        for row in rows.collect():
            content = (row["text"] or "").encode()
            assert (found[row["doc_id"]]["size"], found[row["doc_id"]]["text_crc32"]) == (len(content) + 1, zlib.crc32(content))
