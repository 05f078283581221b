"""Merkle manifests, packing by mixture and fill-in-the-middle texts, on small rows made up for the tests."""

import hashlib
import os
import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from stratiform.llm.byte_tokens import byte_ids
from stratiform.llm.fill_in_middle import fill_in_middle, with_original_text
from stratiform.llm.merkle_manifest import folded, merkle_proofs, row_digest
from stratiform.llm.mixture_packing import pack_mixture

ODD_TEXTS = [None, "", "\n", "\n\n", "one", "one\ntwo", "two <S> in text\nx", "é\r\n" * 3000, "x" * 30000, "<\n<P\n<"]
SCHEMA = "doc_id long, text string, source string, row int, position int, tokens string"


def frame(spark, texts, sources=("a",)):
    """Documents with further columns whose names an operator might use itself."""
    rows = [(i, t, sources[i % len(sources)], 1, 2, "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def fold_up(leaves):
    """Root of a list of digests, and the siblings of each on its way up."""
    paths, nodes = [[] for _ in leaves], [([i], leaf) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for first in range(0, len(nodes), 16):
            run = nodes[first : first + 16]
            for place, (members, _) in enumerate(run):
                for i in members:
                    paths[i].append(("".join(h for _, h in run[:place]), "".join(h for _, h in run[place + 1 :])))
            above.append((sum((m for m, _ in run), []), sha(*(h for _, h in run))))
        nodes = above
    return nodes[0][1], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "": 16, "b": 4097 + 16, "é": 1, "z": 300}])
def test_merkle_tree_equals_one_built_in_turn(spark, sizes):
    leaves = {group: [sha(str(group), str(i)) for i in range(size)] for group, size in sizes.items()}
    rows = [(group, i, leaf, 5) for group, own in leaves.items() for i, leaf in enumerate(own)]
    random.Random(1).shuffle(rows)
    found = merkle_proofs(spark.createDataFrame(rows, "group string, key long, leaf string, other int")).collect()
    names = sorted(leaves, key=lambda g: b"" if g is None else b"=" + g.encode())
    trees = {group: fold_up(own) for group, own in leaves.items()}
    root, above = fold_up([trees[group][0] for group in names])
    assert len(found) == len(rows) and {r["root"] for r in found} == {root}
    for r in found:
        subroot, paths = trees[r["group"]]
        assert r["subroot"] == subroot and r["other"] == 5
        assert [tuple(level) for level in r["path"]] == paths[r["key"]] + above[names.index(r["group"])]


def test_only_the_original_row_leads_to_the_root(spark):
    docs = frame(spark, [*ODD_TEXTS, *ODD_TEXTS], [None, "a", "b"]).union(frame(spark, ["again"] * 3).withColumn("doc_id", F.lit(None)))
    columns = [F.col("doc_id"), F.col("text")]
    leaves = docs.select(F.col("source").alias("group"), F.col("doc_id").alias("key"), row_digest(columns).alias("leaf"), "text")
    changed = F.concat(F.lit("2:"), F.coalesce(F.col("text"), F.lit("-")))
    rows = merkle_proofs(leaves).select(folded(F.col("leaf"), F.col("path")) == F.col("root"), folded(F.sha2(changed, 256), F.col("path")) == F.col("root"))
    assert [tuple(r) for r in rows.collect()] == [(True, False)] * 23
    assert merkle_proofs(leaves.limit(0)).count() == 0


def test_texts_are_rebuilt_from_their_rearranged_form(spark):
    draw = random.Random(2)
    texts = ODD_TEXTS + ["\n".join("".join(draw.choices("ab é<>PSM", k=draw.randint(0, 9))) for _ in range(draw.randint(1, 9))) for _ in range(300)]
    rows = {r["doc_id"]: r for r in with_original_text(fill_in_middle(frame(spark, texts), percent=80)).collect()}
    assert len(rows) == len(texts) and {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        text, r = text or "", rows[i]
        assert r["original_text"] == text
        assert r["lines"] == text.count("\n") + (text[-1:] not in ("", "\n"))
        if r["form"] == "plain":
            assert r["text"] == text and r["prefix_chars"] is None
            continue
        cuts = r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]
        prefix, middle, suffix = text[: cuts[0]], text[cuts[0] : cuts[1]], text[cuts[1] :]
        assert prefix[-1:] in ("", "\n") or not middle + suffix
        assert r["text"] == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r["form"] == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert with_original_text(fill_in_middle(frame(spark, ["a"]).limit(0))).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(frame(spark, ["a"]), sentinels=("<P>", "<P<", "<M>"))


def token_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]


def packed(spark, docs, **options):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_mixture(docs, path, **options).orderBy("doc_id", "start").collect()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_mixed_sequences_hold_every_token_once(spark):
    draw = random.Random(3)
    texts = [*ODD_TEXTS, "a  b  c <|endoftext|> d. \n e", *(" ".join(draw.choices("the of and x1 It's, — 3.5".split(), k=draw.randint(1, 900))) for _ in range(150))]
    rows = packed(spark, frame(spark, texts, ["a", "a", None, "b", ""]), capacity=512)
    found, sequences = {i: [] for i in range(len(texts))}, {}
    for r in rows:
        ids = [int.from_bytes(r["ids"][i : i + 4], "little") for i in range(0, len(r["ids"]), 4)]
        assert r["start"] == len(found[r["doc_id"]]) and len(ids) == r["length"]
        found[r["doc_id"]] += ids
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert list(found.values()) == token_ids(texts)
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]]
        assert ends[-1].bit_count() == 1 and ends[-1] <= 512
    assert packed(spark, frame(spark, ["a"]).limit(0)) == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_encoder_remembers_no_texts():
    ids = byte_ids(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" ".join(f"w{i}é{j}" for j in range(100)) for i in range(200)]
    tracemalloc.start()
    try:
        found = [len(ids.of_text(text)) // ids.width + 1 for text in texts]
        assert tracemalloc.get_traced_memory()[0] < 200_000
    finally:
        tracemalloc.stop()
    assert found == [len(one) for one in token_ids(texts)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_sequences_follow_the_target_shares(spark):
    docs = frame(spark, [" word" * 700] * 90, ["a", "b", "c"])
    targets = {"a": 0.5, "b": 0.3, "c": 0.2}
    taken = {}
    for r in packed(spark, docs, targets=targets):
        source = "abc"[r["doc_id"] % 3]
        taken[r["sequence_id"], source] = taken.get((r["sequence_id"], source), 0) + r["length"]
    # Source a is the first to run out, after 20 of the 30 sequences; shares hold until then.
    for sequence in range(19):
        for source, share in targets.items():
            assert abs(taken.get((sequence, source), 0) - 2048 * share) <= 300
    with pytest.raises(ValueError):
        packed(spark, docs, targets={"a": 1.0, "b": 1.0})
