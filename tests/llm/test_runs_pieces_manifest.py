"""Runs, SentencePiece ids and the dataset manifest against plain Python; all texts are made up here."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from demandscore.llm.hashing import words_of
from demandscore.llm.manifest import dataset_manifest, digest, folded, siblings
from demandscore.llm.periodic_runs import collapse_runs, runs_of
from demandscore.llm.piece_encoding import PieceEncoder, decode_pieces, encode_pieces
from tests.llm.texts import words


def plain_runs(text, min_words):
    """Every lag's stretches of equal words, without those that have a smaller period."""
    found = []
    for period in range(1, len(text) // 3 + 1):
        at = period
        while at < len(text):
            end = at
            while end < len(text) and text[end] == text[end - period]:
                end += 1
            start, length = at - period, end - at + period
            run = text[start:end]
            if length >= max(min_words, 3 * period) and not any(run[k:] == run[:-k] for k in range(1, period)):
                found.append((start, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(draw):
    text = []
    while len(text) < draw.choice([0, 5, 60, 150]):
        part = [draw.choice("ab" if draw.random() < 0.6 else "abcdefg") for _ in range(draw.randint(1, 14))]
        text += (part * draw.randint(1, 7))[:draw.randint(1, 90)]
    return text


@pytest.mark.parametrize("min_words", [3, 4, 7, 10, 24, 25])
def test_runs_equal_those_of_every_lag(min_words):
    draw, total = random.Random(min_words), 0
    for _ in range(100):
        texts = [repetitive(draw) for _ in range(4)]
        table = words_of(pa.array([" ".join(t) for t in texts]))
        wanted = [(start + table.first[i], *rest) for i, t in enumerate(texts) for start, *rest in plain_runs(t, min_words)]
        assert list(map(tuple, runs_of(table, min_words).tolist())) == wanted
        total += len(wanted)
    assert total > 50


def test_one_word_a_million_times_is_one_run():
    assert runs_of(words_of(pa.array(["x " * 1_000_000, "y"])), 24).tolist() == [[0, 1_000_000, 1]]


def test_collapsing_keeps_the_first_copy(spark, odd, none):
    draw = random.Random(1)
    more = spark.createDataFrame([(i, " ".join(repetitive(draw))) for i in range(60)], "doc_id long, text string")
    for table in (more, odd.select("doc_id", "text")):
        wanted = Counter()
        for doc_id, text in table.collect():
            own = words(text)
            runs = plain_runs(own, 24) if len(own) < 1000 else []
            gone = {k for start, length, period in runs for k in range(start + period, start + length)}
            wanted[doc_id, len(own), tuple(runs), " ".join(w for k, w in enumerate(own) if k not in gone)] += 1
        found = Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.kept) for r in collapse_runs(table).collect())
        assert found == wanted
    assert collapse_runs(none).collect() == []


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_are_those_of_the_library(model):
    library, encoder, draw = SentencePieceProcessor(model_file=model), PieceEncoder(model), random.Random(2)
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    signs = [" ", "▁", "a", "b", "t", "h", "e", "\n", "é", "中", "文", "\t", "1", ".", "<", "s", ">", "​", "😀", "A", "̈", "\x00"]
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(0, 40))) for _ in range(2000)]
    texts += ["".join(draw.choice(pieces) for _ in range(draw.randint(1, 12))) for _ in range(5000)]
    texts += ["a" * 5001, " " * 200, "ab" * 5000, "".join(pieces[:20000]), "<s> </s> <0x0A>"]
    for text, ids in zip(texts, encoder(texts)):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text, add_eos=True)


def test_pieces_round_trip_and_other_columns_stay(spark, odd, none, model):
    library = SentencePieceProcessor(model_file=model)
    encoded = encode_pieces(odd, model).withColumn("n_chars", F.size("ids"))
    found = Counter((r.doc_id, r.n_chars, r.text) for r in decode_pieces(encoded, model).collect())
    assert found == Counter((r.doc_id, len(library.encode(r.text or "", add_eos=True)), r.text or "") for r in odd.collect())
    assert decode_pieces(encode_pieces(none, model), model).collect() == []
    assert decode_pieces(spark.createDataFrame([(None,), ([],)], "ids array<int>"), model).collect() == [("",), ("",)]


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root of a tree, and the siblings before and after each leaf's way up."""
    ways, level = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for at in range(0, len(level), 2):
            pair = level[at:at + 2]
            for k, (_, below) in enumerate(pair):
                for i in below:
                    ways[i].append(("".join(d for d, _ in pair[:k]), "".join(d for d, _ in pair[k + 1:])))
            above.append((hashed(*(d for d, _ in pair)), [i for _, below in pair for i in below]))
        level = above
    return level[0][0], ways


@pytest.mark.parametrize("block", [2, 8, 1024])
def test_manifest_equals_hashing_level_by_level(odd, block):
    columns = ["doc_id", "source", "n_chars", "text"]
    rows, groups = odd.collect(), {}
    for r in rows:
        leaf = hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[c] for c in columns)))
        groups.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id or 0, leaf))
    order = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: plain_tree([leaf for _, _, leaf in sorted(groups[g])]) for g in order}
    root, tops = plain_tree([trees[g][0] for g in order])
    wanted = Counter()
    for g, top in zip(order, tops):
        for (known, doc_id, leaf), way in zip(sorted(groups[g]), trees[g][1]):
            wanted[g, doc_id if known else None, leaf, trees[g][0], root, tuple(way + top)] += 1
    found = dataset_manifest(odd, columns, group="source", block=block)
    assert Counter((r.group, r.key, r.leaf, r.subroot, r.root, tuple(map(tuple, r.witness))) for r in found.collect()) == wanted


def test_only_unchanged_rows_fold_into_the_root(spark, docs, none):
    columns = ["doc_id", "source", "n_chars", "text"]
    claimed = docs.withColumn("claim", digest(*(F.col(c) + (F.col("doc_id") % 2) if c == "n_chars" else F.col(c) for c in columns)))
    found = dataset_manifest(claimed, columns, group="source", carry=["claim"], block=4)
    folds = found.select("key", (folded(F.col("carried.claim"), F.col("witness")) == F.col("root")).alias("fits"))
    assert {r.key: r.fits for r in folds.collect()} == {r.doc_id: r.doc_id % 2 == 0 for r in docs.collect()}
    assert dataset_manifest(none, columns, group="source").collect() == []
    one = dataset_manifest(docs.where("doc_id = 1"), columns, group="source").select("leaf", "subroot", "root", siblings(F.col("witness"))).first()
    assert one[0] == one[1] == one[2] and one[3] == ""
    with pytest.raises(ValueError):
        dataset_manifest(docs, columns, block=3)
