"""Every operation on small tables, made up here, against plain Python; odd rows included."""

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandscore.llm.class_model import CLASSES, fit_class_model, score_texts
from demandscore.llm.decontaminate import closest, find_benchmark_items, masks, without_benchmark_items
from demandscore.llm.embedding_join import embedding_join
from demandscore.llm.hashing import HASHED_BYTES, SLICE_BYTES, words_of
from demandscore.llm.line_dedup import line_dedup
from demandscore.llm.mixing import in_training_order, mix_sources, mixed_documents
from demandscore.llm.ngram_join import _counts, may_link, ngram_join, one_of_each, shingle_sets, sketches
from demandscore.llm.quality import features, fit_quality, score_quality
from demandscore.llm.queries import source_mix
from demandscore.llm.substring_dedup import substring_dedup
from demandscore.llm.token_files import WordEncoder, pack, read_token_files, unpack, write_token_files
from demandscore.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.texts import words

def reached(ids, links):
    group = {i: i for i in ids}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        group[b] = a
    return {i: top(i) for i in ids}


def test_hashing_a_slice_of_texts_takes_little_memory():
    line = " ".join(str(7919 * i % 100_000) for i in range(1000))
    texts = pa.array([line] * (SLICE_BYTES // len(line)) + ["y" * 2 * HASHED_BYTES + " " + line])
    tracemalloc.start()
    hashes = words_of(texts).hashes
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 24 * SLICE_BYTES
    alone = words_of(pa.array([line])).hashes
    assert (hashes[: 1000 * (len(texts) - 1)].reshape(-1, 1000) == alone).all() and (hashes[-1000:] == alone).all()


def test_counting_repeated_shingles_takes_little_memory():
    shingles = np.random.default_rng(3).integers(0, 2**64, 1 << 20, dtype=np.uint64)
    assert _counts([shingles[:0]]).to_pylist() == [{"shingle": None, "n": 0, "n_distinct": 0}]
    held = [shingles, shingles[: 1 << 19], shingles[:3]]
    tracemalloc.start()
    rows = _counts(held)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not held and most < 5 * shingles.nbytes
    counts = Counter(shingles[: 1 << 19].view(np.int64).tolist() * 2 + shingles[:3].view(np.int64).tolist())
    assert dict(zip(rows["shingle"].to_pylist(), rows["n"].to_pylist())) == {**counts, None: len(shingles) + (1 << 19) + 3}
    assert rows["n_distinct"].to_pylist() == [len(shingles)] + [0] * (1 << 19)


def test_ngram_join_equals_all_pairs(docs):
    sets = {}
    for row in docs.collect():
        w = words(row.text, lower=True)
        sets[row.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    groups = reached(sets, links)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join(docs).collect()}
    assert found == {i: (len(s), groups[i]) for i, s in sets.items()}
    assert len(set(groups.values())) < len(sets)


def test_texts_with_enough_words_of_their_own_meet_no_other(spark, monkeypatch):
    from demandscore.llm import ngram_join as module

    met, promising = [], module._promising
    monkeypatch.setattr(module, "_promising", lambda brief, *more: met.append(brief.count()) or promising(brief, *more))
    # Made up: ten texts at a time share a passage, and each has 120 words that no other has.
    rows = [(i, " ".join([*(f"shared{i // 10}x{k}" for k in range(60)), *(f"own{i}x{k}" for k in range(120))])) for i in range(100)]
    found = ngram_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert met == [0] and all(r.component_id == r.doc_id for r in found)


def test_sketches_never_rule_out_a_link(docs):
    texts = pa.array([r.text for r in docs.collect()])
    owner, hashes = shingle_sets(words_of(texts, fold_case=True), 5)
    sets = [set(hashes[owner == i].tolist()) for i in range(len(texts))]
    bits, sizes = sketches(owner, hashes, len(texts)).view(np.uint64), np.array([len(s) for s in sets])
    kept = linked = 0
    for i, one in enumerate(sets):
        near = may_link(bits[i], sizes[i], bits, sizes, 80)
        for j in np.flatnonzero(sizes):
            if one and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                assert near[j]
                linked += 1
        kept += near[sizes > 0].sum() if one else 0
    assert len(texts) < linked + 50 and kept < 2 * linked


def test_large_groups_of_copies_are_not_compared_with_each_other(spark, monkeypatch):
    from demandscore.llm import ngram_join as module

    draw, rows, compared = np.random.default_rng(4), [], []
    # Made-up pages: two groups of near copies that share a passage, which brings them into one family.
    passage = [f"p{i}" for i in range(40)]
    for group in range(2):
        page = [f"g{group}w{i}" for i in range(120)]
        for i in range(60):
            text = page.copy()
            text[int(draw.integers(120))] = f"new{group}x{i}"
            rows.append((2 * i + group, " ".join(passage + text)))
    pairs = module._pairs_of_blocks
    monkeypatch.setattr(module, "BLOCK_SETS", 8)
    monkeypatch.setattr(module, "PIVOTS", 4)
    monkeypatch.setattr(module, "LONG_LIST", 16)
    monkeypatch.setattr(module, "_pairs_of_blocks", lambda packed: compared.append(pairs(packed)) or compared[-1])
    found = ngram_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id % 2, r.component_id) for r in found} == {(0, 0), (1, 1)}
    assert compared
    mixed = "exists(a, x -> exists(b, y -> x.doc_id % 2 != y.doc_id % 2))"
    assert not any(both.where(mixed).count() for both in compared if "shingles" in both.schema["a"].dataType.elementType.names)


def test_ngram_join_keeps_odd_rows_and_one_of_each_group(odd, none):
    found = ngram_join(odd).collect()
    assert len(found) == odd.count()
    assert all((r.component_id is None) == (r.doc_id is None) for r in found)
    kept = one_of_each(odd)
    assert kept.columns == odd.columns
    ids = [r.doc_id for r in kept.where("doc_id is not null").collect()]
    assert len(ids) == len(set(ids)) and set(ids) == {r.component_id for r in found if r.doc_id is not None}
    assert kept.where("doc_id is null").count() == odd.where("doc_id is null").count()
    assert ngram_join(none).collect() == []


def plain_passages(rows, window):
    count = Counter()
    for _, text in rows:
        w = words(text)
        count.update(tuple(w[i:i + window]) for i in range(len(w) - window + 1))
    for doc_id, text in rows:
        w = words(text)
        gone = set()
        for i in range(len(w) - window + 1):
            if count[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        yield doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


@pytest.mark.parametrize("window", [6, 35])
def test_substring_dedup_equals_counting_every_window(docs, odd, none, window):
    for table in (docs, odd, none):
        rows = [(r.doc_id, r.text) for r in table.collect()]
        assert Counter(map(tuple, substring_dedup(table, window).collect())) == Counter(plain_passages(rows, window))


@pytest.mark.parametrize("n_words", [1, 5, 6, 34])
def test_substring_dedup_keeps_a_short_text_alone_in_its_table(spark, n_words):
    text = " ".join("abcdefghijklmnopqrstuvwxyz01234567"[:n_words])
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [tuple(r) for r in substring_dedup(table).collect()] == [(1, n_words, 0, text)]


def plain_lines(rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    held = {}
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            held.setdefault(k, []).append(-1 if doc_id is None else doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        own = -1 if doc_id is None else doc_id
        left = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or own == max(held[key(x)])]
        yield doc_id, len(lines), len(lines) - len(left), "\n".join(left)


def test_line_dedup_equals_counting_every_line(docs, odd, none):
    for table in (docs, odd, none):
        rows = [(r.doc_id, r.text) for r in table.collect()]
        assert Counter(map(tuple, line_dedup(table).collect())) == Counter(plain_lines(rows))


def test_edit_distance_equals_the_full_table():
    draw = np.random.default_rng(5)
    for _ in range(200):
        pattern, text = ("".join(draw.choice(list("abc"), draw.integers(a, 12))) for a in (1, 0))
        for anchored in (False, True):
            row = [0 if not anchored else j for j in range(len(text) + 1)]
            for i, p in enumerate(pattern, 1):
                new = [i]
                for j, t in enumerate(text, 1):
                    new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
                row = new
            distance, end = closest(masks(pattern), len(pattern), text, anchored)
            assert distance == min(row) and row[end] == distance


def test_benchmark_items_are_found_with_edits(spark, docs, odd, none):
    # Made-up benchmark items; each leak below differs from its item by the edits named.
    item = "which of the seven planets named here has the longest day and the shortest year of them all"
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, ""), (1, item)], "item_id long, text string")
    leaks = [(900, f"before {item.upper()} after", 0), (901, f"x {item.replace('planets', 'planet').replace(' ', '  ')}", 1),
             (902, item.replace("seven", "zeven").replace("longest", "lungest"), 2)]
    clean = [(903, item[:40], 0), (904, "which of the seven has the longest name", 0), (None, item, 0)]
    extra = spark.createDataFrame([(i, t) for i, t, _ in leaks + clean], "doc_id long, text string")
    table = docs.select("doc_id", "text").union(extra)
    found = {(r.doc_id, r.item_id, r.distance) for r in find_benchmark_items(table, benchmark).collect()}
    assert found == {(i, 1, d) for i, _, d in leaks} | {(None, 1, 0)}
    left = without_benchmark_items(table, benchmark)
    assert left.columns == table.columns and left.count() == table.count() - 4
    assert find_benchmark_items(none, benchmark).collect() == []
    assert find_benchmark_items(odd, benchmark.limit(0)).collect() == []


def test_short_benchmark_items_are_found_as_whole_words(spark):
    # Made-up questions and texts.
    benchmark = spark.createDataFrame([(1, "Who ate  the pie?"), (2, "is it art"), (3, " ")], "item_id long, text string")
    texts = ["He asked: \"who ate the PIE?\"", "who ate the pies?", "is it artful? this is it art", "this it art", "is it artful", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [tuple(r) for r in find_benchmark_items(table, benchmark).orderBy("doc_id").collect()]
    assert found == [(0, 1, 0, "who ate the pie?"), (2, 2, 0, "is it art")]
    assert without_benchmark_items(table, benchmark).count() == len(texts) - 2


def test_mix_takes_each_source_to_its_target(docs, odd, none):
    for table in (docs, odd):
        rows = mix_sources(table).collect()
        sizes, taken, target = Counter(), Counter(), {}
        for r in rows:
            sizes[r.source] += r.size
            taken[r.source] += r.taken
            target[r.source] = r.target
            assert 0 <= r.taken <= 3 * r.size
        assert len(rows) == table.count()
        order = sorted(sizes, key=lambda s: (s is None, s))
        weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
        left, open_, wanted = sum(sizes.values()), set(order), {}
        while True:
            unit = left / sum(weight[s] for s in open_)
            over = {s for s in open_ if unit * weight[s] > 3 * sizes[s]}
            if not over:
                break
            wanted |= {s: 3 * sizes[s] for s in over}
            left -= sum(3 * sizes[s] for s in over)
            open_ -= over
        wanted |= {s: unit * weight[s] for s in open_}
        for s in order:
            assert target[s] == pytest.approx(wanted[s]) and abs(taken[s] - target[s]) <= 1
        again = mix_sources(table.repartition(5)).select("doc_id", "taken", "size").collect()
        assert Counter(map(tuple, again)) == Counter((r.doc_id, r.taken, r.size) for r in rows)
    assert mix_sources(none).collect() == []


def test_training_order_follows_the_schedule(spark, docs):
    knots = [("s0", 0.0, 1.0), ("s0", 1.0, 0.0), ("s1", 0.0, 0.0), ("s1", 0.5, 0.0), ("s1", 1.0, 2.0)]
    schedule = spark.createDataFrame(knots, "source string, at double, weight double")
    rows = in_training_order(mix_sources(docs, schedule)).collect()
    assert {r.source for r in rows} == {"s0", "s1"}
    assert min(r.position for r in rows if r.source == "s1") >= 0.5
    assert [r.position for r in rows] == sorted(r.position for r in rows)
    for r in rows:
        assert 0 <= r.position <= 1
    mixed = mixed_documents(docs, schedule)
    assert mixed.columns == docs.columns
    whole = {r.doc_id: r for r in docs.collect()}
    assert any(r.words < r.size for r in rows)
    assert all(r == whole[r.doc_id] for r in mixed.collect())
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(r.doc_id for r in rows if 2 * r.words >= r.size)


def test_mix_accepts_any_column_name(docs):
    table = docs.select("doc_id", "text", "source", *[F.lit(1).alias(c) for c in ("none", "carried", "takes", "position", "at")])
    mixed = mixed_documents(table)
    assert mixed.columns == table.columns and mixed.count() > 0


def test_source_mix_gives_every_document_its_positions(spark, odd, scratch_dir):
    odd.write.parquet(f"{scratch_dir}/documents.parquet")
    rows = source_mix(spark, scratch_dir).collect()
    assert len(rows) == odd.count()
    taken = [r for r in rows if r.taken]
    assert rows[:len(taken)] == taken and 0 < len(taken) < len(rows)
    assert all(r.position is None and r.repeated_at == [] for r in rows[len(taken):])
    assert [r.position for r in taken] == sorted(r.position for r in taken)
    each = Counter((r.doc_id, r.position) for r in in_training_order(mix_sources(odd)).collect())
    assert Counter((r.doc_id, at) for r in taken for at in [r.position, *r.repeated_at]) == each


def test_embedding_join_equals_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(60, 24))
    made = np.concatenate([base, base[:30] + 0.06 * draw.normal(size=(30, 24)), base[:10] * 3, np.repeat(base[:1], 40, 0) + 0.05 * draw.normal(size=(40, 24))])
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 0.0], [1.0, 0.01]]
    rows = [(i, v) for i, v in enumerate([*map(list, made.tolist()), *odd])]
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    links = [(i, j) for i, j in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.95, 1)))] + [(len(rows) - 2, len(rows) - 1)]
    number, groups = Counter(i for link in links for i in link), reached(range(len(rows)), links)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("label", F.lit(1))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_join(table).collect()}
    assert found == {i: (number[i], groups[i], groups[i] == i) for i in range(len(rows))}
    more = table.union(table.limit(3)).union(spark.createDataFrame([(None, [1.0] * 24, 1)], table.schema))
    assert embedding_join(more).count() == more.count()
    assert embedding_join(table.limit(0)).collect() == []


@pytest.mark.parametrize("tile", [7, 64, 1024])
def test_scaled_copies_count_once_in_tiles_of_any_size(spark, monkeypatch, tile):
    # Copies that differ only by a factor are 0 apart but for rounding, in every block.
    monkeypatch.setattr("demandscore.llm.embedding_join.TILE", tile)
    base = np.random.default_rng(8).normal(size=(50, 24))
    rows = [(i, v) for i, v in enumerate(np.concatenate([base * k for k in (1.0, 3.0, 0.7, 1e-9, 1e9)]).tolist())]
    found = embedding_join(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id % 50 == r.component_id, r.n_links) for r in found} == {(True, 4)}


def test_vectors_are_sent_to_as_many_tasks_however_many_there_are(spark, monkeypatch):
    frame = type(spark.range(1))

    sent, join = [], frame.join

    def counted(left, right, *how):
        if "a" in left.columns and "b" in right.columns:
            sent.append(left.select(F.sum(F.size("a"))).first()[0] + right.select(F.sum(F.size("b"))).first()[0])
        return join(left, right, *how)

    monkeypatch.setattr("demandscore.llm.embedding_join.TILE", 4)
    monkeypatch.setattr(frame, "join", counted)
    made = 1 + 0.01 * np.random.default_rng(3).normal(size=(800, 24))
    for size in (200, 800):
        found = embedding_join(spark.createDataFrame(list(enumerate(made[:size].tolist())), "vec_id long, embedding array<double>")).collect()
        assert {(r.component_id, r.n_links) for r in found} == {(0, size - 1)}
    assert 0 < sent[1] <= 4 * sent[0]


def test_token_files_give_back_every_id(spark, odd, none, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    write_token_files(odd, f"{scratch_dir}/odd", path)
    rows = sorted(read_token_files(spark, f"{scratch_dir}/odd").collect(), key=lambda r: r.start)
    start = 0
    for r in rows:
        assert r.start == start and len(r.ids) == 4 * r.n_tokens
        start += r.n_tokens
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in odd.collect()), key=lambda i: (i is not None, i))
    ids = Counter((r.doc_id, zlib.crc32(r.ids)) for r in rows)
    plain = (np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4") for r in odd.collect())
    assert ids == Counter((r.doc_id, zlib.crc32(x.tobytes())) for r, x in zip(odd.collect(), plain))
    write_token_files(none, f"{scratch_dir}/none", path)
    assert read_token_files(spark, f"{scratch_dir}/none").collect() == []


def test_words_are_encoded_by_parts_only_where_the_tokenizer_keeps_them_apart(scratch_dir):
    from tokenizers import Tokenizer, pre_tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = WordEncoder(path)
    encoder(pa.array(["Word word. (word) WORD!? word-word word2027"]))
    assert {w for w in encoder.known if "word" in w.lower()} == {"word"}

    other = Tokenizer.from_file(path)
    other.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    other.save(f"{scratch_dir}/joined.json")
    named = Tokenizer.from_file(path)
    named.add_tokens(["word"])
    named.save(f"{scratch_dir}/named.json")
    # Made-up texts of pieces that are easily cut or folded wrongly: endings, special tokens, combining marks, odd spaces.
    pieces = ["word", "Word", "K", "'s", "'LL", "'", "19", "½", "é", "É", "H\u0331", "\u0338", "=", "<|endoftext|>", "<|ENDOFTEXT|>", "|", ".", "?!", "-", "—", "\xa0", " ", "\n", "中", "Σ"]
    chosen = np.random.default_rng(11).integers(0, len(pieces), (3000, 7))
    texts = ["", None, " ", *("".join(pieces[i] for i in row) for row in chosen)]
    for file in (path, f"{scratch_dir}/joined.json", f"{scratch_dir}/named.json"):
        plain = Tokenizer.from_file(file).encode_batch([t or "" for t in texts], add_special_tokens=False)
        assert WordEncoder(file)(pa.array(["before", *texts]).slice(1)) == [np.array(e.ids, "<u4").tobytes() for e in plain]


def test_byte_planes_round_trip():
    for n in (0, 1, 65536, 65537, 200_000):
        ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        assert (unpack(pack(ids)) == ids).all()


def test_class_model_adds_up_and_beats_single_words(spark, odd, none):
    draw = np.random.default_rng(2)
    # Made-up sentences: words of one kind always follow words of the other.
    kinds = [[f"{k}{i}" for i in range(30)] for k in "ab"]
    rows = [(i, " ".join(str(draw.choice(kinds[j % 2])) for j in range(40))) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_class_model(texts.where("doc_id < 250"))
    held = score_texts(texts.where("doc_id >= 250"), model).agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.85 * held[1]
    learned, everything = Counter(), [(r.doc_id, r.text) for r in odd.collect()]
    for _, text in everything:
        learned.update([*words(text, lower=True), None])
    total, distinct = sum(learned.values()), len(learned)
    model = fit_class_model(odd)
    assert (model.n_tokens, model.n_distinct) == (total, distinct)
    found = sorted(map(tuple, score_texts(odd, model).select("n_tokens", "n_known", "base_score").collect()))
    base = [[np.log10((learned[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in [*words(t, lower=True), None]] for _, t in everything]
    np.testing.assert_allclose(found, sorted((len(b), len(b), sum(b)) for b in base))
    assert score_texts(none, model).collect() == []
    assert score_texts(odd, fit_class_model(none)).agg(F.sum("n_known")).first()[0] == 0


def test_class_model_scores_are_probabilities(spark):
    draw = np.random.default_rng(9)
    texts = [" ".join(f"{'ab'[j % 2]}{int(draw.zipf(1.5)) % 200}" for j in range(draw.integers(1, 60))) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_class_model(table.where("doc_id < 250"))
    known = {np.int64(r.word).astype(np.uint64).item(): (r.n, r["class"]) for r in model.table.collect()}
    total, size, rare, end = model.class_total, model.class_words, CLASSES, CLASSES + 1

    def chance(n, own):
        return (n + 0.1) / (total[own] + 0.1 * (size[own] + (own == rare)))

    in_class = np.zeros(CLASSES + 1)
    for n, own in known.values():
        in_class[own] += chance(n, own)
    in_class[rare] += chance(0, rare)  # any unseen word
    np.testing.assert_allclose((10 ** model.after)[:, :end] @ in_class + 10 ** model.after[:, end], 1)
    for r in score_texts(table, model).where("doc_id % 7 = 0").collect():
        before, score = end, 0.0
        for word in words_of(pa.array([texts[r.doc_id]])).hashes.tolist():
            n, own = known.get(word, (0, rare))
            score += model.after[before, own] + np.log10(chance(n, own))
            before = own
        assert r.score == pytest.approx(score + model.after[before, end])


def test_class_model_does_not_depend_on_how_many_words_are_sent(spark):
    draw = np.random.default_rng(6)
    # Made-up sentences of words of two kinds in turn, more words than exchange puts into classes.
    rows = [(i, " ".join(f"{'ab'[j % 2]}{int(draw.zipf(1.3)) % 4000}" for j in range(120))) for i in range(500)] + [(500, None), (501, "never seen")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    most, least = (fit_class_model(texts.where("doc_id < 400"), n) for n in (1 << 18, 0))
    assert len(least.words) < len(most.words) == most.n_distinct - 1
    np.testing.assert_allclose(least.after, most.after)
    a, b = (np.array(sorted(map(tuple, score_texts(texts, m).collect()))) for m in (most, least))
    np.testing.assert_allclose(a, b)
    learned = Counter(w for i, t in rows[:400] for w in words(t, lower=True))
    classes = Counter(r["class"] < 40 for r in least.table.where("n > 1").collect())
    assert classes[True] > 0.99 * sum(n > 1 for n in learned.values()) > 2048


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: some hold one of three made-up insults, others shout and repeat themselves."""
    draw = np.random.default_rng(4)
    vocabulary, rows = [f"w{i}" for i in range(300)], []
    for i in range(900):
        text, toxic, bad = list(draw.choice(vocabulary, 60)), i % 3 == 0, i % 5 == 0
        if toxic:
            for at in draw.integers(0, 60, 4):
                text[at] = str(draw.choice(["grumpkin", "snorfle", "blatwit"]))
        rows.append((i, " ".join(text).upper() + "!!! " * 20 if bad else " ".join(text), int(toxic), int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int").cache()


@pytest.mark.parametrize("fit, score, label, column, least", [
    (fit_toxicity, score_toxicity, "toxic", "toxicity", 0.5), (fit_quality, score_quality, "quality", "quality_score", 0.3)])
def test_scores_follow_held_out_labels(labelled, odd, none, fit, score, label, column, least):
    model = fit(labelled.select("doc_id", "text"), labelled.where("doc_id < 700").select("doc_id", label))
    held = score(labelled.where("doc_id >= 700"), model).withColumn("right", (F.col(column) >= least) == (F.col(label) == 1))
    assert held.agg(F.avg(F.col("right").cast("int"))).first()[0] > 0.95
    found = score(odd, model)
    assert found.count() == odd.count() and found.where(f"{column} is null or isnan({column}) or not {column} between 0 and 1").count() == 0
    assert score(none, model).collect() == []
    blank = fit(none, labelled.select("doc_id", label).limit(0))
    assert score(odd, blank).where(f"{column} is null or {column} < {least}").count() == 0


def test_few_toxic_labels_among_many_suffice(labelled):
    rare = labelled.where("doc_id < 700 and (toxic = 0 or doc_id % 7 = 0)").select("doc_id", "toxic")
    found = score_toxicity(labelled.where("doc_id >= 700"), fit_toxicity(labelled.select("doc_id", "text"), rare)).where("toxicity >= 0.5")
    toxic = labelled.where("doc_id >= 700 and toxic = 1").count()
    assert found.where("toxic = 1").count() > 0.9 * toxic and found.where("toxic = 0").count() < 0.05 * toxic


def test_quality_threshold_comes_from_all_labelled_texts(labelled):
    model = fit_quality(labelled.select("doc_id", "text"), labelled.select("doc_id", "quality"), max_texts=100)
    rows = labelled.collect()
    scores = np.clip((features(pa.array([r.text for r in rows])) - model.centre) / model.scale, -8, 8) @ model.weights
    assert model.threshold == pytest.approx(np.quantile(scores, np.mean([r.quality == 0 for r in rows])))


def test_digests_are_of_the_kept_text(docs):
    kept = line_dedup(docs).select("kept", F.sha2("kept", 256).alias("digest")).first()
    assert kept.digest == hashlib.sha256(kept.kept.encode()).hexdigest()
