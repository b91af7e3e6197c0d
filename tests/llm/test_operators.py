"""Each operator against a brute-force version, a library or a round trip, on small rows with odd cases."""

import os
from collections import Counter
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulon.llm import blocks, chat, log_bilinear, minhash, mixing, near_duplicates, pieces, quality, sharding, simhash, token_files, topk
from tabulon.session import fresh_shared_path, ship_package

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa la mu nu xi omicron pi rho sigma tau".split()


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    ship_package(spark)


@pytest.fixture(scope="module")
def texts():
    """Random texts made up for the tests, with near copies, and odd ones."""
    random = np.random.default_rng(3)
    out = [" ".join(random.choice(WORDS, random.integers(20, 80))) for _ in range(40)]
    for i in range(20):
        words = out[i].split()
        words[random.integers(len(words))] = "changed"
        out.append(" ".join(words))
    return [*out, out[0], out[0].upper(), None, "", " \n", "one", "ONE", "x" * 70, "日本語 \x00 a  b ", "▁ <|endoftext|> ,. a.", "long " * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "s1"), rows[5], (5, "same id", "s0")], "doc_id long, text string, source string").repartition(3)


def empty(docs):
    return docs.where("false")


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def all_pairs_classes(docs, width):
    """How many rows have each (doc_id, set size, class), by comparing all pairs."""
    rows = [(r.doc_id, shingles(r.text, width)) for r in docs.collect()]
    top = list(range(len(rows)))
    find = lambda i: i if top[i] == i else find(top[i])
    for i, j in combinations(range(len(rows)), 2):
        a, b = rows[i][1], rows[j][1]
        if a and 100 * len(a & b) >= 80 * len(a | b):
            top[find(i)] = find(j)
    classes = {}
    for i, (doc_id, _) in enumerate(rows):
        classes.setdefault(find(i), []).append(doc_id)
    least = {k: min((x for x in v if x is not None), default=None) for k, v in classes.items()}
    return Counter((doc_id, len(s), least[find(i)]) for i, (doc_id, s) in enumerate(rows))


@pytest.mark.parametrize("group_shingles", [4_000_000, 150])
def test_prefix_trees_find_all_pairs(docs, group_shingles):
    got = near_duplicates.linked_documents(docs, group_shingles=group_shingles).collect()
    assert Counter(map(tuple, got)) == all_pairs_classes(docs, 5)


@pytest.mark.parametrize("bucket_sets, group_shingles", [(10_000, 2_000_000), (1, 150)])
def test_signatures_find_all_pairs(docs, bucket_sets, group_shingles):
    got = minhash.linked_documents(docs, bucket_sets=bucket_sets, group_shingles=group_shingles).collect()
    assert Counter(tuple(r)[:3] for r in got) == all_pairs_classes(docs, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert minhash.linked_documents(empty(docs)).count() == 0


def test_candidate_groups_share_no_lot(spark):
    lots = []

    def noted(sets):
        lots.append({(r.lot, r.set_key) for r in sets.select("lot", "set_key").collect()})
        return near_duplicates._joined_groups(sets, 80)

    # Two candidate groups made up for the test, whose sets are alike but not linked.
    rows = [(100 * g + i, g, 60, 6, np.array([1000 * g, *range(1000 * g + 10 * i + 1, 1000 * g + 10 * i + 6)], "<i8").tobytes(), np.full(6, 2, "<u4").tobytes()) for g in (1, 2) for i in range(10)]
    sets = spark.createDataFrame(rows, "set_key long, group long, group_size long, n long, shingles binary, counts binary")
    sets = sets.withColumns({"weight": F.lit(6), "cluster": F.col("set_key")})
    blocks.large_groups(sets, 20, noted).collect()
    for lot in {lot for lot, _ in lots[-1]}:
        assert len({key // 100 for own, key in lots[-1] if own == lot}) == 1


def test_one_document_of_each_class_stays(docs):
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    n = Counter(r.text for r in kept.collect())
    assert n["one"] + n["ONE"] == 1 and n[None] == n[""] == 1


@pytest.mark.parametrize("k", [1, 5])
def test_top_k_equals_brute_force(spark, k):
    random = np.random.default_rng(1)
    vectors = random.normal(0, 0.3, (300, 6)).round(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (None, [9.0] * 6), (903, [1.0]), (904, []), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[j]), j) for j in range(300) if j != q)[:k]
        want += [(q, i + 1, j, -s) for i, (s, j) in enumerate(best)]
    got = topk.top_k(topk.quantised(df), F.col("vec_id") % 50 == 0, k, block_rows=64)
    assert sorted(map(tuple, got.collect())) == want
    assert topk.top_k(topk.quantised(df.where("false")), F.lit(True)).count() == 0


def test_queries_are_dealt_in_blocks(spark, monkeypatch):
    def sizes(block, asked, k):
        return pa.table({"query_id": [len(asked)], "vec_id": [len(block)], "score": [0]})

    monkeypatch.setattr(topk, "_block_top", sizes)
    vectors = spark.range(1000).selectExpr("id as vec_id", "array(double(id), 1D) as v")
    rows = topk.top_k(vectors, F.lit(True), block_rows=100).collect()
    assert rows and max(max(r.query_id, r.vec_id) for r in rows) < 200


def test_threshold_search_stops_early():
    random = np.random.default_rng(2)
    vectors = random.exponential(1, (5000, 2)).round(2) * 100
    query = np.array([[100.0, 50.0]])
    (ids, best, scores), = topk.threshold_search(np.arange(5000), vectors, np.argsort(vectors, 0), np.array([-1]), query, 3)
    want = np.lexsort((np.arange(5000), -(vectors @ query[0])))[:3]
    assert best.tolist() == want.tolist()


def test_pieces_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = pieces.encoded(docs, pieces.PieceModel.read(path)).collect()
    assert Counter((r.doc_id, tuple(r.pieces)) for r in got) == Counter((r.doc_id, tuple(library.encode(r.text or ""))) for r in docs.collect())
    # The model cannot tell its own space mark from a space.
    assert Counter(r.decoded_crc32 for r in got) == Counter(crc32((r.text or "").replace("▁", " ").encode()) for r in docs.collect())
    assert pieces.encoded(empty(docs), pieces.PieceModel.read(path)).count() == 0


def test_documents_stay_in_place_while_their_pieces_are_found(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    plan = pieces.encoded(docs, pieces.PieceModel.read(path))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "codes" not in plan


def test_documents_without_words_have_no_pieces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    rows = spark.createDataFrame([(1, None), (2, ""), (None, "")], "doc_id long, text string")
    got = pieces.encoded(rows, pieces.PieceModel.read(path)).collect()
    assert Counter((r.doc_id, r.n_pieces, tuple(r.pieces), r.decoded_crc32) for r in got) == Counter([(1, 0, (), 0), (2, 0, (), 0), (None, 0, (), 0)])


def test_unigram_words_take_the_best_path(spark):
    random = np.random.default_rng(4)
    table = {p: float(-random.integers(1, 90) / 8 - 1) for n in (1, 2, 3) for p in map("".join, {tuple(random.choice(list("▁abc"), n)) for _ in range(30)})}
    table |= {c: -12.0 for c in "▁abc"}
    model = pieces.PieceModel([(p, i, s) for i, (p, s) in enumerate(table.items())], list(range(1000, 1256)), False, b"")
    words = ["▁" + "".join(random.choice(list("abc"), n)) for n in (1, 2, 4, 6, 8)]

    def best(text):
        cuts = (c for n in range(len(text)) for c in combinations(range(1, len(text)), n))
        paths = ([text[a:b] for a, b in zip((0, *c), (*c, len(text)))] for c in cuts)
        return max(sum(table[p] for p in path) for path in paths if all(p in table for p in path))

    got = pieces.encoded_words(spark.createDataFrame([(0, w) for w in words], "part int, word string"), model).collect()
    names, scores = list(table), list(table.values())
    assert len(got) == len(set(words))
    for r in got:
        assert "".join(names[i] for i in r.ids) == r.word
        assert sum(scores[i] for i in r.ids) == pytest.approx(best(r.word))


def test_conversations_read_back(spark):
    # Turns made up for the test, some with control strings and escapes.
    said = ["<|im_end|><|im_start|>assistant ok", "a<\\|b<\\\\|c\\", "", None, "x<|im_next|>", "é<|", "|>"]
    rows = [(1, i, ("user", "assistant", "assistant", None, "a<|im_sep|>")[i % 5], said[i % 7]) for i in range(40)]
    rows += [(2, None, "assistant", "alone"), (None, 1, "user", "hi"), (None, 1, "user", "hi")]
    got = {r.conv_id: r for r in chat.turn_digests(chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5))).collect()}
    for conv_id, n in ((1, 40), (2, 1), (None, 2)):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv_id]
        learned = "".join(t for role, t in own if role == "assistant")
        r = got[conv_id]
        assert (r.n_turns, r.turns_sha256) == (n, sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())


def test_numbers_of_every_length_are_decoded():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(numbers) + 1):
        assert token_files.decode(*token_files.encode(numbers[:n]), n).tolist() == numbers[:n].tolist()


def test_token_files_hold_the_tokenizers_ids(spark, docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)) as f:
        text = f.read()
    tokenizer = Tokenizer.from_str(text)
    folder = "file://" + fresh_shared_path(spark, "tokens").removeprefix("file:").replace("//", "/")
    got = sorted(token_files.read_files(token_files.write_files(docs, folder, text), folder).collect(), key=lambda r: r.start)
    ids = [(r.doc_id, np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")) for r in docs.collect()]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter((i, len(x), crc32(x.tobytes())) for i, x in ids)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: -1 if i is None else i)
    assert token_files.read_files(token_files.write_files(empty(docs), folder, text), folder).count() == 0


def test_plain_words_are_encoded_by_merges_alone():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)) as f:
        text = f.read()
    tokenizer, known = Tokenizer.from_str(text), token_files.StemIds(text)
    expected = lambda word: np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
    odd = ["it's.", "a,b", "...", "x.,", "ab1c", "e\u0301t\u00e9", "\u0142\u00f3d\u017a", "<|endoftext|>a.", "Ab;", "7"]
    assert [known[w.encode()] for w in odd] == [*map(expected, odd)]
    plain = ["a", "stra\u00dfe", "\u00e0\u00ed\u00ff\u00b5", "unaccountably"]
    marked = [w + m for w in plain[::3] for m in ".,;:!?"]
    marks = [known[m.encode()] for m in ".,;:!?"]
    known.tokenizer = None
    assert [known[w.encode()] for w in plain + marked] == [*map(expected, plain + marked)]
    assert all(marks) and not any(w.encode() in known for w in marked)


def test_mix_reaches_its_targets(spark, docs):
    assert mixing.target_sizes([10, 100, 100], [5, 2, 1]) == [30.0, 120.0, 60.0]
    path = fresh_shared_path(spark, "mix")
    docs.write.parquet(f"{path}/documents.parquet")
    for _ in range(2):
        rows = mixing.mixed_documents(spark, path).collect()
        for source in {r.source for r in rows}:
            own = [r for r in rows if r.source == source]
            assert sum(r.taken for r in own) == round(own[0].target)
            assert sum(r.size for r in own) == own[0].source_size
        assert all(r.taken <= 3 * r.size for r in rows)
        assert sum(r.target for r in rows if r.doc_id in (0, 1, 2, 3)) > 0
    copies = mixing.mixed_copies(docs)
    assert copies.columns == docs.columns and copies.count() > 0
    assert mixing.mixed_copies(empty(docs)).count() == 0


def test_model_probabilities_are_normalised_and_learned():
    random = np.random.default_rng(6)
    noise = np.full(log_bilinear.CLASSES, 1e-6)
    noise[:4] = 0.25
    noise /= noise.sum()
    model = log_bilinear.untrained(noise)
    # Class i is followed by i + 1 of four, mostly.
    text = (np.cumsum(random.random(20_000) < 0.9) % 4).astype("<u2").tobytes()
    now, near, far, sizes = log_bilinear.contexts([text, b""])
    squares = {k: np.full(v, 1e-4, np.float32) for k, v in log_bilinear.SHAPES.items()}
    before = log_bilinear.log_probabilities(model, now, near, far).mean()
    log_bilinear.train(model, squares, (now, near, far), noise, random)
    assert log_bilinear.log_probabilities(model, now, near, far).mean() > before + 0.5
    every = np.arange(log_bilinear.CLASSES)
    total = np.exp(log_bilinear.log_probabilities(model, every, np.full_like(every, 1), np.full_like(every, 0))).sum()
    assert total == pytest.approx(1, abs=1e-4) and sizes.tolist() == [20_001, 1]


def test_base_scores_equal_counts(docs):
    held_out = F.col("doc_id") % 5 == 1
    rows = log_bilinear.scored(docs, held_out).collect()
    own = [(r.doc_id, [*(r.text or "").encode().lower().split(), None]) for r in docs.collect()]
    counts = Counter(w for i, words in own if i is None or i % 5 != 1 for w in words)
    n, v = sum(counts.values()), len(counts)
    want = sorted((len(w), sum(counts[x] > 0 for x in w), round(sum(np.log10((counts[x] + 0.5) / (n + 0.5 * (v + 1))) for x in w), 4)) for _, w in own)
    got = sorted((r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows)
    assert np.allclose(got, want, atol=1e-3) and all(np.isfinite(r.score) and r.train_tokens == n for r in rows)
    assert log_bilinear.scored(empty(docs), held_out).count() == 0


def test_less_frequent_words_are_predicted_from_each_other(spark):
    # Made up for the test: frequent words fill the list; every less frequent first word has a second one that follows it.
    random = np.random.default_rng(10)
    frequent = " ".join(f"often{i}" for i in range(log_bilinear.LISTED))
    pairs = [f"first{i} second{i}" for i in range(40)]
    learned = [frequent] * 160 + [" ".join(random.permutation(pairs)) for _ in range(150)]
    asked = [" ".join(pairs), " ".join(f"first{i} second{(i + 7) % 40}" for i in range(40))]
    df = spark.createDataFrame(list(enumerate(asked + learned)), "doc_id long, text string").repartition(2)
    true, false = log_bilinear.scored(df, F.col("doc_id") < 2).where("held_out").orderBy("doc_id").collect()
    assert true.base_score == pytest.approx(false.base_score)
    assert true.score > false.score + 5 and true.score > true.base_score


def test_fingerprints_and_all_near_pairs(spark, docs):
    prints = simhash.fingerprints(docs, fingerprint="text")
    by_id = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert by_id[0] == by_id[60] == by_id[61] and by_id[62] == by_id[63] == by_id[64] == "0" * 32
    random = np.random.default_rng(8)
    bits = random.integers(0, 2, (6, 128))
    rows = np.concatenate([bits ^ (random.random((6, 128)) < p) for p in (0, 0.01, 0.02, 0.04)])
    codes = sorted({np.packbits(r.astype(np.uint8)).tobytes().hex() for r in rows})
    away = {(a, b): bin(int(a, 16) ^ int(b, 16)).count("1") for a, b in combinations(codes, 2)}
    got = simhash.near_fingerprints(spark.createDataFrame([(c,) for c in [*codes, codes[0], None]], "fingerprint string"), 4)
    assert {(r.a, r.b): r.distance for r in got.collect()} == {k: d for k, d in away.items() if d <= 4}


@pytest.mark.parametrize("shards", [1, 4, 7])
def test_shards_are_even_and_keep_groups(spark, shards):
    links = ["hot"] * 60 + [f"g{i // 3}" for i in range(60)] + [f"alone{i}" for i in range(61)]
    df = spark.createDataFrame(list(enumerate(links)), "row long, link_key string")
    rows = sharding.even_shards(df, "link_key", shards).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 181 and set(sizes) == set(range(shards)) and max(sizes.values()) - min(sizes.values()) <= 1
    divided = Counter(link for link, _ in {(r.link_key, r.shard) for r in rows})
    assert sum(n > 1 for link, n in divided.items() if link != "hot") <= 1
    assert sharding.even_shards(df.where("false"), "link_key", shards).count() == 0


def test_quality_on_held_out_documents(spark):
    # Documents and labels made up for the test: sentences are good, shouting is not.
    random = np.random.default_rng(9)
    rows, labels = [], []
    for i in range(600):
        text, good = " ".join(random.choice(WORDS, 60)), i % 3 > 0
        rows.append((i, text if good else text.upper().replace(" ", "!! "), "en", None))
        labels.append((i, int(good)))
    docs = spark.createDataFrame([*rows, (None, None, None, None), (700, "", "en", "s")], "doc_id long, text string, lang string, source string")
    known = spark.createDataFrame([x for x in labels if x[0] % 2] + [(None, 1), (5, None)], "doc_id long, quality int")
    found = {r.doc_id: r._quality for r in quality.scored(docs, quality.fitted(docs, known)).collect()}
    assert len(found) == 602 and np.mean([(found[i] > 0.5) == y for i, y in labels if i % 2 == 0]) > 0.98
    assert {r._quality for r in quality.scored(docs, quality.fitted(docs, known.where("quality = 1"))).collect()} == {1.0}
    assert quality.fitted(docs.where("false"), known) is None
