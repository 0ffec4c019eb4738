"""Corpus operators against brute-force versions, on small tables built here (all texts are made up for the test)."""

import itertools
import math
import os
import pickle
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark import SparkContext
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import toxicity
from quarry.llm.boosting import boost
from quarry.llm.decontamination import benchmark_leaks
from quarry.llm.language_scoring import selection_scores
from quarry.llm.mixing import block_slots, mix_sources
from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.personal_data import CANDIDATES, SpanModel, candidates, fit_spans, personal_spans, redact, strict_spans
from quarry.llm.repeated_passages import common_anchors, remove_repeats, repeated_factors
from quarry.llm.token_shards import VOCABULARY, WordEncoder, token_table
from quarry.llm.toxicity import ROWS, _followers, _slots, document_toxicity, fit_toxicity, train
from quarry.llm.url_templates import filter_urls
from quarry.llm.vector_search import top_neighbours
from quarry.llm.wavelet import WaveletMatrix
from quarry.llm.words import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string, entries int"
VOCABULARY_FILE = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def words(draw, n, pool=400):
    return [f"w{draw.randrange(pool)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Ordinary texts, near and exact copies, shared passages, and odd rows; two columns clash with internal names."""
    draw = random.Random(5)
    base = [words(draw, draw.choice([5, 30, 80, 200])) for _ in range(40)]
    near = [[*x[:7], "changed", *x[8:]] for x in base[:20]]
    shared = words(draw, 60)
    inside = [words(draw, 20) + shared + words(draw, 10) for _ in range(6)]
    texts = [" ".join(x) for x in base + near + inside + base[:5]]
    texts += [None, "", " \n\t", "É ß 漢字", "one", "one", " ".join(words(draw, 20_000))]
    return [(k, x, [None, "en", "de"][k % 3], [None, "big", "big", "small"][k % 4], None, "x", 1) for k, x in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, rows, size, percent):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()

    sets = {x[0]: shingles(x[1]) for x in rows}
    group = {k: k for k in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    found = {x.doc_id: (x.n_shingles, x.component_id) for x in near_duplicate_groups(docs, size, percent).collect()}
    assert found == {k: (len(s), group[k]) for k, s in sets.items()}


def test_near_duplicates_of_other_sketch_length_are_linked(spark):
    """The shorter text of each pair lies just below a size at which sketches double; a third text shares half of it."""
    draw = random.Random(8)
    texts = []
    for size in (256, 1024, 2048, 16_384):
        base = words(draw, size - 10, 100_000)
        texts += [base, base + words(draw, 40, 100_000), base[: size // 2] + words(draw, size // 2, 100_000)]
    table = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
    found = {x.doc_id: x.component_id for x in near_duplicate_groups(table).collect()}
    assert found == {k: k - (k % 3 == 1) for k in range(len(texts))}


def test_repeats_match_all_windows(docs, rows):
    seen, expected = {}, {}
    for doc_id, text, *_ in rows:
        w = (text or "").split()
        gone = set()
        for k in range(len(w) - 49):
            if seen.setdefault(tuple(w[k : k + 50]), doc_id) != doc_id:
                gone |= set(range(k, k + 50))
        expected[doc_id] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {x.doc_id: tuple(x)[1:] for x in remove_repeats(docs).collect()} == expected


def test_repeats_are_the_same_with_little_memory(docs):
    covered = lambda most: {(x.doc_id, x.start + k) for x in repeated_factors(docs, most=most).collect() for k in range(x.length)}
    assert covered(2) == covered(1_000_000) != set()


def test_repeats_are_the_same_with_split_anchors(docs):
    covered = lambda **limits: {(x.doc_id, x.start + k) for x in repeated_factors(docs, **limits).collect() for k in range(x.length)}
    assert common_anchors(docs, 50, 24, 1)
    assert covered(share=1) == covered(share=2) == covered(share=1, most=2) == covered(share=1_000_000) != set()


def test_token_shards_round_trip(spark, docs, rows):
    tokenizer = Tokenizer.from_file(VOCABULARY_FILE)
    expected, start = [], 0
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_table(spark, docs, VOCABULARY_FILE, ["doc_id"]).drop("shards").collect())) == expected


def test_word_encoder_equals_tokenizer():
    tokenizer = Tokenizer.from_file(VOCABULARY_FILE)
    with open(VOCABULARY_FILE, encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), most=3)
    for text in ("it's 'll WE'VE", "a <|endoftext|>b", "ΟΔΟΣ İI ß", "á ́x", "12,5% a_b ...", "tab\x1c\x85x\x00", "가 가"):
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_wavelet_matrix_answers_queries():
    tokens = np.random.default_rng(1).integers(0, 70_000, 3000) // np.array([1, 30_000, 5000])[np.arange(3000) % 3]
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(tokens).to_bytes())
    assert (matrix.tokens() == tokens).all()
    assert [matrix.access(k) for k in range(0, 3000, 97)] == tokens[::97].tolist()
    for token in (0, 1, 7, int(tokens[3]), 99_999_999):
        places = np.flatnonzero(tokens == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 1000) == (places < 1000).sum()
        assert [matrix.locate(token, j) for j in range(len(places))] == places.tolist()
    assert len(WaveletMatrix.from_bytes(WaveletMatrix.build(tokens[:0]).to_bytes()).tokens()) == 0


def test_leaks_reach_the_target_recall(spark):
    draw = random.Random(2)
    items = [(k, " ".join(words(draw, 15 + k, 5000))) for k in range(40)] + [(90, None), (91, "too short")]
    texts = []
    for k, item in items[:40]:
        w = item.upper().split()
        for _ in range(len(w) // 5):
            w[draw.randrange(len(w))] = "edit"
        texts += [(k, " ".join(words(draw, 50, 5000) + w + words(draw, 9, 5000)), 1), (100 + k, " ".join(words(draw, 90, 5000)), 1), (200 + k, item, 1)]
    docs = spark.createDataFrame([*texts, (999, None, 1), (998, "", 1)], "doc_id long, text string, item_id int")
    found = {(x.doc_id, x.item_id) for x in benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), block_items=25).collect()}
    assert {(200 + k, k) for k in range(40)} <= found <= {(a + k, k) for k in range(40) for a in (0, 200)}
    assert len(found) >= 40 + 0.9 * 40


def test_leaks_report_every_copy_in_a_row(spark):
    draw = random.Random(9)
    item, other = words(draw, 20), words(draw, 30)
    edited = [*item[:9], "changed", *item[10:]]
    text = " ".join(other + item * 7 + edited + item * 5 + other + item)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = benchmark_leaks(docs, spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")).collect()
    starts = [*range(30, 290, 20), 320]
    assert sorted((x.start, x.n_words, x.edits) for x in found) == [(k, 20, int(k == 170)) for k in starts]


def test_leaks_report_short_items_only_unchanged(spark):
    docs = spark.createDataFrame([(1, "so Who wrote it then who wrote it"), (2, "who wrote that"), (3, "why"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, "who wrote it"), (6, "Why"), (7, " ")], "item_id long, text string")
    found = {tuple(x) for x in benchmark_leaks(docs, items).collect()}
    assert found == {(1, 5, 1, 3, 0), (1, 5, 5, 3, 0), (3, 6, 0, 1, 0)}


def test_mix_deviates_by_less_than_a_block(spark):
    rows = [(k, ["a", "a", "a", "b", None][k % 5], 10) for k in range(4000)]
    weights = {"a": 0.5, "b": 0.3, None: 0.2}
    docs = spark.createDataFrame(rows, "doc_id long, source string, block int")
    from pyspark.sql import functions as F

    found = mix_sources(docs, spark.createDataFrame(list(weights.items()), "source string, weight double"), size=F.lit(10), block=100, cell_rows=500)
    placed = found.select("row.*", F.col("block").alias("part"), "slot").collect()
    assert sorted(x.doc_id for x in placed) == list(range(4000))
    for source, part, slot in {(x.source, x.part, x.slot) for x in placed}:
        assert abs(part - weights[source] * slot) < 1
        assert abs(part + 1 - weights[source] * (slot + 1)) < 1
    assert len({x.slot for x in placed}) == len({(x.source, x.part) for x in placed})


def test_mix_keeps_uneven_weights_in_a_long_corpus(spark):
    weights = {"a": 0.61237, "b": 0.27183, "c": 0.1154321, None: 0.0003679}
    docs = spark.range(60_000).selectExpr("id doc_id", "element_at(array('a', 'a', 'a', 'b', 'c', null), cast(id % 6 + 1 as int)) source")
    found = mix_sources(docs, spark.createDataFrame(list(weights.items()), "source string, weight double"), size=docs.doc_id * 0 + 1, block=1)
    placed = found.select("row.source", "block", "slot").collect()
    assert len({x.slot for x in placed}) == len(placed) == 60_000
    for source, part, slot in placed:
        assert abs(part - weights[source] * slot) < 1
        assert abs(part + 1 - weights[source] * (slot + 1)) < 1


def test_mix_of_a_huge_corpus_has_few_large_blocks(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "if(id % 3 = 0, 'a', 'b') source")
    weights = {"a": 0.3, "b": 0.7}
    found = mix_sources(docs, spark.createDataFrame(list(weights.items()), "source string, weight double"), size=docs.doc_id * 0 + 1, block=1, most_blocks=100)
    placed = found.groupBy("row.source", "block", "slot").count().collect()
    assert len(placed) <= 102 and sum(x["count"] for x in placed) == 20_000
    assert all(x["count"] == 200 for x in placed if x.block < 33)
    assert all(abs(x.block - weights[x.source] * x.slot) < 1 for x in placed)


def test_mix_gives_many_small_sources_their_share():
    weights = [232.0] + [1.0] * 5000
    slots = block_slots(weights, [2000] + [8] * 5000)
    for k in (0, 1, 5000):
        share = weights[k] / sum(weights)
        assert all(abs(j - share * x) < 1 and abs(j + 1 - share * (x + 1)) < 1 for j, x in enumerate(slots[k].tolist()))


def test_nearest_vectors_match_all_products(spark):
    draw = np.random.default_rng(3)
    vectors = [(k, draw.normal(size=8).round(1).tolist()) for k in range(120)] + [(200, None), (220, [None] * 8), (240, [float("nan")] * 8), (260, [1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    whole = {k: np.floor(np.array(v) * 64) for k, v in vectors[:120]}
    expected = [(q, n + 1, k, -s) for q in range(0, 120, 20) for n, (s, k) in enumerate(sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:7])]
    assert sorted(map(tuple, top_neighbours(table.where("vec_id % 20 = 0"), table, 7, rows=32).collect())) == expected


def test_vector_pairs_are_spread_over_tasks(spark):
    table = spark.range(400).selectExpr("id vec_id", "array(double(id), 1.0) embedding")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = top_neighbours(table.where("vec_id < 3"), table.repartition(8), 400, rows=16)
        assert found.count() == 3 * 399
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert plan.count("REPARTITION_BY_NUM") >= 2


def test_personal_data_keeps_strict_spans(spark):
    text = "mail a.b@c.example.org, call +1 (974) 555-3436 from 10.0.0.7, not 300.1.1.1 or 4111 1111 1111 1112; card 4111 1111 1111 1111."
    strict = [text[a:b] for _, a, b in strict_spans(text)]
    assert strict == ["a.b@c.example.org", "10.0.0.7", "4111 1111 1111 1111", "+1 (974) 555-3436"]
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "", 0), (4, "nothing here in 2024", 0)], "doc_id long, text string, spans int")
    found = {x.doc_id: x.spans for x in personal_spans(docs).collect()}
    assert {(x.kind, x.start, x.end) for x in found[1] if x.base} == set(strict_spans(text))
    assert found[2] == found[3] == found[4] == []
    assert "555" not in redact(text, strict_spans(text))


def test_loose_personal_data_is_told_from_other_numbers(spark):
    """Phone numbers and addresses made up for the test: strict ones beside prices and versions, then looser ones."""
    draw = random.Random(21)
    number = lambda: f"({draw.randrange(200, 999)}) {draw.randrange(200, 999)}-{draw.randrange(1000, 9999)}"
    rows = []
    for _ in range(300):
        rows += [f"call +1 {number()} today", f"write to {draw.choice(['ann', 'b7', 'c.d'])}@{draw.choice(['', 'mail.'])}example.org please", f"paid $({draw.randrange(99)}) {draw.randrange(10**6, 10**7)}.{draw.randrange(10, 99)} then", f"build v{draw.randrange(9)}.{draw.randrange(9)}.{draw.randrange(10**6)}.{draw.randrange(300, 999)}", "me@home"]
    odd = [f"call {number()} today", "write to jörg@müller.example please", "paid $(12) 3456789.50 then", "build v1.2.345678.901"]
    found = {x.doc_id: x.spans for x in personal_spans(spark.createDataFrame(list(enumerate(odd + rows)), "doc_id long, text string")).collect()}
    assert [[odd[k][x.start : x.end] for x in found[k]] for k in range(4)] == [[odd[0][5:-6]], ["jörg@müller.example"], [], []]


def test_all_candidates_teach_the_trees(spark):
    """One document with many addresses made up for the test, and more numbers that are none."""
    text = ", ".join([f"10.0.0.{k}" for k in range(100)] + [f"1.2.3.{k}" for k in range(300, 600)])
    found = spark.createDataFrame([(1, candidates(text))], f"doc_id long, found {CANDIDATES}")
    assert fit_spans(found).trees.start == pytest.approx(math.log(101 / 301))


def test_repeated_rows_count_as_often_as_they_occur():
    draw = np.random.default_rng(5)
    x, counts = draw.integers(0, 9, (50, 3)), draw.integers(1, 6, 50)
    y = (x[:, 0] > x[:, 1]).astype(float)
    assert boost(x, y, counts).scores(x) == pytest.approx(boost(np.repeat(x, counts, axis=0), np.repeat(y, counts)).scores(x))


def test_personal_data_takes_linear_time():
    model = SpanModel(boost(np.zeros((0, 10), int), np.zeros(0)), [0.0] * 4)
    found = [{"kind": 2, "start": 20 * k, "end": 20 * k + 15, "base": False, "features": [0] * 11} for k in range(60_000)]
    start = time.monotonic()
    assert len(model.accepted(found)) == 60_000
    assert time.monotonic() - start < 5


def test_url_rules_and_templates(spark):
    urls = ["http://a.Example.org/es/1?x", "https://example.org/en/12", "http://b.org/", "http://b.org?q", "x", None, "http://s.com/de/4#a", "http://s.com/fr/4", "http://s.net/1/2/3/4/5/6"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in filter_urls(pages).collect()}
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[1][2:] == ("example.org/en/1", "block")
    assert found[2][2:] == ("org/", "allow")
    assert found[3][:3] == ("b.org", "", None)
    assert found[4][:3] == found[5][:3] == ("", "", None)
    assert found[6][3] == "block"
    assert found[7][3] == "allow"
    assert len(found) == len(urls)


def test_templates_of_one_host_differ(spark):
    """Rules label only hosts under .com and .org; the other host's pages are judged by their templates."""
    urls = [f"http://{host}/{lang}/{word}{k}/{k}" for host in ("a.com", "b.com", "c.net") for lang in ("de", "fr") for word, k in itertools.product("xyz", range(20))]
    pages = spark.createDataFrame([(k, x, "clash", "clash") for k, x in enumerate(urls + urls[:5])], "page_id long, url string, host string, t1 string")
    found = {x.page_id: x for x in filter_urls(pages).collect()}
    assert len(found) == len(urls) + 5
    for k, url in enumerate(urls):
        assert found[k].verdict == ("block" if "/de/" in url else "allow")
        assert (found[k].rule is None) == ("c.net" in url)
    assert {found[k].template for k, x in enumerate(urls) if "c.net/de" in x} == {"/de/*/*"}
    assert filter_urls(pages.limit(0)).count() == 0


def test_toxicity_on_unseen_texts():
    draw = random.Random(4)

    def sample(n):
        for k in range(n):
            w = words(draw, draw.choice([10, 300]), 3000)
            if k % 3 == 0:
                w.insert(draw.randrange(len(w)), draw.choice(["badword!", "meanword", "uglything"]))
            yield " ".join(w).encode(), int(k % 3 == 0), "en"

    model = train(list(sample(900)), 1 / 3)
    unseen = list(sample(300))
    scores = model.scores([_slots(x) for x, _, _ in unseen])
    assert ((scores >= 0.3) == np.array([y for _, y, _ in unseen])).mean() > 0.97
    assert 0 <= model.scores([_slots(b"")])[0] < 0.3


def test_toxicity_learns_from_one_toxic_text():
    for n in range(1, 12):
        model = train([(f"fine text number {k}".encode(), int(k == n - 1), "en") for k in range(n)], 0.1)
        assert 0 <= model.scores([_slots(b"fine text")])[0] <= 1


def test_long_words_with_the_same_start_differ():
    a, b = _slots("международный".encode())[0], _slots("международник".encode())[0]
    assert a[0] != b[0] and a[1] == b[1]
    assert _slots("меж".encode())[0][1] != a[1]


@pytest.mark.parametrize("text", ["a plain text, with  gaps\n", "über É 漢字漢字漢字 plain ab", "", " "])
def test_words_and_their_starts_are_hashed_together(text):
    found = word_hashes(text.encode(), most=3)
    assert found.tolist() == [[int(word_hashes(x.encode())[0]) for x in (word, word[:3])] for word in text.split()]
    assert found.shape[1] == 2


def test_followers_are_counted_once():
    """Copies of a text and texts without words are among the samples."""
    samples = [(b"one two one two", 0), (b"two one", 0), (b"two one", 0), (b"", 0), (b"one three", 1)]
    expected = np.zeros((2, ROWS + 1), int)
    for label in (0, 1):
        own = {text for text, y in samples if y == label}
        expected[label, 0] = len(own)
        pairs = {(row, after[0]) for x in own for here, after in itertools.pairwise(_slots(x).tolist()) for row in here}
        for row, _ in pairs:
            expected[label, 1 + row] += 1
    assert (_followers(None, samples) == expected).all()


@pytest.mark.parametrize("size", [1, 2, 7])
def test_scores_are_the_same_in_pieces_of_any_size(monkeypatch, size):
    model = train([(b"good day to all", 0, "en"), (b"vile day to all", 1, "en")], 0.5)
    found = [_slots(x) for x in (b"vile day", b"", b"a good day, a vile day and a day to all", b"", b"vile")]
    whole = model.scores(found)
    monkeypatch.setattr(toxicity, "CACHED_WORDS", size)
    assert (model.scores(found) == whole).all()


def test_held_out_labels_change_no_score(spark, tmp_path):
    draw = random.Random(12)
    docs = [(k, " ".join([*words(draw, 30), *["awfulword"] * (k % 3 == 0)]), "en", None, None) for k in range(240)]
    held = lambda k: zlib.crc32(str(k).encode()) % 4 == 2
    found = []
    for name, flip in (("a", 0), ("b", 1)):
        spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / name / "documents.parquet"))
        labels = [(k, 1, int(k % 3 == 0) ^ (flip * held(k))) for k in range(240)]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / name / "labels.parquet"))
        found.append({x.doc_id: (x.held_out, x.score, x.predicted) for x in document_toxicity(spark, str(tmp_path / name)).collect()})
    assert found[0] == found[1]
    assert all(x[0] == held(k) for k, x in found[0].items())
    assert sum(x[2] == (k % 3 == 0) for k, x in found[0].items() if x[0]) > 0.9 * sum(x[0] for x in found[0].values())


def test_a_toxicity_model_travels_as_its_embeddings():
    model = train([(b"good day", 0, "en"), (b"vile day", 1, "en")], 0.5)
    assert len(pickle.dumps(model)) < 1.1 * model.embedding.nbytes


def test_all_labelled_texts_teach_toxicity(spark):
    """Every text has a language of its own, and all texts that are kept from the training set a threshold."""
    docs = [(k, f"text {k}" + " awfulword" * (k % 50 == 0), f"l{k}") for k in range(5000)]
    labels = spark.createDataFrame([(k, int(k % 50 == 0)) for k in range(5000)], "doc_id long, toxic int")
    model = fit_toxicity(spark.createDataFrame(docs, "doc_id long, text string, lang string"), labels)
    assert set(model.thresholds) == {lang for _, text, lang in docs if zlib.crc32(text.encode()) % 5 == 0}
    plain, awful = model.scores([_slots(b"text 7"), _slots(b"text 7 awfulword")])
    assert plain < 0.3 < awful


def test_scores_prefer_target_texts(spark):
    draw = random.Random(6)
    rows = [(k, " ".join(words(draw, 100, 50 if k % 2 else 500)), bool(k % 2)) for k in range(60)] + [(98, None, None), (99, " ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    found = {x.doc_id: x for x in selection_scores(docs).collect()}
    assert max(found[k].score for k in range(1, 60, 2)) < min(found[k].score for k in range(0, 60, 2))
    assert found[98].score is None
    assert found[99].n_words == 0


def test_scores_match_counts_of_all_words_and_pairs(spark):
    draw = random.Random(8)
    rows = [(k, " ".join(words(draw, 10_000)), k % 3 == 0) for k in range(36)]
    rows += [(100, "rare pair here w1", True), (101, "w2 rare pair once", False), (102, "w2 rare pair once", None)]
    uses, pairs = (Counter(), Counter()), (Counter(), Counter())
    for _, text, chosen in rows:
        w = text.split()
        uses[not chosen].update(w)
        pairs[not chosen].update(itertools.pairwise(w))
    known = uses[0] | uses[1]
    totals = [sum(x.values()) for x in uses]
    rate = lambda x, k: (uses[k][x] + 0.5) / (totals[k] + 0.5 * len(known))
    joint = lambda a, b, k: 0.7 * pairs[k][a, b] / uses[k][a] + 0.3 * rate(b, k) if uses[k][a] else rate(b, k)
    for word, k in itertools.product(("w1", "rare", "pair", "once"), (0, 1)):
        last = sum(bool(chosen) != bool(k) and text.split()[-1] == word for _, text, chosen in rows)
        assert sum(joint(word, x, k) for x in known) + (0.7 * last / uses[k][word] if uses[k][word] else 0) == pytest.approx(1)

    def loss(text, k):
        w = text.split()
        return -(math.log(rate(w[0], k)) + sum(math.log(joint(a, b, k)) for a, b in itertools.pairwise(w))) / len(w)

    found = {x.doc_id: x for x in selection_scores(spark.createDataFrame(rows, "doc_id long, text string, target boolean").repartition(5)).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows[-3:]:
        assert found[doc_id].target_loss == pytest.approx(loss(text, 0))
        assert found[doc_id].background_loss == pytest.approx(loss(text, 1))
    assert found[101].score == found[102].score


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicate_groups(none).count() == 0
    assert remove_repeats(none).count() == 0
    assert token_table(spark, none, VOCABULARY_FILE, ["doc_id"]).count() == 0
    assert mix_sources(none).count() == 0
    assert personal_spans(none).count() == 0
    assert selection_scores(none.selectExpr("doc_id", "text", "true target")).count() == 0


def test_pipeline_keeps_clean_documents(spark, docs, rows, tmp_path):
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1, 0) for k in range(30)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, rows[61][1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {x.doc_id for x in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    groups = {x.component_id for x in near_duplicate_groups(docs).collect()}
    assert kept <= groups
    assert groups - kept == {61}


def test_pipeline_drops_toxic_and_repeated_rows(spark, tmp_path):
    """All stages on documents of which a third are toxic (one made-up word) and some occur twice."""
    draw = random.Random(13)
    docs = [(k, " ".join([*words(draw, 60), *["awfulword"] * (k % 3 == 0)]), "en", "s", None) for k in range(300)]
    twice = docs + [x for x in docs if x[0] % 10 == 1]
    spark.createDataFrame(twice, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1, int(k % 3 == 0)) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, docs[61][1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({x.doc_id for x in out}) == len(out)
    assert {x.doc_id for x in out} == {k for k in range(300) if k % 3 and k != 61}
    shards = spark.read.parquet(out[0].shards)
    assert shards.selectExpr("sum(tokens)").first()[0] == sum(x.n_tokens for x in out)


def test_pipeline_uses_one_set_of_python_workers(spark, tmp_path, monkeypatch):
    """Functions on an RDD get Python workers of their own, which stay in an executor's memory beside those of all other functions."""
    draw = random.Random(14)
    docs = spark.createDataFrame([(k, " ".join([*words(draw, 60), *["awfulword"] * (k % 3 == 0)]), "en", "s") for k in range(300)], "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs.where("doc_id = 1").selectExpr("doc_id item_id", "text").write.parquet(str(tmp_path / "benchmark.parquet"))

    def refuse(*_):
        raise AssertionError("a function on an RDD")

    monkeypatch.setattr(type(docs), "rdd", property(refuse))
    monkeypatch.setattr(SparkContext, "parallelize", refuse)
    assert {x.doc_id for x in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {k for k in range(300) if k % 3 and k != 1}
