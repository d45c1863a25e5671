"""The corpus operators against plain Python versions on small tables made up for the tests."""

import collections
import functools
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationframe.llm import queries
from stationframe.llm.components import connected_components
from stationframe.llm.language_id import identify_languages
from stationframe.llm.lm_scoring import score_by_contexts, score_by_frequency
from stationframe.llm.mixing import leaf_budgets, mix_sources
from stationframe.llm.near_duplicates import near_duplicates
from stationframe.llm.packing import fill, pack_documents
from stationframe.llm.quality import judge_quality
from stationframe.llm.repeated_passages import _suffixes, remove_repeated_passages
from stationframe.llm.toxicity import predict_categories
from stationframe.llm.vector_dedup import near_duplicate_vectors
from stationframe.llm.vector_search import nearest_vectors

DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string"
LABELS = "doc_id long, quality int, toxic int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Texts with copies, near copies, shared passages, odd white space, one long text, empty ones and null."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 6))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=30))
    texts = []
    for k in range(60):
        own = rng.choices(words, k=rng.choice([1, 3, 4, 5, 19, 20, 21, 60, 120, 300]))
        text = " ".join(own)
        texts.append(text if k % 3 else f"\n {text}  {passage}\t{text[:40]}\r\n")
        if k % 4 == 0:
            changed = list(own)
            changed[len(own) // 2] = "Zz"
            texts += [text, text.upper(), " ".join(changed)]
    return [*texts, " ".join(rng.choices(words, k=30_000)), "", " \n ", None, "x", "x"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * k % 997, t, ["en", "de", None][k % 3], ["a", "b", None][k % 3 - k % 2], None, "taken name") for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_components_of_a_long_path(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(100, 101), (101, 100), (7, 7)], "a long, b long"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 1), 100: 100, 101: 100}


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for k, text in texts.items():
        words = WORD.findall(lowered(text))
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert len(set(group.values())) < len(group) - 15


def test_repeated_passages_match_a_plain_scan(docs, texts):
    found = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    seen, removed = set(), 0
    for k in sorted(texts):
        words = WORD.findall(texts[k] or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        assert (found[k]["n_words"], found[k]["n_removed"]) == (len(words), sum(gone))
        assert WORD.findall(found[k]["text"] or "") == [w for w, g in zip(words, gone) if not g]
        removed += sum(gone)
    assert removed > 500 and len(found) == len(texts)


def test_a_passage_in_every_document_leaves_a_task_once(spark):
    passage = " ".join(f"w{k}" for k in range(40))
    rows = [(k, f"own{k} {passage}") for k in range(1999, -1, -1)]
    batch = pa.RecordBatch.from_pylist([{"doc_id": k, "text": t} for k, t in rows])
    sent = [np.frombuffer(x, np.uint8).sum() for part in _suffixes(20, 4)[0](iter([batch])) for x in part.column("length").to_pylist()]
    assert sum(sent) == 2000 + 21  # one suffix with a word of its own per document, and those of the passage
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {(r["doc_id"], r["text"]) for r in found.collect()} == {(0, rows[-1][1]), *((k, f"own{k}") for k in range(1, 2000))}


def test_word_scores_match_a_plain_count_and_contexts_do_better(docs, texts):
    learned = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) != 1
    tokens = {k: [*WORD.findall(lowered(t)), None] for k, t in texts.items()}
    counts = collections.Counter(w for k, t in tokens.items() if zlib.crc32(str(k).encode()) % 5 != 1 for w in t)
    total = sum(counts.values())
    for r in score_by_frequency(docs, learned).collect():
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own))
    bits = [r["bits_per_byte"] for r in score_by_contexts(docs, learned).collect()]
    assert len(bits) == len(texts) and 0 < np.median(bits) < math.log2(10)


def _plain_tree_weighting(lessons: list[bytes], text: bytes, depth: int) -> float:
    """log10 probability of a text, by recursion over one tree of contexts for each binary decision."""
    counts = collections.defaultdict(lambda: [0, 0])
    longer = collections.defaultdict(set)

    def steps(data):
        for i, byte in enumerate(data):
            before = (bytes(depth) + data[:i])[-depth:]
            for k in range(8):
                yield before, (1 << k) | (byte >> (8 - k)), byte >> (7 - k) & 1

    for before, node, bit in (x for data in lessons for x in steps(data)):
        for d in range(depth + 1):
            counts[before[depth - d:], node][bit] += 1
            if d < depth:
                longer[before[depth - d:], node].add(before[depth - d - 1:])

    def estimate(a, b):
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @functools.cache
    def weighted(context, node):
        own = estimate(*counts[context, node])
        if len(context) == depth:
            return own
        return float(np.logaddexp(own, sum(weighted(c, node) for c in longer[context, node]))) - math.log(2)

    def one(before, node, d):
        context = before[depth - d:]
        if (context, node) not in counts:
            return 0.5
        zeros, ones = counts[context, node]
        own = (ones + 0.5) / (zeros + ones + 1)
        if d == depth:
            return own
        share = math.exp(estimate(zeros, ones) - math.log(2) - weighted(context, node))
        return share * own + (1 - share) * one(before, node, d + 1)

    return sum(math.log10(p if bit else 1 - p) for before, node, bit in steps(text) for p in [one(before, node, 0)])


def test_context_scores_equal_plain_tree_weighting(spark, monkeypatch):
    from stationframe.llm import lm_scoring
    monkeypatch.setattr(lm_scoring, "PIECE", 7)  # most texts are cut into several pieces
    texts = ["Abracadabra  abra", "cadabra\tabra", None, "", " \n", "bra\u00e5 cad", "abra abra abra", "unseen words", "cadabra\tabra"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(4, "abra", "twice")], "doc_id long, text string, row string")
    found = collections.defaultdict(list)
    for r in score_by_contexts(docs, F.col("doc_id") < 6, depth=4).collect():
        found[r["doc_id"]].append(r["score"])
    tokens = {k: b"".join(w.encode() + b" " for w in WORD.findall(lowered(t))) + b"\n" for k, t in enumerate([*texts, "abra"])}
    lessons = [tokens[k] for k in (0, 1, 2, 3, 4, 5, len(texts))]
    assert len(found) == len(texts)
    for k in range(len(texts)):
        wanted = [_plain_tree_weighting(lessons, tokens[k], 4)] + [_plain_tree_weighting(lessons, tokens[len(texts)], 4)] * (k == 4)
        assert sorted(found[k]) == pytest.approx(sorted(wanted), rel=1e-5)


def test_context_scores_of_all_next_bytes_sum_to_one(spark):
    import pyarrow as pa

    from stationframe.llm.context_trees import ContextTree, count_contexts, kneser_ney_bits, partial_matching_bits
    lessons = spark.createDataFrame([(0, "abracadabra abra"), (0, "cadabra")], "group int, text string")
    for least in (0, 3):
        tree = ContextTree.build(count_contexts(lessons, 4, least), 4)
        for kind in (kneser_ney_bits, partial_matching_bits):
            scorer = tree.scorer(kind(tree))
            texts = pa.array([b"abr" + bytes([k]) for k in range(256)] + [b"abr"], pa.binary())
            bits = scorer.lengths(texts)[0][:, 0]
            total = np.exp2(bits[-1] - bits[:-1]).sum()
            assert 0.85 < total < 1.001, kind  # unused columns keep a little of the binary model
            assert bits[97] == bits[:-1].min()


def test_languages_of_held_out_texts(spark):
    stems = {"aa": "ka lo mi tu ", "bb": "sch ein ung er "}
    rows = [(k, "".join(random.Random(k).choices(stems[lang].split(" "), k=40)), lang) for k in range(80) for lang in [["aa", "bb"][k % 2]]]
    table = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 !", "bb"), (92, "", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify_languages(table, F.col("doc_id") < 40).collect()}
    assert all(found[k]["lang_pred"] == lang and 0.5 < found[k]["score"] <= 1 for k, _, lang in rows)
    assert {found[k]["lang_pred"] for k in (90, 91, 92)} == {"und"}
    assert {r["lang_pred"] for r in identify_languages(table, F.lit(False)).collect()} == {"und"}


def labelled(spark):
    """Made-up good texts, texts full of signs, and texts with an abusive word or stem."""
    rng = random.Random(1)
    words = ["".join(rng.choices("aeiounrst", k=rng.randint(2, 7))) for _ in range(300)]
    rows, labels = [], []
    for k in range(600):
        own = rng.choices(words, k=rng.randint(20, 80))
        bad, rude = k % 10 == 0, k % 7 == 0
        if rude:
            own[3] = rng.choice(["scoundrel,", "villain" + rng.choice(words)])
        rows.append((k, " ".join(w + "&%$" * bad for w in own), "en"))
        labels.append((k, int(not bad), int(rude)))
    return spark.createDataFrame([*rows, (700, None, None)], "doc_id long, text string, lang string").cache(), spark.createDataFrame(labels, LABELS)


def test_quality_keeps_clean_text_and_drops_signs(spark):
    table, labels = labelled(spark)
    keep = {r["doc_id"]: r["keep"] for r in judge_quality(table, labels).collect()}
    assert not keep[700] and not any(keep[k] for k in range(0, 600, 10))
    assert sum(keep.values()) >= 530
    assert judge_quality(table, labels.limit(0)).where("keep").count() == 600


def test_quality_keeps_clean_text_of_rare_languages(spark):
    table, labels = labelled(spark)
    rng = random.Random(2)
    rows = []
    for lang, letters, first in (("few", "бвгдежзик", 1000), ("none", "αβγδεζηθι", 2000)):  # made-up words
        words = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(300)]
        rows += [(first + k, " ".join(rng.choices(words, k=rng.randint(20, 80))), lang) for k in range(60)]
    trusted = spark.createDataFrame([(1000 + k, 1, 0) for k in range(6)], LABELS)
    found = judge_quality(table.union(spark.createDataFrame(rows, table.schema)), labels.union(trusted)).collect()
    keep = {r["doc_id"]: r["keep"] for r in found}
    assert sum(keep[k] for k in range(1000, 1060)) >= 58 and all(keep[k] for k in range(2000, 2060))
    assert not any(keep[k] for k in range(0, 600, 10))


def test_toxic_texts_are_flagged_without_their_labels(spark):
    table, labels = labelled(spark)
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    found = {r["doc_id"]: r["toxic"] for r in predict_categories(table, labels.where("doc_id < 450"), ["poor", "toxic"]).collect()}
    wrong = sum(found[k] != (k % 7 == 0) for k in range(450, 600))
    assert wrong <= 3 and len(found) == 601
    assert predict_categories(table, labels.limit(0), ["poor", "toxic"]).where("toxic").count() == 0


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in pack_documents(docs, queries.ranks_file()).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        by_doc[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for k, text in texts.items():
        ids = [x for _, part, _ in sorted(by_doc[k]) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] and by_doc[k][0][2] == len(ids)
    for parts in by_sequence.values():
        end = 0
        for at, length in sorted(parts):
            assert at == end
            end += length
        assert end <= 1024


def packed_and_expected_ids(spark, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = collections.defaultdict(list)
    for r in pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), queries.ranks_file()).collect():
        found[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    return ([[x for _, part in sorted(found[k]) for x in part] for k in range(len(texts))],
            [[*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts])


def test_packed_ids_of_written_out_special_tokens(spark):
    found, expected = packed_and_expected_ids(spark, ["abc <|endoftext|> def", "a<|endoftext|>b, c"])  # made up for the test
    assert found == expected and 50256 in found[0]


def test_packed_ids_of_white_space(spark):
    # Made up for the test: a million spaces in a row, and every kind of white space between words and signs.
    kinds = map(chr, [*range(1, 33), 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x2010), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF])
    found, expected = packed_and_expected_ids(spark, ["x" + " " * 1_000_000 + "y", "".join(f"a{c}b !{c}!{c} {c}1,{c}\n" for c in kinds)])
    assert found == expected


def test_windows_are_nearly_full():
    sizes = np.random.default_rng(0).integers(1, 513, 1000)
    windows = fill(sizes, 1024)
    assert sorted(k for w in windows for k in w) == list(range(1000))
    assert max(sizes[w].sum() for w in windows) <= 1024 and len(windows) <= 1.02 * sizes.sum() / 1024 + 1


def test_budgets_pass_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame([("x", "en", "1", 10), ("x", "en", "2", 1000), ("x", "de", "3", 1000), ("y", "en", "4", 50)],
                                   "domain string, lang string, source string, held long")
    given = {r["source"]: r["given"] for r in leaf_budgets(leaves, 400, {"domain": {"y": 3.0}}).collect()}
    assert given == pytest.approx({"1": 10, "2": 165, "3": 175, "4": 50})


def test_mixture_takes_each_leaf_up_to_its_budget(docs):
    found = mix_sources(docs, F.lit("all"), {}, share=0.5, epochs=2)
    rows = found.collect()
    assert len({(r["doc_id"], r["epoch"]) for r in rows}) == len(rows)
    total = docs.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]
    assert total <= sum(r["n_words"] for r in rows) <= total + 9 * 30_000
    assert mix_sources(docs.limit(0), F.lit("all"), {}).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 12))
    base[200:240] = base[0] + rng.normal(size=(40, 12)) * 0.05
    base[240:260] = base[1]
    rows = [(k, x.tolist(), k % 3 if k % 50 else None) for k, x in enumerate(base)]
    odd = [(900, None, 1), (901, [0.0] * 12, 1), (902, [float("nan")] * 12, 1), (903, [None] + [1.0] * 11, 1)]
    return base, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(3).cache()


def test_search_finds_the_nearest(vectors):
    base, table = vectors
    base = base.astype(np.float32).astype(float)
    hits = 0
    found = collections.defaultdict(list)
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, leaf_size=20).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 300, 20))
    for k, near in found.items():
        score = np.sqrt(((base - base[k]) ** 2).sum(1))
        score[k] = np.inf
        hits += len({v for v, _ in near} & set(np.lexsort((np.arange(300), score))[:10].tolist()))
        assert len(near) == 10 and all(s == pytest.approx(score[v], abs=1e-12) for v, s in near)
    assert hits >= 0.9 * 150
    few = nearest_vectors(table.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert [r["rank"] for r in few] == [1, 2, 3]


def test_vector_links_match_all_pairs(vectors):
    base, table = vectors
    unit = base.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([k % 3 if k % 50 else -k - 1 for k in range(300)])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    reach = np.linalg.matrix_power((linked | np.eye(300, dtype=bool)).astype(float), 8) > 0
    for rows in (8192, 40):
        found = {r["vec_id"]: r for r in near_duplicate_vectors(table, shard_rows=rows).collect()}
        assert len(found) == 304 and all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(900, 904))
        assert [found[k]["n_links"] for k in range(300)] == linked.sum(1).tolist()
        assert [found[k]["component_id"] for k in range(300)] == reach.argmax(1).tolist()


def test_digest_of_kept_words(spark, tmp_path, docs, texts):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    digests = {r["doc_id"]: r for r in queries.documents_without_repeats(spark, str(tmp_path)).collect()}
    whole = [k for k in texts if digests[k]["n_removed"] == 0]
    assert len(whole) > 20
    for k in whole:
        assert digests[k]["kept_sha256"] == hashlib.sha256(" ".join(WORD.findall(texts[k] or "")).encode()).hexdigest()


def test_operators_take_empty_tables(docs, spark):
    none = docs.limit(0)
    assert near_duplicates(none).count() == remove_repeated_passages(none).count() == score_by_frequency(none, F.lit(True)).count() == 0
    assert score_by_contexts(none, F.lit(True)).count() == pack_documents(none, queries.ranks_file()).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(vectors).count() == nearest_vectors(vectors, F.lit(True)).count() == 0
