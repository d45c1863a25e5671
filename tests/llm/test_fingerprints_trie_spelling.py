"""Fingerprints, the conversation trie and spelling variants on small tables made up for the tests."""

import itertools
import random

from pyspark.sql import functions as F

from stationframe.llm import fingerprints as fp
from stationframe.llm.prefix_trie import prefix_trie
from stationframe.llm.spelling import spelling_variants, word_counts


def test_fingerprints_estimate_shared_shingles(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(9000)]
    long, half = " ".join(words), " ".join(words[:4500] + rng.choices(words, k=4500))
    texts = [(1, long, long.upper()), (2, long, half), (3, "a b c d e f", " A\tB c\nd e "), (4, "one two", "one  two\r"),
             (5, "", None), (6, None, "x"), (7, "x", " \n ")]
    df = spark.createDataFrame(texts, "doc_id long, text string, fingerprint string")
    a, b = fp.fingerprint("text"), fp.fingerprint("fingerprint")
    rows = {r["doc_id"]: r for r in df.select("doc_id", a.alias("a"), b.alias("b")).select(
        "*", fp.resemblance(F.col("a"), F.col("b")).alias("near"), fp.containment(F.col("b"), F.col("a")).alias("inside"),
        fp.distinct_shingles(F.col("a")).alias("n"), fp.as_text(F.col("a")).alias("s"), fp.as_text(F.col("b")).alias("t")).collect()}
    assert rows[1].s == rows[1].t and rows[1].near == 1 and abs(rows[1].n - 8996) < 8996 * 0.3
    assert abs(rows[2].near - 1 / 3) < 0.15 and abs(rows[2].inside - 0.5) < 0.2
    assert (rows[3].near, rows[3].inside, rows[3].n) == (0.5, 1, 2)
    assert [rows[k].near for k in (4, 5, 6, 7)] == [1, 1, 0, 0] and [rows[k].n for k in (4, 5, 6)] == [1, 0, 0]
    assert [r["n_shingles"] for r in fp.fingerprint_documents(df.where("doc_id in (3, 5)")).orderBy("doc_id").collect()] == [2, 0]
    assert fp.fingerprint_documents(df.limit(0)).count() == 0


def test_fingerprints_of_parts_merge(spark):
    parts = [("g", "a b c d e f"), ("g", "b c d e f g"), ("g", None), (None, "q"), ("e", "")]
    merged = fp.merge_fingerprints(spark.createDataFrame(parts, "g string, text string").select("g", fp.fingerprint("text").alias("fingerprint")), ["g"])
    whole = spark.createDataFrame([("g", "a b c d e f g"), (None, "q"), ("e", "")], "g string, text string")
    assert ({r["g"]: r["fingerprint"] for r in merged.collect()}
            == {r["g"]: r["f"] for r in whole.select("g", fp.fingerprint("text").alias("f")).collect()})
    many = spark.range(5000).select(F.lit(1).alias("g"), F.array(F.xxhash64("id")).alias("fingerprint"))
    least = sorted(r[0] for r in spark.range(5000).select(F.xxhash64("id")).collect())[:fp.SIZE]
    assert fp.merge_fingerprints(many, ["g"]).first()["fingerprint"] == least


def test_trie_of_made_up_turns(spark):
    turns = [(5, 1, "user", "hi", 0), (5, 2, "bot", "yes", 0), (7, 2, "bot", "yes", 0), (7, 1, "user", "hi", 0), (8, 1, "user", "hi", 0),
             (9, None, None, None, 0), (9, 1, "user", "hi", 0), (None, 1, "user", "hi", 0), (6, 1, "user", "hi", 0), (6, 2, "bot", "no", 0)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, a long")
    trie = prefix_trie(table, spark.createDataFrame([(3,), (5,), (None,)], "conv_id long"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    assert sorted(map(tuple, trie.nodes.select(*columns).collect())) == [
        (3, 0, None, 6, 2, 3, 6 + 3), (5, 1, 3, 4, 2, 2, 6 + 3), (5, 2, 5, 2, 0, 1, 3), (6, 2, 5, 1, 0, 1, 0), (9, 1, 3, 1, 1, 1, 0), (9, 2, 9, 1, 0, 1, 0)]
    assert sorted((r["conv_id"], r["depth"]) for r in trie.ends.collect()) == [(3, 0), (5, 2), (6, 2), (7, 2), (8, 1), (9, 2)]
    assert prefix_trie(table.limit(0)).nodes.count() == 0


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(1)
    base = ["".join(rng.choices("abcdeéÿ", k=rng.randint(1, 7))) for _ in range(150)]
    slips = [w[:k] + x + w[k + y:] for w in base for k, x, y in [(rng.randrange(len(w)), rng.choice(["", "b", "ö"]), rng.choice([0, 1]))]]
    counts = {w: rng.choice([1, 1, 2, 10, 100, 1000]) for w in [*base, *slips] if w}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    links = {w: [] for w in counts}
    for a, b in itertools.permutations(counts, 2):
        if near(a, b):
            links[a].append(b)
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in links.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    table = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long").withColumn("form", F.lit(1))
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(table).collect()}
    assert found == {w: (form.get(w), root(w), n, len(links[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert sum(root(w) != form.get(w, w) for w in counts) > 3
    assert spelling_variants(table.limit(0)).count() == 0


def test_word_counts(spark):
    texts = spark.createDataFrame([("Abcdefg abcdefG, x9abcdefgh",), (None,), ("",), ("ÀBcdefg" + "z" * 5000,), ("short",)], "text string")
    assert {r["word"]: r["n"] for r in word_counts(texts).collect()} == {"abcdefg": 2, "abcdefgh": 1, "Àbcdefg" + "z" * 5000: 1}
