"""The whole corpus pipeline on a small folder of documents made up for the test."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    rng = random.Random(11)
    words = ["".join(rng.choices("aeiou", k=1) + rng.choices("bdlmnrst", k=1) + rng.choices("aeiou", k=1)) * rng.choice([1, 2]) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passage = prose(40)
    texts = [prose(rng.randint(60, 200)) for _ in range(160)]
    texts += [texts[0]] * 5 + [f"{prose(50)} {passage} {prose(50)}" for _ in range(4)] + ["", None, "#$%& ++ == " * 40, "@@ ;; {} " * 60]
    docs = [(k, t, "en", f"src{k % 4}", len(t or "")) for k, t in enumerate(texts)]
    labels = [(k, int(k < 169), 0) for k in range(0, len(texts), 2)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    stored = docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == stored.columns, name
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
    good, single, cut, mixed = left
    assert len(good) >= 165 and not good.keys() & {169, 170, 171, 172}
    assert single.keys() & {0, *range(160, 165)} == {0} and single.keys() >= good.keys() - set(range(160, 165))
    assert cut.keys() == single.keys() and sum(passage in text for text in cut.values()) == 1
    assert all(cut[k] == single[k] for k in cut if k < 160)
    assert set(mixed.items()) <= set(cut.items()) and len(mixed) > 60

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {}
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], np.uint32).tolist())
    assert {k: tokenizer.decode(v[:-1]) for k, v in ids.items()} == mixed
