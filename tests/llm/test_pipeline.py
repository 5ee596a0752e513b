"""The corpus pipeline on made-up documents: each stage's decisions take effect."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_over_made_up_documents(spark, tmp_path):
    rng = random.Random(2)
    names = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st")]
    prose = lambda n: " ".join("the of and in".split()[i % 4] if i % 3 == 0 else rng.choice(names) for i in range(n))
    passage, copied = prose(40), prose(400)
    texts = {i: "Shared menu line\n" + prose(200) for i in range(40)}
    texts |= {100: copied, 101: copied, 102: copied.replace("the", "THE"), 103: prose(90) + "\n" + passage, 104: "too short", 105: None, 106: "spam! " * 90}
    docs = spark.createDataFrame([(i, t, "en", "site", len(t or "")) for i, t in texts.items()], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    seen = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, str(tmp_path))
        assert seen.schema.names == docs.schema.names
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(rows) == [*range(40), 100]
    assert all(r.decoded == texts[i].removeprefix("Shared menu line\n") and r.n_tokens == len(r.ids) for i, r in rows.items())
