"""The pipeline from documents to training sequences.  All texts are made up for the test."""

import random

import corpus_pipeline

NOTICE = "All rights to this page are reserved by the people who wrote it"


def prose(rng, words, n):
    return " ".join(rng.choices(words, k=n))


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rng = random.Random(4)
    languages = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(400)]
                 for lang, letters in (("xx", "aeioutnrsl"), ("yy", "bcdfghykmz"))}
    texts = {i: prose(rng, languages["xx" if i % 3 else "yy"], 120) for i in range(60)}
    langs = {i: "xx" if i % 3 else "yy" for i in texts}
    item = prose(rng, languages["xx"], 40)
    for i in range(10):
        texts[i] += f"\n{NOTICE}"  # in unrelated documents
    texts[70] = texts[20]  # a copy
    texts[71] = f"{texts[40]}\n{item}"
    texts |= {72: "1234 5678 !!", 73: None, 74: ""}
    rows = [(i, t, langs.get(i), "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", item), ("b2", texts[5].split()[0])], "item_id string, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        done = f"{tmp_path}/{len(kept)}"
        stage(spark, docs, str(tmp_path)).write.parquet(done)
        before, docs = docs, spark.read.parquet(done)
        kept[name] = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
        assert name == "packing" or docs.columns == before.columns
        if name == "line dedup":
            found = {r.doc_id: r for r in docs.collect()}
            assert all(found[i].text == texts[i].removesuffix(f"\n{NOTICE}") and found[i].n_chars == len(found[i].text) for i in range(60))
    every = set(range(60))
    assert list(kept.values()) == [every | {70, 71}, every | {70, 71}, every | {71}, every, every]
    assert docs.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).where("`sum(length)` <> `max(doc_tokens)`").count() == 0
    whole = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted((r.doc_id, r.start, r.ids_crc32) for r in whole.collect()) == sorted((r.doc_id, r.start, r.ids_crc32) for r in docs.collect())
