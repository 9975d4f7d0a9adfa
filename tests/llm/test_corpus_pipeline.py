"""One document of each kind followed through all stages.  All texts, the
benchmark and the secret are made up."""

import random

import corpus_pipeline


def test_each_stage_does_its_part(spark, scratch):
    rng = random.Random(12)
    common = "the of and to in a is that it was for on with as".split()
    rare = [a + b + c for a in ("har", "mel", "tor", "win", "sal") for b in ("bo", "ri", "ne", "va") for c in ("ur", "ling", "ter", "den")]
    sentence = lambda: " ".join(rng.choice(common if i % 2 else rare) for i in range(14)).capitalize() + "."
    prose = lambda: "\n".join(" ".join(sentence() for _ in range(4)) for _ in range(5))
    passage = sentence() + " " + sentence()
    secret = "AKIA" + "".join(rng.choice("ABCDEFGHIJ234567") for _ in range(16))
    docs = [(i, prose()) for i in range(40)]
    docs += [(100, "# # $ $ | | < >\n" * 40), (101, docs[3][1] + " Indeed."), (102, prose() + "\n" + passage + "\n" + prose()),
             (103, prose() + f"\nThe key {secret} was in use.\n" + prose())]
    table = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t)) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left, now = {}, table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, scratch)
        assert now.columns == table.columns
        left[name] = {r.doc_id for r in now.collect()}
    whole = {i for i, _ in docs}
    assert left["quality rules"] == whole - {100}
    assert left["near duplicates"] == whole - {100, 101}
    assert left["benchmark decontamination"] == left["secret scans"] == whole - {100, 101, 102}

    corpus = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(corpus) <= left["secret scans"] and all(r.taken > 0 for r in corpus.values())
    assert all(corpus[i].text == t for i, t in docs if i in corpus and i != 103)
    masked = now.where("doc_id = 103").first().text
    assert secret not in masked and "was in use" in masked and corpus.get(103, now.where("doc_id = 103").first()).text == masked
