"""The corpus pipeline on made-up documents with odd rows."""

import corpus_pipeline


def test_every_stage_takes_what_the_one_before_kept(spark, scratch):
    own = "Every one of these made-up sentences belongs to document number {} and to no other, as {} says."
    text = lambda i: "\n".join(own.format(i * 31 + j, "abcdefghij"[(i + j) % 10] * (5 + i % 7)) for j in range(5))
    rows = [(i, text(i), "en" if i % 3 else None, f"s{i % 2}", 0) for i in range(12)]
    rows += [(20, text(1), "en", "s1", 0), (21, None, None, None, None), (22, "123", "en", None, 3), (23, "", "en", "s0", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{len(found)}")
        docs = spark.read.parquet(f"{scratch}/{len(found)}")
        found[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    stages = list(found.values())
    assert not stages[0] & {21, 22, 23} and 20 not in stages[1]
    assert all(b <= a for a, b in zip(stages, stages[1:])) and stages[-1]
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
