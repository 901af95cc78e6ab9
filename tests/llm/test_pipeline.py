"""The corpus pipeline, stage by stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from trendsmith.llm.common import stored


def test_stages_remove_what_they_should_and_keep_the_rest(docs, words, spark, tmp_path):
    def prose(seed):
        return "\n".join(" ".join(words(30, seed * 10 + k)) for k in range(5))
    leak = " ".join(words(25, 999))
    texts = {n: prose(n) for n in range(1, 9)} | {20: prose(1), 21: None, 22: "spam " * 500, 23: prose(23) + "\n" + leak,
                                                 24: prose(2).replace("\n", " ")}
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table = docs(texts).withColumn("extra", F.lit(1))
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stored(stage(spark, table, str(tmp_path)))
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars", "extra"]
        left.append({r.doc_id for r in table.collect()})
    clean = set(range(1, 9))
    assert left == [clean | {20, 23, 24}, clean | {23, 24}, clean | {23}, clean]
    assert {r.doc_id: r.text for r in table.collect()} == {n: texts[n] for n in clean}
    packed = corpus_pipeline.STAGES[-1][1](spark, table, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == clean
