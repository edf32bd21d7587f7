import random

import corpus_pipeline
from texts import sentence


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, documents, odd_rows, tmp_path):
    draw = random.Random(12)
    text = lambda n: sentence(draw, n, 20_000)
    clean = [(i, text(120)) for i in range(100, 200)]
    noise = [(i, " ".join(w + "&&&" for w in text(60).split())) for i in range(200, 240)]
    copies = [(i, clean[i % 7][1] + " more") for i in range(300, 310)]
    passage, item = text(70), text(30)
    shared = [(400 + i, f"{text(200)} {passage} {text(20)}") for i in range(3)]
    leaks = [(500, f"{text(100)} {item} {text(9)}")]
    documents([*clean, *noise, *copies, *shared, *leaks, *odd_rows]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(100, 240)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns or name == "encoding"
    assert not left["quality"] & {i for i, _ in noise}
    assert not left["near_duplicates"] & {i for i, _ in copies}
    assert not left["decontamination"] & {500}
    assert left["encoding"] >= {i for i, _ in [*clean, *shared]}
    assert docs.where("not restored").count() == 0
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == left["encoding"]
