"""The whole preparation of a small corpus, made up for these tests."""

import hashlib

import corpus_pipeline
from tests.llm.texts import prose

LINE = prose(900, 60)
ITEM = prose(901, 30)


def write_tables(spark, folder, extra=""):
    clean = [prose(i, 120) for i in range(40)]
    toxic = [f"{prose(100 + i, 20)} vile scum drop dead {prose(200 + i, 20)}" for i in range(20)]
    texts = [*clean, *toxic, clean[0], clean[1] + " ", f"{prose(300, 50)} {LINE}", f"{prose(301, 50)} {LINE}", f"{prose(302, 40)} {ITEM}", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.selectExpr("*", *([extra] if extra else [])).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(40 <= i < 60)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts


def test_each_stage_takes_out_its_share(spark, scratch_dir):
    texts = write_tables(spark, scratch_dir)
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    # Of the empty and the null text, whose fingerprints are equal, the first stays.
    assert sorted(rows) == [*range(40), 62, 63, 65]
    digest = {i: hashlib.sha256((texts[i] or "").encode()).hexdigest() for i in rows}
    assert [i for i in rows if rows[i]["decoded_sha256"] != digest[i]] == [63]


def test_ids_of_kept_documents_are_not_broadcast(spark, scratch_dir):
    spark.createDataFrame([(1, "a b c d"), (2, "a b c d")], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert [r["doc_id"] for r in kept.collect()] == [1]
    assert "BroadcastHashJoin" not in kept._jdf.queryExecution().executedPlan().toString()


def test_stages_keep_columns_of_any_name(spark, scratch_dir):
    odd = "7 AS n_bytes, 'a' AS n_removed, 1.5D AS kept, doc_id AS document, array(1) AS `a.b ``c`, 3 AS row, 2 AS pieces, 'x' AS doc, 5 AS fingerprint, 6 AS score, 8 AS component_id"
    write_tables(spark, scratch_dir)
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet").selectExpr("*", *odd.split(", "))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch_dir)
        assert out.columns == docs.columns, name
        row = out.where("doc_id = 5").first()
        assert (row["n_bytes"], row["kept"], row["document"], row["a.b `c"]) == (7, 1.5, 5, [1]), name
    assert corpus_pipeline.encode(spark, docs, scratch_dir).count() == docs.count()
