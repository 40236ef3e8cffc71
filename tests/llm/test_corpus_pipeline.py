"""All stages of the corpus pipeline on odd rows whose columns are named like those that the stages add."""

import corpus_pipeline

NAMES = ["doc_id", "text", "lang", "source", "n_chars", "score", "secrets", "size", "target", "draws", "_row", "a.b"]
SCHEMA = ", ".join(f"`{n}` {'long' if n in ('doc_id', 'n_chars') else 'string'}" for n in NAMES)


def test_stages_keep_odd_rows_and_clashing_columns(spark, tmp_path):
    prose = " ".join(f"word{i}" for i in range(60))
    # A made-up credential: it opens nothing.
    secret = "the password = Zk39xQpLm27TnB and more"
    texts = [(1, prose), (2, prose + " end"), (3, secret), (4, None), (5, ""), (None, "no id here"), (7, "a b c"), (7, "a b c")]
    rows = [(i, t, None, "web", 0, *(f"{n}{i}" for n in NAMES[5:])) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = docs.collect()
        assert docs.columns == NAMES
        assert all(r[n] == f"{n}{r.doc_id}" for r in kept[name] for n in NAMES[5:])
    ids = {name: sorted(r.doc_id or 0 for r in found) for name, found in kept.items()}
    assert ids["toxicity"] == [0, 1, 2, 3, 4, 5, 7, 7]
    assert ids["near copies"] == ids["secrets"] == [0, 1, 3, 4, 5, 7]
    assert {r.text for r in kept["secrets"] if r.doc_id == 3} == {"the [secret] and more"}
    assert corpus_pipeline.pack(spark, docs, str(tmp_path)).filter("length > 0").count() > 0
