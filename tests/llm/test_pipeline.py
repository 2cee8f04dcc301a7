"""The corpus pipeline end to end on the smallest tables."""

import os

import corpus_pipeline


def test_stages_keep_their_promises(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).toPandas(), docs.schema)
        assert docs.columns == columns, name
        if name != "source mixing":
            assert 0.5 * before < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == docs.count()


def test_run(spark, data_root):
    assert corpus_pipeline.run(spark, os.path.join(data_root, "odd")).count() > 0


def _stage(spark, name, rows, folder, schema="doc_id long, text string, source string, lang string, n_chars long, ratio string, row int"):
    docs = spark.createDataFrame(rows, schema).repartition(3)
    path = os.path.join(folder, f"{name}-{len(os.listdir(folder))}")
    docs.write.parquet(path)
    got = dict(corpus_pipeline.STAGES)[name](spark, spark.read.parquet(path), os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert got.columns == docs.columns
    return [tuple(r) for r in got.collect()]


def _doc(key, text, source="s", more="kept"):
    return (key, text, source, "en", len(text or ""), more, 7)


def test_rows_without_ids_repeated_rows_and_clashing_columns(spark, out_dir):
    prose = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    both = [_doc(1, prose(1)), _doc(1, prose(2)), _doc(2, prose(1) + " more"), _doc(None, prose(3)), _doc(None, prose(3)), _doc(3, None), _doc(4, "")]
    kept = _stage(spark, "near duplicates", both, out_dir)
    groups = [{prose(1), prose(1) + " more"}, {prose(2)}, {prose(3)}, {None}, {""}]
    assert len(kept) == 5 and all(sum(r[1] in g for r in kept) == 1 for g in groups)
    assert all(r[5:] == ("kept", 7) for r in kept)

    assert sorted(map(str, _stage(spark, "secret scans", both, out_dir))) == sorted(str((*r[:4], None if r[1] is None else r[4], *r[5:])) for r in both)
    judged = _stage(spark, "quality rules", both, out_dir)
    assert {r[1] for r in judged} <= {r[1] for r in both} - {None, ""} and all(r[5:] == ("kept", 7) for r in judged)
    # One source: the mix takes one and a half times its words, rows without an id included.
    mixed = _stage(spark, "source mixing", [_doc(None if k % 2 else k, prose(k)) for k in range(400)], out_dir)
    assert 580 <= len(mixed) <= 620 and 250 <= sum(r[0] is None for r in mixed) <= 350


def test_empty_table(spark, out_dir):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert _stage(spark, name, [], out_dir) == []
