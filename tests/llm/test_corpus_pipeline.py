"""The corpus pipeline over a small folder of tables."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.odd_rows import sentences
from tests.llm.test_classifiers import labelled_texts


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rows, labels = labelled_texts()
    rows += [(1000 + i, text) for i, text in rows[2:5]] + [(2000, None), (2001, "")]
    rows += [(3000 + i, f"{' '.join(sentences(50 + i, 6))} {' '.join(sentences(5, 12))}") for i in range(3)]
    spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in rows],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, str(tmp_path))
        if number < 4:
            assert result.dtypes == docs.dtypes
        result.write.parquet(f"{tmp_path}/stage-{number}")
        docs = spark.read.parquet(f"{tmp_path}/stage-{number}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good = {i for i, quality, toxic in labels if quality and not toxic}
    assert len(good - kept[0]) <= 2 and not {i for i, quality, _ in labels if not quality} & kept[0]
    assert not {1002, 1003, 1004} & kept[1] and good & kept[0] <= kept[1]
    assert good & kept[1] <= kept[3]
    assert kept[3] == kept[4]


def test_a_single_unwanted_document_does_not_shrink_the_mix(spark, tmp_path):
    rows, labels = labelled_texts()
    left = next(i for i, good, toxic in labels if not good)
    kept = {i for i, good, toxic in labels if good and not toxic}
    long = [(5000 + i, " ".join(text for j, text in rows[i:i + 60] if j in kept)) for i in range(0, 180, 60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([row for row in rows if row[0] in kept | {left}] + long, "doc_id long, text string")
    drawn = {r.doc_id for r in corpus_pipeline.mix_domains(spark, docs, str(tmp_path)).collect()}
    assert drawn >= kept | {i for i, _ in long}
