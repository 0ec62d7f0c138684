"""The corpus pipeline over a small made-up corpus."""

from __future__ import annotations

import os
import random

import pytest

from cohortlens.llm import tables


def test_the_pipeline_keeps_one_of_each_text_and_frees_its_work(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    pipeline = pytest.importorskip("corpus_pipeline")
    pick = random.Random(1)
    names = [f"{a}{b}" for a in ("ka", "lo", "mi", "ter", "son") for b in ("ra", "ten", "du", "vel", "mo")]
    texts = [" ".join(pick.choice(names) for _ in range(60)) + "." for _ in range(40)]
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate([*texts, texts[0], texts[0] + " once more"])]
    rows += [(90, None, "en", "web", 0), (91, "", None, "web", None), (92, "x y", "en", None, 3)]
    documents = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, documents).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(n, int(n < 40), 0) for n in [*range(40), 90, 91, 92]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = pipeline.run(spark, str(tmp_path)).collect()
    kept = {document["doc_id"] for row in packed for document in row["documents"]}
    assert len(kept & {0, 40, 41}) == 1 and not kept & {90, 91, 92}
    assert kept >= set(range(1, 40))
    assert all(len(row["ids"]) <= 4 * 2048 for row in packed) and not tables._STAGE_FOLDERS
