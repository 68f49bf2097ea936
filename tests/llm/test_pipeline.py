"""The corpus pipeline from start to end, on documents made up for the test."""

from __future__ import annotations

import pytest

SCHEMAS = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
           "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}
PASSAGE = "which of these nine rivers flows north through four countries before it meets the sea"
STORY = " ".join(f"word{i}" for i in range(60))
TEXTS = {1: STORY, 2: STORY + " end", 3: STORY, 4: f"Before it. {PASSAGE} And after it.", 5: None, 6: "",
         7: "A short and clean text."}


@pytest.mark.parametrize("texts", [TEXTS, {}], ids=["documents", "empty tables"])
def test_all_stages(spark, folder, texts):
    pipeline = pytest.importorskip("corpus_pipeline")
    rows = {"documents": [(i, t, "en", "a", len(t or "")) for i, t in texts.items()], "labels": [],
            "benchmark": [(1, PASSAGE)] if texts else []}
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{folder}/{name}.parquet")
    found = {r.doc_id: r.decoded for r in pipeline.run(spark, folder).collect()}
    assert set(found) == ({1, 4, 5, 6, 7} if texts else set())  # the smallest id of near copies stays
    if texts:
        assert (found[1], found[7], found[5], found[6]) == (STORY, TEXTS[7], "", "")
        assert "rivers" not in found[4] and "Before it" in found[4] and "after it" in found[4]
