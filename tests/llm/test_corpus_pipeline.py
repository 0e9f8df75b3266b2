"""Every stage of the corpus pipeline keeps clean documents whole, whatever other columns they have."""

from __future__ import annotations

import pytest

import corpus_pipeline

ENGLISH = "The old owl sat near the river and watched how the boats went by, one after another, until the sun had gone down."
GERMAN = "Die alte Eule sitzt an dem Fluss und sieht den Booten zu, die eines nach dem anderen kommen, bis die Sonne untergeht."
ITEM = "seven wise owls watch from an old oak tree at night while the river sleeps"
#: Made-up documents, one with a fake credential and one with a benchmark item.
TEXTS = [ENGLISH, GERMAN, "This is how we reach the server in the cellar: password = abc123def and then we wait until the green light goes on.", f"Before it came this. {ITEM}. And after it came something else.", None, "", ENGLISH, "12 ½ ²"]
COLUMNS = "doc_id long, text string, lang string, score string, spans int, blob string, other_columns int, node int, component_id int, n int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "de" if t == GERMAN else "en", f"s{i}", i, "b", i, i, i, i) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize("stage, kept", [("language", {0, 1, 2, 3, 6}), ("near duplicates", {0, 1, 2, 3, 4, 5, 7}),
                                         ("benchmark leaks", {0, 1, 2, 4, 5, 6, 7}), ("secrets", set(range(8)))])
def test_stage_keeps_clean_documents_and_all_columns(spark, folder, stage, kept):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert out.schema.simpleString() == docs.schema.simpleString()
    before, after = ({r["doc_id"]: tuple(r) for r in rows.collect()} for rows in (docs, out))
    assert set(after) == kept
    changed = {i for i in kept if before[i] != after[i]}
    assert changed == ({2} if stage == "secrets" else set())
    assert stage != "secrets" or "abc123def" not in after[2][1]
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs.limit(0), folder).count() == 0


def test_whole_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == {0, 1, 2} and all(r["lossless"] and len(r["token_ids"]) % 4 == 0 for r in rows)
