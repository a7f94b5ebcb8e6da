"""Test the corpus pipeline on a synthetic corpus with one targeted case per stage."""

import random

import corpus_pipeline
from quotawatch.llm.inputs import SCHEMAS
from quotawatch.sources.scratch import materialize
from tests.llm.corpora import (
    SYLLABLES,
    write_data_dir,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import executed_plan, sorted_rows


def build_pipeline_corpus():
    rng = random.Random(1)
    langs = [*SYLLABLES] * 15
    texts = [generate_text(rng, 200, lang) for lang in langs]
    rows = list(zip(range(100), texts, langs))
    rows += [(100, None, "aa"), (101, "", None), (102, "12 34 !", "aa")]
    rows += [(103, texts[0].upper(), "aa"), rows[6]]
    rows += [(104, texts[3] + " then", "aa")]
    rows += [
        (105, f"{generate_text(rng, 200, 'bb')}|{texts[1][:500]}", "bb"),
        (106, texts[4][:400], "bb"),
    ]
    rows += [
        (None, generate_text(rng, 200), None),
        (107, generate_text(rng, 50_000), "aa"),
    ]
    return [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, text, lang in rows
    ]


def test_each_stage_removes_only_its_target_documents(spark):
    docs = with_conflicting_columns(
        table(spark, build_pipeline_corpus(), SCHEMAS["documents"]), "score", "kept"
    )
    expected = {doc_id: text for doc_id, text, *_ in build_pipeline_corpus()}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [[100, 101, 102], [0], [104], [106]], strict=True
    ):
        filtered_df = materialize(stage(spark, docs, "unused"))
        assert filtered_df.dtypes == docs.dtypes
        docs, expected = filtered_df, {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        assert {row.doc_id for row in docs.collect()} == set(expected)
    expected[105] = expected[105][:-500]
    rows = docs.collect()
    assert len(rows) == len(expected)
    assert all(
        row.text == expected[row.doc_id] and row.n_chars == len(row.text)
        for row in rows
    )
    assert {row.doc_id for row in pack_stage(spark, docs, "unused").collect()} == set(
        expected
    )


def test_passage_removal_udf_runs_once_despite_downstream_filter(spark):
    text = generate_text(random.Random(2), 40)
    docs = table(
        spark, [(1, text), (2, f"{text}|own"), (3, text)], "doc_id BIGINT, text STRING"
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs, "unused")
    plan = executed_plan(deduplicated_df)
    assert plan.count("ArrowEvalPython") == plan.count("cut_out(") == 1
    assert sorted_rows(deduplicated_df) == [(1, text), (2, "|own")]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, documents=[])
    )
    assert "sequence_id" in packed_df.columns and packed_df.collect() == []
