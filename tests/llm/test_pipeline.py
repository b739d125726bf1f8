"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from airloom.session import materialize
from tests.llm.inputs import (
    make_partitioned_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_transforms_previous_stage_output(
    spark, tmp_path, tiktoken_encoding
):
    shared_passage = generate_text(5_000, 60)
    texts = {i: generate_text(i, 80) for i in range(300)}
    # "grubhead" is a made-up insult that marks the toxic documents in this test.
    texts |= {i: f"grubhead {generate_text(i, 80)} grubhead" for i in range(300, 400)}
    texts |= {
        400: generate_text(400, 2_000),
        401: generate_text(400, 2_000) + " more",
        402: texts[7].upper(),
    }
    texts |= {
        403: f"{generate_text(403, 200)} {shared_passage}",
        404: f"{generate_text(404, 200)}.{shared_passage}",
    }
    texts[405] = texts[7]
    rows = [
        (i, text, None, ["a", "b", None][position % 3], text and len(text) or None)
        for position, (i, text) in enumerate(
            [*texts.items(), *make_edge_case_documents()]
        )
    ]
    labels_df = make_partitioned_df(
        spark, [(i, int(i >= 300)) for i in range(400)], LABELS_SCHEMA
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    docs_df = input_df = with_conflicting_columns(
        make_partitioned_df(spark, rows, DOCUMENTS_SCHEMA)
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        results.append(docs_df.collect())
    non_toxic, doc_deduped, span_deduped, mixed, encoded = results

    def count_ids(stage_rows):
        return Counter(row[0] for row in stage_rows)

    assert count_ids(rows) - count_ids(non_toxic) == Counter(range(300, 400))
    assert count_ids(non_toxic) - count_ids(doc_deduped) == Counter(
        [401, 405, 1002, 1003, 1007]
    )
    before, after = (
        {row.doc_id: row.text for row in output}
        for output in (doc_deduped, span_deduped)
    )
    assert {i for i in before.keys() - {1008} if before[i] != after[i]} == {404, -5}
    assert after[404] == f"{generate_text(404, 200)}." and after[-5] == "ab"
    assert all(row.n_chars == (row.text and len(row.text)) for row in span_deduped)
    assert set(mixed) < set(span_deduped) and max(Counter(mixed).values()) in (2, 3)
    assert Counter(
        (row.doc_id, row.n_tokens, *row.token_ids) for row in encoded
    ) == Counter(
        (row.doc_id, len(tokens), *tokens)
        for row in mixed
        for tokens in [tiktoken_encoding.encode_ordinary(row.text or "")]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_partitioned_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_partitioned_df(spark, [], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert result_df.collect() == []
