"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from furrow.llm.bpe import decode_tokens
from furrow.llm.queries import load_multilingual_vocabulary
from furrow.session import measured
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_edge_case_df,
    generate_text,
)
from tests.support.tables import assert_same_rows, collect_rows


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (100 + n, generate_text(100 + n, 200, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["en", "de", "fr", "es"] * 9)
    ]
    duplicate_rows = [
        (200, *clean_rows[0][1:]),
        (201, apply_random_edits(clean_rows[1][1], 0, 1), *clean_rows[1][2:]),
    ]
    docs_df = create_edge_case_df(
        spark, [*EDGE_CASE_ROWS[:11], *clean_rows, *duplicate_rows]
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(measured(stage(spark, stage_dfs[-1], "unused")))

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    input_ids, lang_filtered_ids, exact_deduped_ids, near_deduped_ids, mixed_ids, _ = (
        Counter(doc_id for doc_id, in collect_rows(df.select("doc_id")))
        for df in stage_dfs
    )
    assert input_ids - lang_filtered_ids == Counter([1, 2, 3, 4])
    assert lang_filtered_ids - exact_deduped_ids == Counter([6, None, 100])
    assert exact_deduped_ids - near_deduped_ids == Counter([201])
    assert (
        mixed_ids.keys() <= near_deduped_ids.keys()
        and mixed_ids[200] == 3
        and mixed_ids[5] == 1
    )
    decoded_df = decode_tokens(
        stage_dfs[-1], load_multilingual_vocabulary()
    ).selectExpr("doc_id", "string(decoded)")
    assert_same_rows(decoded_df, collect_rows(stage_dfs[-2].select("doc_id", "text")))


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[5:7]], ids=["no rows", "one row twice"]
)
def test_run_reads_input_directory(spark, tmp_path, rows):
    create_edge_case_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    tokenized_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [row.doc_id for row in tokenized_rows] == [row[0] for row in rows[:1]]
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in tokenized_rows)
