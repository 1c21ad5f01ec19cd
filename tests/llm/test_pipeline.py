"""End-to-end pipeline tests and checks common to all corpus queries. Injected texts are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import plain
from tests.support import Tables, data_folder
from tomegraph.llm import queries
from tomegraph.llm.tables import read_corpus_table, tokenizer_file
from tomegraph.scratch import save


def test_each_stage_handles_its_injected_documents(spark, frame):
    tables = Tables(data_folder("sf0.01"))
    clean_text = plain.generate_text("clean", 300)
    passage = plain.generate_text("passage", 60)
    injected_texts = {
        -9: clean_text,
        -8: f"{plain.generate_text(8, 150)} {passage}",
        -7: None,
        -6: "",
        -5: f"{plain.generate_text(5, 60)} you pathetic worthless idiot, stupid clown",
        -4: clean_text,
        -3: f"{clean_text} and more",
        -2: f"{plain.generate_text(2, 150)}|{passage}",
        -1: "--".join(tables.rows("benchmark")[0]["text"].split()),
    }
    injected_df = frame(
        [*injected_texts.items(), (-9, clean_text), (None, "no id")],
        "id",
        "score",
        "length",
    )
    docs_df = read_corpus_table(spark, tables.folder, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    remaining_ids = set(injected_texts) | {None}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{-5}, {-4, -3}, set(), {-1}]
    ):
        result_df = save(stage(spark, docs_df, tables.folder)).rows
        assert result_df.dtypes == docs_df.dtypes
        docs_df, remaining_ids = result_df, remaining_ids - dropped_ids
        assert {
            row.doc_id for row in docs_df.where("score IS NOT NULL").collect()
        } == remaining_ids

    texts = {
        row.doc_id: row.text
        for row in docs_df.where(
            "n_chars <=> length(text) AND doc_id IS NOT NULL"
        ).collect()
    }
    assert len(texts) > 600 and (texts[-9], texts[-8], texts[-2]) == (
        clean_text,
        injected_texts[-8],
        f"{plain.generate_text(2, 150)}|",
    )
    chunks = (
        corpus_pipeline.packed(spark, docs_df, tables.folder)
        .where("doc_id IS NOT NULL")
        .collect()
    )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    decoded = {}
    for doc_id, doc_chunks in plain.group_and_sort(chunks, "doc_id", "start").items():
        decoded[doc_id] = tokenizer.decode(
            np.frombuffer(b"".join(row.token_ids for row in doc_chunks), "<u4")[
                :-1
            ].tolist()
        )
    assert decoded == {doc_id: text or "" for doc_id, text in texts.items()}


def test_empty_input_returns_no_rows(spark, empty_corpus):
    all_queries = [
        *(
            queries.license_mentions,
            queries.url_verdicts,
            queries.benchmark_contamination,
            queries.quality_verdicts,
        ),
        *(
            queries.repeated_passages,
            queries.document_shards,
            queries.packed_pieces,
            queries.toxicity_scores,
        ),
        *(queries.near_duplicate_groups, corpus_pipeline.run),
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(
                lambda query: query(spark.newSession(), empty_corpus.folder).collect(),
                all_queries,
            )
        )


@pytest.mark.parametrize("query", [queries.license_mentions, queries.quality_verdicts])
def test_rule_scans_prune_columns_and_avoid_shuffles_and_python_udfs(
    spark, corpus, capsys, query
):
    query(spark, corpus.folder).where("n_words > 5").explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert not any(
        operator in plan
        for operator in ("Exchange", "EvalPython", "InArrow", "InPandas")
    )
