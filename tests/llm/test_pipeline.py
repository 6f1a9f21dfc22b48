"""End-to-end tests from documents to token ids, on a synthetic corpus with one case per stage."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    store,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillbook.llm.bpe import resolve_tokenizer_path
from tillbook.llm.queries import TOKENIZER_FILENAME
from tillbook.sources.feeds import read_table
from tillbook.sources.scratch import materialize

FOOTER = generate_text("footer", 8)
LEAK = generate_text("benchmark", 20)
TEXTS = [
    (1, f"Home | About | Shop\n{generate_text(1)}\n{FOOTER}"),
    (2, f"{generate_text(2)}\n{FOOTER}"),
    (3, f"{generate_text(3)}\n{FOOTER}"),
    *[(4, generate_text("copied", 200))] * 2,
    (5, generate_text("copied", 199)),
    (6, f"{generate_text(6)} {LEAK}"),
    (7, "Spam. " * 100),
    (8, FOOTER),
    (None, generate_text("no id")),
    *EDGE_CASE_ROWS,
]


def write_documents(data_dir, rows) -> str:
    store(data_dir, "benchmark", {"item_id": "int64", "text": "string"}, [(1, LEAK)])
    schema = {"doc_id": "int64", "text": "string", "lang": "string", "n_chars": "int64"}
    return store(data_dir, "documents", schema, rows)


def test_each_stage_filters_previous_output_and_preserves_schema(spark, tmp_path):
    data_dir = write_documents(tmp_path, TEXTS)
    docs_df = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "kept", "n_dropped"
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
        )
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))]
        )
    assert ids_by_stage[0] == ids_by_stage[1] == [None, 1, 2, 3, 4, 4, 5, 6]
    assert ids_by_stage[2:] == [[None, 1, 2, 3, 4, 6], [None, 1, 2, 3, 4]]


@pytest.mark.parametrize("texts", [TEXTS, []], ids=["cases", "empty"])
def test_pipeline_tokenizes_cleaned_texts(spark, tmp_path, texts):
    cleaned_rows = (
        [
            (None, generate_text("no id")),
            (1, generate_text(1)),
            (2, generate_text(2)),
            *TEXTS[2:4],
        ]
        if texts
        else []
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    result_df = corpus_pipeline.run(spark, write_documents(tmp_path, texts)).select(
        "doc_id", "token_ids"
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in cleaned_rows
    ]
