"""End-to-end tests for the corpus queries and the corpus pipeline."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hirescope.llm import queries
from hirescope.llm.inputs import read_benchmark_items
from hirescope.session import materialize_to_parquet
from tests.comparing import assert_same_rows, to_dicts
from tests.conftest import create_session
from tests.llm.corpus import make_documents_df, generate_text, with_extra_columns
from tests.rows import frame

LEADING_COLUMNS = {
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.benchmark_contamination: "doc_id bigint, contaminated boolean",
    queries.document_secrets: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string",
    queries.packed_pieces: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint",
    queries.near_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    queries.deduplicated_lines: "doc_id bigint, text string, n_lines bigint",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint",
    queries.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
}


@pytest.fixture(scope="module")
def results(spark, tiny_data) -> dict:
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                LEADING_COLUMNS,
                pool.map(lambda query: query(spark, tiny_data), LEADING_COLUMNS),
            )
        )


@pytest.fixture(scope="module")
def docs(tiny_data) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{tiny_data}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_query_has_expected_schema_and_covers_all_input_ids(results, tiny_data, query):
    result_df = results[query]
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[query])
    input_table = pq.read_table(
        f"{tiny_data}/{'pages' if query is queries.page_texts else 'documents'}.parquet"
    )
    assert set(result_df.toArrow()[0].to_pylist()) == set(input_table[0].to_pylist())


@pytest.mark.parametrize(
    "query",
    [queries.document_secrets, queries.quality_verdicts, queries.deduplicated_lines],
)
def test_native_queries_use_no_python_udfs(results, capsys, query):
    results[query].explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
    assert ("Exchange" in plan) == (query is queries.deduplicated_lines)


def test_quality_counts_match_reference_sql(results, tiny_data):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{tiny_data}/documents.parquet'"
        )
        expected = connection.sql(queries.QUALITY_VERDICTS_SQL).to_arrow_table()
    assert_same_rows(
        results[queries.quality_verdicts].select(expected.column_names), expected
    )


def test_models_generalize_to_held_out_documents(results, docs):
    predictions = to_dicts(results[queries.document_languages].where("held_out"))
    assert sum(
        row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in predictions
    ) >= 0.95 * len(predictions)
    score, base_score = (
        results[queries.language_model_scores]
        .where("held_out")
        .groupBy()
        .sum("score", "base_score")
        .first()
    )
    assert base_score < score < 0


def test_flags_exactly_the_documents_containing_benchmark_items(
    results, docs, tiny_data
):
    items = pq.read_table(f"{tiny_data}/benchmark.parquet")["text"].to_pylist()
    expected_ids = {
        doc_id
        for doc_id, row in docs.items()
        if any(item.lower() in row["text"].lower() for item in items)
    }
    assert expected_ids == {
        row["doc_id"]
        for row in to_dicts(
            results[queries.benchmark_contamination].where("contaminated")
        )
    }


BENCHMARK_ITEM = f"{generate_text('question', 25)}? {generate_text('answer', 8)}."


@pytest.fixture
def folder(spark, tmp_path) -> str:
    frame(
        spark, "item_id long, text string", [(1, BENCHMARK_ITEM), (2, None)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_parses_last_sentence_of_benchmark_item_as_answer(spark, folder):
    question, _, answer = BENCHMARK_ITEM.partition("? ")
    assert_same_rows(
        read_benchmark_items(spark, folder),
        [(1, f"{question}? ", answer), (2, None, None)],
    )


@pytest.mark.parametrize(
    "broadcast_bytes", ["1000000", "64"], ids=["broadcast", "screened and shuffled"]
)
def test_each_stage_drops_expected_documents(spark, folder, broadcast_bytes):
    spark = create_session(spark, {"spark.hirescope.broadcastBytes": broadcast_bytes})
    clean_rows = [
        (n, generate_text(n, 200, language), language, "web")
        for n, language in enumerate(["en", "de", "fr"] * 6)
    ]
    edge_case_rows = [
        (20, None, "en"),
        (21, "12345 !!!", "en"),
        (22, clean_rows[0][1], "en"),
        (23, f"{clean_rows[1][1]}x\n{generate_text(23, 200, 'de')}", None),
        (24, clean_rows[2][1].replace(" ", "  "), "fr"),
        (25, f"{generate_text(25)} {BENCHMARK_ITEM}", "en"),
        (27, clean_rows[5][1].replace(" ", "\n", 2), "fr"),
        (None, generate_text(26), "en"),
        clean_rows[3],
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, clean_rows + edge_case_rows),
        "score",
        "row",
        "matches",
        "n_lines",
        "ids",
    )
    expected_dropped_ids = dict(
        zip(dict(corpus_pipeline.STAGES), [[20, 21], [22, 24], [3, 27], [25]])
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_to_parquet(stage(spark, docs_df, folder))
        ids_before, ids_after = (
            Counter(df.toArrow()["doc_id"].to_pylist()) for df in (docs_df, output_df)
        )
        assert (
            ids_before - ids_after == Counter(expected_dropped_ids[name])
            and output_df.dtypes == docs_df.dtypes
        )
        docs_df = output_df
    deduplicated_text = generate_text(23, 200, "de")
    assert_same_rows(
        docs_df.where("doc_id = 23").select("text", "lang", "n_chars"),
        [(deduplicated_text, "de", len(deduplicated_text))],
    )

    chunks = to_dicts(corpus_pipeline.STAGES[-1][1](spark, docs_df, folder))
    assert {chunk["doc_id"] for chunk in chunks} == {*range(18), 23, None}
    assert all(chunk["ids_crc32"] == zlib.crc32(chunk["ids"]) for chunk in chunks)


def test_pipeline_handles_empty_corpus(spark, folder, monkeypatch):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", folder, f"{folder}/packed"])
    corpus_pipeline.main()
    assert spark.read.parquet(f"{folder}/packed").isEmpty()
