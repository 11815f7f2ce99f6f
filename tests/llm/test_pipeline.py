"""End-to-end tests for the corpus pipeline, from documents to packed sequences."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, count_tuples
from tests.llm.test_toxicity import example


def write_tables(spark, output_dir, rows, labels=(), benchmark_items=()):
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(benchmark_items, "item_id long, text string")
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")


def test_removes_duplicate_contaminated_and_toxic_documents(spark, tmp_path):
    original = generate_text(1000, 20_000)
    question = generate_text(1001, 12)
    injected_rows = [
        (1000, original),
        (1001, original.replace(" ", "")),
        (1002, f"{original} And a few words more."),
        (1003, f"{generate_text(1003, 80)} {question}"),
    ]
    rows = [(n, example(n)) for n in range(400)] + injected_rows + EDGE_CASE_ROWS
    write_tables(
        spark,
        tmp_path,
        rows,
        [(n, int(n % 5 == 0)) for n in range(300)],
        [(0, question)],
    )

    first_pieces_df = corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0")
    expected_ids = [n for n in range(400) if n % 5]
    expected_ids += [1000, 9003, 9004, 9005, 9006, 9007, 9007, None, -5]
    assert count_tuples(first_pieces_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )


def test_handles_empty_inputs(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
