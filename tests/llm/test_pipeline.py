import pytest

import corpus_pipeline
from shelfcast.llm.frames import stored
from shelfcast.llm.queries import SCHEMAS
from shelfcast.sources.tables import create_small_dataframe, table_path
from tests.llm.corpus import to_multiset, documents, replace_random_words, generate_text


def write_tables(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        create_small_dataframe(
            spark, tables.get(name, []), SCHEMAS[name]
        ).write.parquet(table_path(data_dir, name))
    return data_dir


def test_each_stage_removes_only_its_target_documents(spark, out_dir):
    # The toxic word is synthetic.
    benchmark_text = generate_text(-1, 30)
    toxic_word = "grumbox"
    languages = ("en", "de", "fr")
    texts = [
        f"{generate_text(n, 60, languages[n % 3])} {toxic_word * (n % 5 == 0)}"
        for n in range(200)
    ]
    training_rows = [
        (n, text, languages[n % 3], "web", len(text)) for n, text in enumerate(texts)
    ]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(200)]
    data_dir = write_tables(
        spark,
        out_dir,
        documents=training_rows,
        labels=labels,
        benchmark=[(0, benchmark_text)],
    )

    original_text = generate_text(1000, 300)
    duplicate_row = (4, generate_text(1004, 50, "fr"), None, None)
    clean_rows = [
        (1, original_text),
        (2, generate_text(1002, 40_000, "de")),
        (None, generate_text(1003, 50)),
        duplicate_row,
    ]
    removed_by_stage = {
        "language_id": [(10, None), (11, ""), (12, "совсем другой язык")],
        "toxicity": [(20, f"{generate_text(1020, 900)} {toxic_word}")],
        "ngram_jaccard_join": [
            (30, original_text.upper()),
            (31, replace_random_words(original_text, 0, 4)),
            duplicate_row,
        ],
        "benchmark_decontamination": [
            (
                40,
                f"{generate_text(1040, 500)} {benchmark_text} {generate_text(1041, 9)}",
            )
        ],
    }
    docs_df = input_df = documents(
        spark, clean_rows + sum(removed_by_stage.values(), [])
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        del removed_by_stage[name]
        assert docs_df.dtypes == input_df.dtypes
        assert to_multiset(docs_df.select("doc_id", "text")) == to_multiset(
            row[:2] for row in clean_rows + sum(removed_by_stage.values(), [])
        )
    token_totals = (
        pack(spark, docs_df, data_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    assert to_multiset(
        (doc_id, doc_tokens - packed_tokens)
        for doc_id, doc_tokens, packed_tokens in token_totals
    ) == to_multiset((row[0], 0) for row in clean_rows)


@pytest.mark.parametrize("is_empty", [False, True])
def test_end_to_end_run_packs_filtered_documents(spark, tiny_dir, out_dir, is_empty):
    pieces_df = corpus_pipeline.run(
        spark, write_tables(spark, out_dir) if is_empty else tiny_dir
    )
    assert pieces_df.select("doc_id").distinct().count() in (
        [0] if is_empty else range(120, 190)
    )
