"""End-to-end tests for the corpus pipeline."""

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from firsttry.llm import jobs
from firsttry.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.support import (
    make_edge_case_documents,
    make_edge_case_texts,
    random_text,
    load_sample_texts,
)


def count_mixed_documents(spark, doc_counts: dict[str, int]) -> dict[str, int]:
    """Return document counts per synthetic language after mixing. Each language's name is its alphabet."""
    texts = {lang: random_text(40, 0, lang, n_types=20) for lang in doc_counts}
    rows = [
        (i, texts[lang], lang) for i, lang in enumerate(Counter(doc_counts).elements())
    ]
    docs = create_local_df(spark, rows, "doc_id long, text string, lang string")
    return dict(
        corpus_pipeline.mix_to_targets(spark, docs, "")
        .groupBy("lang")
        .count()
        .collect()
    )


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_tables, tmp_path
):
    encoded = corpus_pipeline.run(spark, sample_tables, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    input_dtypes = spark.read.parquet(f"{sample_tables}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_dfs)
    assert stage_dfs[-1].where("n_chars != length(text)").isEmpty()
    non_toxic, doc_deduped, span_deduped, mixed = (
        dict(df["doc_id", "text"].collect()) for df in stage_dfs
    )

    is_toxic = dict(
        jobs.score_toxicity(spark, sample_tables)["doc_id", "predicted"].collect()
    )
    assert non_toxic == {
        i: text
        for i, text in load_sample_texts(sample_tables).items()
        if not is_toxic[i]
    }
    assert doc_deduped == {
        i: non_toxic[i] for i in brute_force.cluster_near_duplicates(non_toxic).values()
    }
    span_results = brute_force.remove_repeated_spans(doc_deduped, 100)
    assert span_deduped == {
        i: text_bytes.decode(errors="ignore")
        for i, (_, text_bytes) in span_results.items()
    }
    assert mixed.items() < span_deduped.items() and stage_dfs[-1].count() == len(mixed)
    n_words = [len(" ".join(texts.values()).split()) for texts in (mixed, span_deduped)]
    words_by_lang = Counter()
    for lang, text in stage_dfs[2]["lang", "text"].collect():
        words_by_lang[lang] += len(text.split())
    # The smallest language is kept in full; the others are downsampled in proportion to sqrt(size).
    word_budget = sum(
        (min(words_by_lang.values()) * size) ** 0.5 for size in words_by_lang.values()
    )
    assert n_words[0] / n_words[1] == pytest.approx(word_budget / n_words[1], abs=0.06)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    expected_ids = {
        i: tokenizer.encode(text, add_special_tokens=False).ids
        for i, text in mixed.items()
    }
    assert dict(encoded["doc_id", "ids"].collect()) == expected_ids


@pytest.mark.parametrize("n_rows", [0, len(make_edge_case_texts())])
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path, n_rows):
    docs = make_edge_case_documents(spark).limit(n_rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = create_local_df(
        spark, [(1, None), (None, 1), (5, 0)][:n_rows], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    mixed = spark.read.parquet(f"{tmp_path}/out/mixing")
    assert mixed.columns == docs.columns and encoded.count() == mixed.count()
    assert spark.read.parquet(f"{tmp_path}/out/suffix_dedup").count() == min(n_rows, 7)


@pytest.mark.parametrize("sizes", [{"abc": 200}, {"abc": 200, "xyz": 200}])
def test_corpus_already_at_target_mix_is_not_downsampled(spark, sizes):
    assert count_mixed_documents(spark, sizes) == sizes


def test_skewed_corpus_is_downsampled_to_target_mix_with_warning(spark):
    with pytest.warns(UserWarning, match="'xyz'.* 23%"):
        doc_counts = count_mixed_documents(spark, {"abc": 5000, "xyz": 200})
    assert doc_counts == {"abc": pytest.approx(1000, rel=0.1), "xyz": 200}
