"""Tests for the full-table queries and the corpus pipeline on generated data."""

import hashlib
import random
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import by_id, documents, random_words
from tests.tables import read, collect_rows
from tickerloom.llm import digests_sql, queries, rankings_sql
from tickerloom.llm.exact_dedup import mark_exact_duplicates


def read_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read(data_dir, "documents")}


def is_held_out(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == 1


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, digests_sql.EXACT_DUPLICATE_GROUPS),
        (queries.substring_dedup, digests_sql.WORDS_OUTSIDE_REPEATS),
    ],
    ids=["exact_dedup", "substring_dedup"],
)
def test_result_matches_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table().to_pylist()
    assert_same_rows(collect_rows(query(spark, sample_dir)), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.collocations, rankings_sql.TOP_COLLOCATIONS),
        (queries.lexical_search, rankings_sql.BEST_MATCHING_DOCUMENTS),
    ],
    ids=["collocations", "lexical_search"],
)
def test_ranking_matches_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, medium_dir).toArrow()
    assert actual.schema.types == expected.schema.types and len(expected) > 10
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def test_near_dedup_matches_brute_force(spark, medium_dir):
    expected = brute_force.near_duplicate_components(
        read_texts(medium_dir), size=4, percent=80
    )
    assert by_id(queries.near_dedup(spark, medium_dir), "component_id") == expected


def test_bpe_round_trip_is_lossless(spark, sample_dir):
    digests = by_id(queries.bpe_round_trip(spark, sample_dir), "decoded_sha256")
    texts = read_texts(sample_dir).items()
    assert digests == {
        doc_id: hashlib.sha256(text.encode()).hexdigest() for doc_id, text in texts
    }


@pytest.mark.parametrize(
    "query", [queries.line_dedup, queries.token_counts, queries.packed_pieces]
)
def test_output_includes_every_document(spark, sample_dir, query):
    assert {row["doc_id"] for row in collect_rows(query(spark, sample_dir))} == set(
        read_texts(sample_dir)
    )


def test_embedding_neighbours_meet_recall_target(spark, medium_dir):
    points = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read(medium_dir, "embeddings")
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id in points
        if query_id % 100 == 0
        for vec_id in sorted(
            points, key=lambda i: np.linalg.norm(points[i] - points[query_id])
        )[1:11]
    }
    actual = (
        queries.embedding_neighbours(spark, medium_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(ground_truth) and len(
        ground_truth & set(actual)
    ) >= 0.9 * len(ground_truth)


def test_toxicity_is_accurate_on_held_out_labels(spark, medium_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read(medium_dir, "labels")}
    rows = collect_rows(queries.toxicity_scores(spark, medium_dir))
    assert all(row["held_out"] == is_held_out(row["doc_id"], 3) for row in rows)
    negatives, positives = (
        [row for row in rows if row["held_out"] and labels.get(row["doc_id"]) == label]
        for label in (0, 1)
    )
    assert (
        np.mean([pos["score"] > neg["score"] for pos in positives for neg in negatives])
        > 0.85
    )
    assert np.mean([row["predicted"] for row in positives]) > 0.6
    assert np.mean([row["predicted"] for row in negatives]) < 0.02


def test_concatenated_clean_texts_stay_below_toxicity_threshold(spark, medium_dir):
    texts = read_texts(medium_dir)
    rng = random.Random(1)
    labels = [
        row for row in read(medium_dir, "labels") if is_held_out(row["doc_id"], 3)
    ]
    clean_texts = [texts[row["doc_id"]] for row in labels if row["toxic"] == 0]
    concatenated = [
        "\n".join(rng.choices(clean_texts, k=rng.randint(100, 400))) for _ in range(50)
    ]
    # The insult is synthetic test data.
    toxic_text = f"{concatenated[0]}\nYou worthless idiot, you clown, you loser!"
    model = queries.toxicity_model(spark, medium_dir)
    *clean_scores, toxic_score = model.scores(pa.array([*concatenated, toxic_text]))
    assert np.mean(np.array(clean_scores) >= queries.TOXICITY_THRESHOLD) <= 0.02
    assert toxic_score >= queries.TOXICITY_THRESHOLD


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, medium_dir):
    texts = read_texts(medium_dir)
    expected = brute_force.unigram_scores(
        texts, {n for n in texts if not is_held_out(n, 5)}
    )
    rows = collect_rows(queries.language_model_scores(spark, medium_dir))
    base_scores = {row["doc_id"]: row["base_score"] for row in rows}
    assert base_scores == pytest.approx(
        {doc_id: stats[-1] for doc_id, stats in expected.items()}
    )
    gains = [
        (r["score"] - r["base_score"]) / r["n_tokens"] for r in rows if r["held_out"]
    ]
    assert np.median(gains) > 0.2


def test_each_pipeline_stage_consumes_previous_stage_output(spark, medium_dir, out_dir):
    pieces_df = corpus_pipeline.run(spark, medium_dir, out_dir)
    stage_dfs = [
        spark.read.parquet(f"{out_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for stage_df in stage_dfs:
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{medium_dir}/documents.parquet").dtypes
        )
        assert stage_df.filter("n_chars != length(text)").isEmpty()
    non_toxic, line_deduped, near_deduped, substring_deduped = (
        by_id(df, "text") for df in stage_dfs
    )

    texts = read_texts(medium_dir)
    labels = read(medium_dir, "labels")
    assert non_toxic.items() < texts.items()
    assert (
        np.mean([(row["doc_id"] in non_toxic) != row["toxic"] for row in labels]) > 0.95
    )
    assert line_deduped.keys() < non_toxic.keys() and 0.8 * len(non_toxic) < len(
        line_deduped.items() & non_toxic.items()
    )
    components = brute_force.near_duplicate_components(line_deduped, size=5, percent=80)
    assert near_deduped == {
        doc_id: line_deduped[doc_id] for doc_id in components.values()
    }
    expected_words = brute_force.remove_repeated_windows(near_deduped, window=50)
    assert {
        doc_id: brute_force.words(text) for doc_id, text in substring_deduped.items()
    } == {doc_id: words for doc_id, words in expected_words.items() if words}
    assert (
        by_id(pieces_df.filter("start = 0"), "doc_tokens").keys()
        == substring_deduped.keys()
    )


def test_all_stages_handle_multi_megabyte_texts(spark, medium_dir):
    def generate_lines(num_lines):
        return [" ".join(random_words(rng, 40, 10**6)) for _ in range(num_lines)]

    def run_stage(stage_name, texts):
        stage = dict(corpus_pipeline.STAGES)[stage_name]
        return by_id(stage(spark, documents(spark, texts), medium_dir), "text")

    rng = random.Random(2)
    shared_suffix = generate_lines(30)
    long_text, short_text = (
        "\n".join(generate_lines(count) + shared_suffix) for count in (8000, 10)
    )
    variants = {1: long_text, 2: long_text.replace("\n", " "), 3: f"{long_text}."}
    assert len(long_text) > 2 * 2**20
    assert by_id(mark_exact_duplicates(documents(spark, variants)), "keep_id") == {
        1: 1,
        2: 1,
        3: 3,
    }
    # The insult is synthetic test data.
    assert run_stage(
        "toxicity", {1: long_text, 2: f"{long_text} worthless idiot clown loser"}
    ) == {1: long_text}
    assert run_stage("line_dedup", {1: long_text, 2: long_text}) == {1: long_text}
    assert run_stage("near_dedup", variants | {4: short_text}) == {
        1: long_text,
        4: short_text,
    }
    deduped_texts = run_stage("substring_dedup", {1: short_text, 2: long_text})
    assert (
        deduped_texts[1] == short_text
        and deduped_texts[2].split() == long_text.split()[: -30 * 40]
    )
    pieces_df = corpus_pipeline.pack(
        spark, documents(spark, {1: long_text}), medium_dir
    )
    packed_tokens, doc_tokens = pieces_df.selectExpr(
        "sum(length)", "max(doc_tokens)"
    ).first()
    assert packed_tokens == doc_tokens > 8000 * 40


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, out_dir, monkeypatch):
    def make_stage(stage_number):
        def append_stage_number(spark, docs, data_dir):
            started_stages.append(stage_number)
            should_fail = started_stages == [1, 2, 3, 4]
            doc_id_expr = (
                f"if({should_fail}, raise_error('lost'), doc_id * 10 + {stage_number})"
            )
            return docs.selectExpr(f"{doc_id_expr} AS doc_id")

        return f"stage_{stage_number}", append_stage_number

    started_stages = []
    pq.write_table(pa.table({"doc_id": [9]}), Path(tmp_path, "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, range(1, 6))))
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, str(tmp_path), out_dir)
    assert corpus_pipeline.run(spark, str(tmp_path), out_dir).collect() == [(912345,)]
    assert started_stages == [1, 2, 3, 4, 4, 5]
