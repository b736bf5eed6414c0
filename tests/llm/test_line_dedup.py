"""Tests for line deduplication."""

import random
import re
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql.functions import split, transform

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    assign_doc_ids,
    random_words,
)
from tests.tables import collect_rows
from tickerloom.llm import line_dedup
from tickerloom.llm.line_dedup import chunk_spans, remove_repeated_chunks

BLOCK = [f"shared line {i}" for i in range(40)]


def corpus_with_blocks():
    rng = random.Random(5)
    texts = [
        random_words(rng, rng.randrange(6))
        + BLOCK[rng.randrange(30) :]
        + random_words(rng, 20, 3)
        for _ in range(60)
    ]
    texts += (
        [["", " ", "alone", "\t", ""]] * 2
        + [["same"] * 9] * 2
        + [random_words(rng, 20_000)] * 2
    )
    return assign_doc_ids([*map("\n".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])


def reference_line_dedup(docs_df, texts):
    spans = by_id(
        docs_df.withColumn("spans", chunk_spans(split("text", "\n"))), "spans"
    )
    seen, result = set(), {}
    for doc_id in sorted(doc_id for doc_id in texts if texts[doc_id] is not None):
        lines = texts[doc_id].split("\n")
        chunks = [
            tuple(lines[span["start"] :][: span["length"]]) for span in spans[doc_id]
        ]
        assert [line for chunk in chunks for line in chunk] == lines
        assert len(lines) == 1 or min(map(len, chunks)) > 1
        kept_lines = []
        for chunk in chunks:
            if (
                chunk not in seen
                or sum(bool(brute_force.words(line)) for line in chunk) < 2
            ):
                kept_lines += chunk
            seen.add(chunk)
        result[doc_id] = "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
    return dict.fromkeys(texts, (None, 0, 0)) | result


def reference_chunk_starts(lines):
    """Return each chunk's starting line index, reproducing Spark's `xxhash64` in Python."""
    nonblank_indices = [i for i, line in enumerate(lines) if brute_force.words(line)]
    hashes = [xxhash.xxh64_intdigest(lines[i].encode(), 42) for i in nonblank_indices]
    rolling_hashes = []
    for i in range(len(hashes)):
        seed = 42
        for line_hash in reversed(hashes[max(0, i - 1) : i + 1]):
            seed = xxhash.xxh64_intdigest(line_hash.to_bytes(8, "little"), seed)
        rolling_hashes.append(seed - (seed >> 63 << 64))
    interior = range(1, len(rolling_hashes) - 2)
    boundaries = [
        i + 1
        for i in interior
        if rolling_hashes[i] < min(rolling_hashes[i - 1], rolling_hashes[i + 1])
    ]
    for start, end in pairwise([0, *boundaries, len(rolling_hashes)]):
        candidates = range(start + 2, end - 1, 2)
        boundaries += [
            i
            for i in candidates
            if rolling_hashes[i - 1] in (rolling_hashes[i - 2], rolling_hashes[i])
        ]
    return [0, *(nonblank_indices[i] for i in sorted(boundaries))]


def test_chunk_boundaries_match_reference_rolling_hash(spark):
    texts = {
        doc_id: text
        for doc_id, text in corpus_with_blocks().items()
        if text is not None
    }
    starts = chunk_spans(split("text", "\n"))["start"]
    actual = by_id(documents(spark, texts).withColumn("starts", starts), "starts")
    assert actual == {
        doc_id: reference_chunk_starts(text.split("\n"))
        for doc_id, text in texts.items()
    }


def collect_dedup_results(docs_df):
    rows = collect_rows(remove_repeated_chunks(docs_df))
    return {
        row["doc_id"]: (row["text"], row["n_lines"], row["n_removed_lines"])
        for row in rows
    }


def test_dedup_matches_reference_implementation(
    spark, eager_skew_splitting, recorded_plans
):
    texts = corpus_with_blocks()
    docs_df = documents(spark, texts)
    assert collect_dedup_results(docs_df) == reference_line_dedup(docs_df, texts)
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(recorded_plans)
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    original_hashed_chunks = line_dedup._hashed_chunks

    def hash_with_collisions(lines, spans):
        return transform(
            original_hashed_chunks(lines, spans),
            lambda c: c.withField("hash", c["hash"] % 1),
        )

    monkeypatch.setattr(line_dedup, "_hashed_chunks", hash_with_collisions)
    deduped_df = remove_repeated_chunks(
        documents(spark, {1: "a\nb", 2: "a\nB", 3: "a\nb", 4: "a\nb "})
    )
    assert by_id(deduped_df, "n_removed_lines") == {1: 0, 2: 0, 3: 2, 4: 0}


def test_detects_duplicate_block_at_any_offset(spark):
    unique_lines = {
        offset: [f"line {n} of {offset}" for n in range(offset + 1)]
        for offset in range(12)
    }
    texts = {
        offset: "\n".join([*lines[1:], *BLOCK, lines[0]])
        for offset, lines in unique_lines.items()
    }
    for offset, (text, _, num_removed) in collect_dedup_results(
        documents(spark, texts)
    ).items():
        assert num_removed >= 28 if offset else num_removed == 0
        assert set(unique_lines[offset]) <= set(text.split("\n"))


def test_fully_removes_duplicate_text_with_blank_line_separators(spark):
    originals = [
        sep.join(["", *BLOCK, ""]) for sep in ("\n\n", "\r\n\r\n", "\n \n\t\n")
    ]
    deduped_df = remove_repeated_chunks(
        documents(spark, dict(enumerate(originals * 2)))
    )
    assert by_id(deduped_df, "text") == dict(enumerate([*originals, "", "", ""]))


def test_removes_all_interior_paragraphs_of_duplicate_block(spark):
    unique_lines = {
        offset: [f"line {n} of {offset}" for n in range(offset + 1)]
        for offset in range(6)
    }
    texts = {
        offset: "\n\n".join([*lines[1:], *BLOCK, lines[0]])
        for offset, lines in unique_lines.items()
    }
    for offset, (text, _, _) in collect_dedup_results(documents(spark, texts)).items():
        kept_lines = set(text.split("\n"))
        assert kept_lines.isdisjoint(BLOCK[6:-6]) if offset else text == texts[0]
        assert set(unique_lines[offset]) <= kept_lines


@pytest.mark.parametrize("radius", [1, 2])
def test_collapses_runs_of_repeated_lines_to_bounded_length(spark, radius):
    runs = [["a"] * 91, ["b"] * 5000, ["c", ""] * 60, ["d", "e"] * 60]
    texts = {
        n: "\n".join([f"head {n}", *run, f"tail {n}"]) for n, run in enumerate(runs)
    }
    deduped_texts = by_id(
        remove_repeated_chunks(documents(spark, texts), radius=radius), "text"
    )
    for doc_id, text in texts.items():
        kept_lines = deduped_texts[doc_id].split("\n")
        assert set(kept_lines) == set(text.split("\n"))
        assert sum(map(bool, kept_lines)) <= 10 * radius


def test_texts_are_shuffled_once(spark, sample_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    deduped_df = remove_repeated_chunks(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    deduped_df.collect()
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan parquet") == 1
