"""Test the five corpus pipeline stages on edge-case documents and empty input."""

import corpus_pipeline
from fundsieve.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, SECRET


def test_each_stage_processes_previous_stage_output(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    results = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, odd_dir))
        assert name == "packing" or docs.dtypes == input_dtypes
        results.append(docs.collect())
    identified, exact_deduped, near_deduped, redacted, packed = results

    rows_with_letters = [
        row for row in EDGE_CASE_DOCUMENTS if any(map(str.isalpha, row[1] or ""))
    ]
    assert_rows_equal([row[:3] for row in identified], rows_with_letters)

    by_id_desc = sorted(
        identified, key=lambda row: (row.doc_id is None, row.doc_id or 0)
    )[::-1]
    by_length_asc = sorted(by_id_desc, key=lambda row: len(row.text))
    longest_by_key = {b"".join(row.text.encode().split()): row for row in by_length_asc}
    assert_rows_equal(exact_deduped, longest_by_key.values())

    fingerprints = {
        row: brute_force.fingerprint(row.text)
        for row in by_id_desc
        if row in exact_deduped
    }
    components = brute_force.find_connected_components(set(fingerprints.values()))
    assert_rows_equal(
        near_deduped,
        {components[value]: row for row, value in fingerprints.items()}.values(),
    )
    assert len(near_deduped) < len(exact_deduped) < len(identified)

    texts = [
        (row.doc_id, row.text.replace(SECRET, "[REDACTED]")) for row in near_deduped
    ]
    assert_rows_equal(
        [(*row[:2], row.n_chars) for row in redacted], [(*t, len(t[1])) for t in texts]
    )
    assert any("[REDACTED]" in row.text for row in redacted)

    assert_rows_equal(
        [row[:5] for row in packed],
        [p for t in texts for p in brute_force.split_into_chunks(*t)],
    )
    assert brute_force.validate_and_count_sequences(packed, 1024) < len(packed)


def test_pipeline_handles_empty_input(spark, empty_dir):
    packed_df = corpus_pipeline.run(spark, empty_dir)
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns
