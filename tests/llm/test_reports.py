"""Test built-in corpus jobs against SQL or brute force on sample, edge-case and empty tables."""

import html
import re
import zlib
from collections import defaultdict

import pytest

from fundsieve.llm import reports
from tests.compare import assert_rows_equal, parametrize_jobs, parametrize_data_dirs
from tests.llm import brute_force
from tests.llm.corpus import run_reference_sql, read_rows, read_document_texts

with_all_data_dirs = parametrize_data_dirs("small_dir", "odd_dir", "empty_dir")


@pytest.fixture
def texts(data_dir):
    return read_document_texts(data_dir)


@parametrize_jobs(reports.exact_duplicates, reports.document_quality)
@with_all_data_dirs
def test_job_matches_reference_sql(job, data_dir, result):
    assert_rows_equal(result, run_reference_sql(data_dir, job.__name__))


@parametrize_jobs(reports.near_duplicates)
@with_all_data_dirs
def test_near_duplicates(result, texts):
    fingerprints = [(doc_id, brute_force.fingerprint(text)) for doc_id, text in texts]
    components = brute_force.find_connected_components(
        {value for _, value in fingerprints}
    )
    expected = []
    for doc_id, value in fingerprints:
        members = [
            other_id for other_id, other in fingerprints if other in components[value]
        ]
        min_doc_id = min(
            (member for member in members if member is not None), default=None
        )
        expected.append((doc_id, f"{value:016x}", min_doc_id, len(members)))
    assert_rows_equal(result, expected)


@parametrize_jobs(reports.document_shards)
@with_all_data_dirs
def test_document_shards(result, texts):
    rows = result.collect()
    encoded = [(doc_id, text.encode()) for doc_id, text in texts]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "rows") for doc_id, data in encoded
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    if min(brute_force.validate_and_count_shard_rows(rows, 40)) > 10:
        n_distinct_texts = len({row.text_crc32 for row in rows})
        n_cross_shard_duplicates = (
            len({(row.text_crc32, row.shard) for row in rows}) - n_distinct_texts
        )
        assert n_cross_shard_duplicates <= 0.05 * (len(rows) - n_distinct_texts)


@parametrize_jobs(reports.packed_pieces)
@with_all_data_dirs
def test_packed_pieces(result, texts):
    rows = result.collect()
    expected = [
        piece
        for document in texts
        for piece in brute_force.split_into_chunks(*document)
    ]
    assert_rows_equal([row[:5] for row in rows], expected)
    n_reference_bins = len(
        brute_force.best_fit_remaining_capacities([row.length for row in rows], 1024)
    )
    assert (
        brute_force.validate_and_count_sequences(rows, 1024) <= 1.003 * n_reference_bins
    )


@parametrize_jobs(reports.document_languages)
@with_all_data_dirs
def test_document_languages(result, data_dir, small_dir):
    rows = result.collect()
    source_rows = read_rows(data_dir, "documents", "doc_id", "text", "lang")
    expected = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 3 == 1,
            any(map(str.isalpha, text or "")),
        )
        for doc_id, text, _ in source_rows
    ]
    assert_rows_equal([(*row[:2], row.lang_pred != "und") for row in rows], expected)
    assert all(0 <= row.score <= 1 for row in rows)
    labels = {
        doc_id: lang
        for doc_id, text, lang in source_rows
        if lang and len(text or "") > 100
    }
    is_correct = [
        pred == labels[doc_id]
        for doc_id, held_out, pred, _ in rows
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) and (
        data_dir != small_dir or len(is_correct) > 200
    )


@parametrize_jobs(reports.document_secrets)
@with_all_data_dirs
def test_document_secrets(result, texts):
    expected = []
    for doc_id, text in texts:
        spans = brute_force.find_secrets_reference(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [serialized_spans.count(kind) for kind in ("assign", "access", "hex")]
        expected.append(
            (doc_id, *counts, brute_force.sha256(serialized_spans), serialized_spans)
        )
    assert_rows_equal(result, expected)


@parametrize_jobs(reports.token_round_trip)
@with_all_data_dirs
def test_token_round_trip(result, texts):
    encoding = brute_force.build_tiktoken_encoding(brute_force.multilingual_ranks())
    expected = []
    for doc_id, text in texts:
        ids = encoding.encode_ordinary(text)
        digests = map(brute_force.sha256, [",".join(map(str, ids)), text])
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(result, expected)


@parametrize_jobs(reports.page_texts)
@parametrize_data_dirs("small_dir")
def test_page_texts(result, data_dir):
    expected = []
    for page_id, url, page in read_rows(data_dir, "pages", "page_id", "url", "html"):
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        words = [
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        ]
        text = "\n\n".join(" ".join(block) for block in words if block)
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(result, expected)


def test_quality_filter_agrees_with_human_labels(spark, small_dir):
    kept_by_id = dict(
        reports.document_quality(spark, small_dir).select("doc_id", "kept").collect()
    )
    kept_by_label = defaultdict(list)
    for doc_id, label in read_rows(small_dir, "labels", "doc_id", "quality"):
        kept_by_label[label].append(kept_by_id[doc_id])
    assert sum(kept_by_label[1]) > 0.9 * len(kept_by_label[1]) and sum(
        kept_by_label[0]
    ) < 0.05 * len(kept_by_label[0])
