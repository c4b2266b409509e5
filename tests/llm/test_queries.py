"""Tests for the built-in corpus jobs at the smallest scale factor."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lakemover.llm.__main__ import JOBS, main
from lakemover.llm.queries import get_tokenizer_path
from tests.llm.test_jaccard_join import brute_force
from tests.support import bag

TABLES = {"warc_round_trip": "pages", "embedding_near_dedup": "embeddings"}


@pytest.fixture(scope="module")
def results(spark, test_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("results")

    def run_job(job):
        main(
            [
                job,
                "--data-dir",
                str(test_data / "sf0.001"),
                "--output",
                str(output_dir / job),
            ]
        )
        return pq.read_table(output_dir / job)

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(JOBS, pool.map(run_job, JOBS)))


@pytest.fixture(scope="module")
def documents(test_data):
    return list(
        bag(
            pq.read_table(
                test_data / "sf0.001" / "documents.parquet", columns=["doc_id", "text"]
            )
        )
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_output_covers_every_input_id(results, test_data, job):
    table = pq.read_table(
        test_data / "sf0.001" / f"{TABLES.get(job, 'documents')}.parquet"
    )
    assert bag(results[job].select([0])).keys() == bag(table.select([0])).keys()


def test_near_duplicate_clusters_match_brute_force(results, documents):
    assert bag(results["ngram_jaccard_join"]) == brute_force(documents)


def test_token_digests_match_reference_tokenizer(results, documents):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = {}
    for doc_id, text in documents:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        ]
        expected[doc_id, len(token_ids), *digests] = 1
    assert bag(results["bpe_round_trip"]) == expected


def test_packing_uses_minimum_number_of_sequences(results):
    packed = results["best_fit_packing"].to_pydict()
    assert len(set(packed["sequence_id"])) == -(-sum(packed["length"]) // 4096)
