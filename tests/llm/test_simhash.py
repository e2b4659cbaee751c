import random

import numpy as np
import pytest
import xxhash

from loanloom.llm import golay, queries
from loanloom.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_components,
)
from loanloom.operators.frames import create_literal_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    plain_words,
    generate_text,
    read_table_rows,
    check_and_drop_extra_columns,
)


def compute_simhash(text: str | None) -> int:
    words = plain_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    bit_counts = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(axis=0)
    return sum(
        1 << bit for bit in np.flatnonzero(2 * bit_counts > len(hashes)).tolist()
    )


def find_connected_components(fingerprints: list[int], max_distance: int) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = [
        np.flatnonzero(np.bitwise_count(values ^ value) <= max_distance)
        for value in values
    ]
    labels = np.arange(len(values))
    while not np.array_equal(
        labels,
        new_labels := np.array([labels[neighbors].min() for neighbors in adjacency]),
    ):
        labels = new_labels
    return labels.tolist()


def brute_force_simhash_clusters(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [compute_simhash(text) for _, text in rows]
    return [
        (row[0], value, rows[label][0])
        for row, value, label in zip(
            rows, fingerprints, find_connected_components(fingerprints, 2)
        )
    ]


def test_golay_code_is_perfect():
    assert (golay.nearby_codeword_indices(golay.bit_flip_masks(23, 3))[:, 0] == 0).all()
    nearest = golay.nearby_codeword_indices(np.arange(0, 1 << 23, 37))[:, 0]
    assert len(set(nearest.tolist())) == 4096


@pytest.mark.parametrize(("distance", "trials"), [(2, 200), (3, 10), (4, 1)])
def test_fingerprints_within_hamming_distance_share_a_key(distance, trials):
    masks = golay.bit_flip_masks(64, distance)
    for fingerprint in np.random.default_rng(0).integers(-(2**63), 2**63, trials):
        keys = golay.fuzzy_keys(fingerprint ^ masks, distance)
        assert np.isin(keys, keys[0]).any(axis=1).all()


@pytest.mark.parametrize(("distance", "crowd"), [(2, 32), (1, 1), (3, 4)])
def test_components_match_brute_force_for_chains_and_dense_clusters(
    spark, distance, crowd
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) - 2**63 for _ in range(20)]
    for _ in range(150):
        fingerprints.append(
            rng.choice(fingerprints[-25:])
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 4)))
        )
    fingerprints = sorted(
        {
            *fingerprints,
            *(fingerprints[0] ^ rng.getrandbits(9) << 18 for _ in range(120)),
        }
    )
    labels = find_connected_components(fingerprints, distance)
    fingerprints_df = create_literal_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    expected = [
        (value, fingerprints[label])
        for value, label in zip(fingerprints, labels)
        if labels.count(label) > 1
    ]
    assert_same_rows(
        find_fingerprint_components(fingerprints_df, distance, crowd), expected
    )


def test_simhash_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = brute_force_simhash_clusters(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(
        queries.simhash_components(spark, data_dir),
        [(a, f"{b:016x}", c) for a, b, c in expected],
    )


def test_edge_cases_match_brute_force_and_deduplicate_to_one_row_per_cluster(
    spark, no_key_is_harmless
):
    text = generate_text(3000, "original")
    rows = [
        (7, text),
        (3, text.upper() + " more"),
        (None, text),
        (4, "two words"),
        (5, "a b c d"),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    expected = brute_force_simhash_clusters(rows)
    actual = [
        (row[0], row[1] % 2**64, row[2])
        for row in find_near_duplicate_components(docs_df).collect()
    ]
    assert_same_rows(actual, expected)
    duplicates = {
        (7, text),
        (None, text),
        (9002, ""),
        (9003, " \t\r\n\n "),
        (None, None),
    }
    assert_same_rows(
        check_and_drop_extra_columns(drop_near_duplicates(docs_df)),
        set(rows) - duplicates,
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
