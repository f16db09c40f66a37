"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from darkhours.llm import jaccard_join
from darkhours.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from darkhours.llm.partenum import Similarity
from darkhours.llm.rare_shingles import assign_cohorts_by_rare_shingles
from tests.llm.corpus import (
    bag,
    documents,
    random_text,
    random_words,
    table,
    with_conflicting_columns,
)

STRICT_SIMILARITY = Similarity(width=4, threshold=0.85)


def shingles(text: str, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def reference_similar_pairs(
    texts: list[str], similarity: Similarity
) -> dict[tuple[int, int], float]:
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    scores = {
        (i, j): Fraction(len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a & b
    }
    threshold = Fraction(str(similarity.threshold))
    return {pair: float(score) for pair, score in scores.items() if score >= threshold}


def reference_clusters(texts: list[str], similarity: Similarity) -> Counter:
    labels = list(range(len(texts)))
    for pair in reference_similar_pairs(texts, similarity):
        low, high = sorted(labels[doc_id] for doc_id in pair)
        labels = [low if label == high else label for label in labels]
    shingle_counts = [len(shingles(text, similarity.width)) for text in texts]
    return Counter(zip(range(len(texts)), shingle_counts, labels, strict=True))


def make_near_duplicate_chains(seed: int) -> list[str]:
    """Generate chains of near-duplicate texts by applying small edits to earlier variants."""
    rng, texts = random.Random(seed), []
    passage = random_words(rng, 40)
    for size in (1, 3, 9, 17, 30, 60, 66, 125, 250):
        variants = [random_words(rng, size)]
        for _ in range(24):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + size // 60)):
                pos = rng.choice([rng.randrange(len(words)), len(words)])
                words[pos : pos + 1] = random_words(rng, 1)
            variants.append(words)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in variants]
    texts += [
        " ".join(passage + random_words(rng, rng.randint(1, 12))) for _ in range(40)
    ]
    texts += [texts[50].upper(), "é a b c", "É a b c", "a b", "a b"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_sets_at_threshold_always_share_a_signature(threshold):
    rng = random.Random(9)
    similarity = Similarity(1, threshold)
    numerator, denominator = similarity.ratio
    for overlap in [*range(1, 140)] * 4 + [1000, 4096]:
        words = [
            f"w{rng.getrandbits(60)}" for _ in range(overlap * denominator // numerator)
        ]
        split_index = rng.choice([overlap, rng.randint(overlap, len(words))])
        texts = [
            " ".join(words[:split_index]),
            " ".join(words[:overlap] + words[split_index:]),
        ]
        left, right = similarity.sign(pa.array(texts)).field("signatures").to_pylist()
        assert set(left) & set(right)


def test_unrelated_sets_share_no_signature():
    rng = random.Random(10)
    texts = [random_text(rng, rng.randint(4, 300)) for _ in range(2000)]
    signatures = STRICT_SIMILARITY.sign(pa.array(texts)).field("signatures").flatten()
    assert len(signatures.unique()) == len(signatures)


def test_groups_match_brute_force(spark):
    texts = make_near_duplicate_chains(11)
    groups = find_similar_groups(documents(spark, enumerate(texts)))
    assert bag(groups) == reference_clusters(texts, Similarity())


def test_groups_match_brute_force_when_cohorts_are_tiled(spark, no_broadcasts):
    texts = make_near_duplicate_chains(12)
    groups = find_similar_groups(
        documents(spark, enumerate(texts)), STRICT_SIMILARITY, block_bytes=12_000
    )
    assert bag(groups) == reference_clusters(texts, STRICT_SIMILARITY)


@pytest.mark.parametrize("similarity", [STRICT_SIMILARITY, Similarity(1, 0.5)])
def test_similar_texts_always_share_a_rare_shingle_cohort(spark, similarity):
    texts = make_near_duplicate_chains(14)
    texts_df = table(spark, enumerate(texts), "text_key bigint, text string")
    assignments = bag(assign_cohorts_by_rare_shingles(texts_df, similarity))
    cohorts = [
        {cohort for cohort, key in assignments if key == n} for n in range(len(texts))
    ]
    assert all(
        cohorts[i] & cohorts[j] for i, j in reference_similar_pairs(texts, similarity)
    )


def test_tile_rows_scale_linearly_for_templated_pages(spark, monkeypatch):
    rng = random.Random(15)
    original_compare = jaccard_join._Join.compare
    tile_rows = Counter()
    template = random_text(rng, 150)

    def compare_spy(join, tiles, choose):
        tile_rows[size] += tiles.count()
        return original_compare(join, tiles, choose)

    monkeypatch.setattr(jaccard_join._Join, "compare", compare_spy)
    for size in (1000, 4000):
        pages = [f"{template} {random_text(rng, 50)}" for _ in range(size)]
        pages += [f"{page} {random_text(rng, 3)}" for page in pages[: size // 10]]
        groups = find_similar_groups(
            documents(spark, enumerate(pages)), STRICT_SIMILARITY, block_bytes=250_000
        )
        expected = Counter((n, n % size) for n in range(len(pages)))
        assert bag(groups, "doc_id", "component_id") == expected
    assert tile_rows[4000] <= 5 * tile_rows[1000]


def test_known_groups_are_merged_with_similarity_groups(spark):
    docs = documents(
        spark, [(1, "a"), (2, "b"), (3, "B"), (4, "c"), (5, None), (6, "d")]
    )
    known_groups = table(
        spark,
        [(1, 0), (2, 0), (5, 0), (4, 4), (9, 4)],
        "doc_id long, component_id long",
    )
    deduplicated = drop_near_duplicates(docs, known_groups=known_groups)
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 4, 5, 6]


def test_pairs_link_representatives_to_each_other_and_to_exact_duplicates(spark):
    texts = make_near_duplicate_chains(13)
    representative_ids = [texts.index(text) for text in texts]
    expected = [
        (i, j, score)
        for (i, j), score in reference_similar_pairs(texts, STRICT_SIMILARITY).items()
        if representative_ids[i] == i and representative_ids[j] in (i, j)
    ]
    pairs = find_similar_pairs(
        documents(spark, enumerate(texts)), STRICT_SIMILARITY, block_bytes=30_000
    )
    assert bag(pairs) == Counter(expected)


def test_threshold_boundary_for_very_long_texts(spark):
    words = [f"w{n}" for n in range(100_003)]
    texts = [" ".join(words), " ".join(words[:85_003]), " ".join(words[-85_002:])]
    groups = find_similar_groups(documents(spark, enumerate(texts)), STRICT_SIMILARITY)
    assert sorted(groups.collect()) == [(0, 100_000, 0), (1, 85_000, 0), (2, 84_999, 2)]


EDGE_CASE_ROWS = [
    (None, "a b"),
    (1, None),
    (2, ""),
    (3, ""),
    (4, "A b"),
    (4, "A b"),
    (4, "c"),
    (5, "c"),
]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    groups = find_similar_groups(
        with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, (None, "d")]))
    )
    singletons = [(1, 0, 1), (2, 0, 2), (3, 0, 3), (None, 1, None)]
    assert bag(groups) == Counter(
        [*singletons, (None, 1, 4), *[(4, 1, 4)] * 3, (5, 1, 4)]
    )
    assert find_similar_groups(documents(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(1, None), (2, ""), (3, ""), (4, "A b"), (4, "c")]
    assert bag(deduplicated, "doc_id", "text") == Counter(expected)
