"""Tests for the predefined jobs: held-out accuracy on sample data and hand-computed digests."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from darkhours.llm import queries
from darkhours.llm.neighbours import exact_neighbours, measure_recall
from tests.comparison import assert_matches_sql, connect
from tests.llm.corpus import documents, table
from tests.llm.test_fill_in_middle import reference_infill
from tests.test_lost_work import losing_shuffle_output


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_document(text: str) -> str:
        documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return write_document


def held_out_accuracy(result, labels, prediction_col: str, label_col: str) -> float:
    """Return the minimum per-class accuracy on held-out rows."""
    is_correct = (F.col(prediction_col) == F.col(label_col)).cast("double")
    per_class = (
        result.filter("held_out")
        .join(labels, "doc_id")
        .groupBy(label_col)
        .agg(F.avg(is_correct))
    )
    return min(accuracy for _, accuracy in per_class.collect())


@pytest.mark.parametrize(
    "job", [queries.near_duplicate_groups, queries.benchmark_overlap]
)
def test_exact_joins_match_reference_sql_after_shuffle_output_loss(
    spark, data_root, job
):
    data_dir = str(data_root / "sf0.01")
    with losing_shuffle_output(spark):
        result = job(spark, data_dir)
    assert (
        assert_matches_sql(
            result, connect(data_dir), queries.get_reference_sql(job.__name__)
        )
        > 0
    )


def test_held_out_language_accuracy(spark, sample):
    result = queries.document_languages(spark, sample)
    ground_truth = queries.read_table(spark, sample, "documents")
    assert held_out_accuracy(result, ground_truth, "lang_pred", "lang") > 0.98


@pytest.mark.parametrize(
    ("job", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_label_accuracy(spark, sample, job, label):
    ground_truth = queries.read_table(spark, sample, "labels")
    assert (
        held_out_accuracy(job(spark, sample), ground_truth, "predicted", label) > 0.93
    )


def test_held_out_labels_are_excluded_from_training(spark, sample):
    fold = queries.QUALITY_FOLD
    ids = {row.doc_id for row in queries.read_table(spark, sample, "labels").collect()}
    training_ids = {
        row.doc_id for row in fold.training_labels(spark, sample, "quality").collect()
    }
    assert training_ids == {n for n in ids if zlib.crc32(str(n).encode()) % 4 != 2}


def test_recall_on_sample_embeddings(spark, sample):
    vectors = queries.read_table(spark, sample, "embeddings")
    exact = exact_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
    assert measure_recall(queries.embedding_neighbours(spark, sample), exact) >= 0.9


def test_context_improves_held_out_likelihood_after_shuffle_output_loss(
    spark, data_root
):
    with losing_shuffle_output(spark):
        rows = queries.text_likelihoods(spark, str(data_root / "sf0.01")).collect()
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert all(row.held_out or row.n_known == row.n_tokens for row in rows)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_infill_digests(spark, folder_with):
    *split_points, output = reference_infill(1, "é😀 text")
    expected = (1, *split_points, sha256(output), sha256("é😀 text"))
    assert queries.infilled_texts(spark, folder_with("é😀 text")).collect() == [
        expected
    ]


def test_secret_digest(spark, folder_with):
    # The token is synthetic test data.
    data_dir = folder_with(f"é token={sha256('made up')[:32]}")
    base_spans = "assign:2:40,hex:8:40"
    expected = (1, 1, 0, 1, sha256(base_spans), f"{base_spans},random:8:40")
    assert queries.secret_spans(spark, data_dir).collect() == [expected]


def test_personal_data_digest(spark, folder_with):
    # The IP address, email address and IBAN are synthetic test data.
    data_dir = folder_with("10.0.0.1, a@b.c, GB82WEST12345698765432")
    base_spans = "email:10:15,ip:0:8"
    expected = (1, 1, 1, 0, 0, sha256(base_spans), f"{base_spans},iban:17:39", 0.9)
    assert queries.personal_data_spans(spark, data_dir).collect() == [expected]


def test_item_digest_sorts_ids_lexicographically(spark, folder_with):
    data_dir = folder_with("One two, three")
    items = table(
        spark, [(9, "one"), (10, "TWO"), (11, "four")], "item_id bigint, text string"
    )
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    expected = (1, 3, 2, 2, sha256("10,9"), True)
    assert queries.benchmark_overlap(spark, data_dir).collect() == [expected]


def test_piece_checksum(spark, folder_with):
    checksum = zlib.crc32((2).to_bytes(4, "little"))
    assert queries.packed_pieces(spark, folder_with("")).collect() == [
        (1, 0, 1, checksum, 1, 0, 0)
    ]
