"""Test that each pipeline stage correctly transforms the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from martwright.llm import queries
from martwright.llm.tasks import store
from tests.llm import corpora
from tests.llm.test_secret_scan import find_expected_spans
from tests.llm.test_token_groups import brute_force_cluster


def collect_stage_rows(spark, data_dir):
    """Return the input rows, followed by the output rows of each stage."""
    docs_df = queries.read_table(spark, data_dir)
    results = [docs_df.collect()]
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, data_dir), name)
        results.append(docs_df.collect())
    return results


def test_all_stages_handle_sample_and_edge_case_rows(spark, sample_dir, tmp_path):
    columns = "doc_id", "text", "lang", "source", "n_chars"
    rows = corpora.read_table_rows(sample_dir, "documents", *columns)
    edge_case_rows = [
        (doc_id and doc_id + 5_000, text, None, None, None)
        for doc_id, text in corpora.generate_edge_case_corpus()
    ]
    docs_df = corpora.create_documents_df(
        spark, rows + edge_case_rows, ", lang string, source string, n_chars long"
    )
    labels_df = queries.read_table(spark, sample_dir, "labels")
    data_dir = corpora.write_data_dir(tmp_path, documents=docs_df, labels=labels_df)
    _, filtered, deduplicated, redacted, mixed, packed = collect_stage_rows(
        spark, data_dir
    )

    quality_by_id = dict(labels_df.select("doc_id", "quality").collect())
    retained_counts = Counter(quality_by_id.get(row.doc_id) for row in filtered)
    label_counts = Counter(quality_by_id.values())
    assert (
        retained_counts[1] >= 0.97 * label_counts[1]
        and retained_counts[0] <= 0.25 * label_counts[0]
    )

    clusters = brute_force_cluster([(row.doc_id, row.text) for row in filtered])
    assert {row.doc_id for row in deduplicated} == {
        component_id for *_, component_id in clusters
    }
    assert len(deduplicated) < len(filtered)

    assert len(redacted) == len(deduplicated) and any(
        find_expected_spans(row.text) for row in deduplicated
    )
    assert not any(find_expected_spans(row.text) for row in redacted)
    clean_texts = {
        row.text for row in deduplicated if not find_expected_spans(row.text)
    }
    assert clean_texts <= {row.text for row in redacted}
    assert all(row.n_chars == len(row.text) for row in redacted if row.text is not None)

    copy_counts = Counter(row.doc_id for row in mixed)
    assert {
        copy_counts[row.doc_id] for row in redacted if row.doc_id in quality_by_id
    } == {0, 1, 2, 3}
    assert Counter(piece.doc_id for piece in packed if piece.piece == 0) == copy_counts


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    table_names = "documents", "labels"
    empty_tables = {
        name: queries.read_table(spark, sample_dir, name).limit(0)
        for name in table_names
    }
    assert (
        corpus_pipeline.run(
            spark, corpora.write_data_dir(tmp_path, **empty_tables)
        ).collect()
        == []
    )
