"""Catalog jobs against DuckDB statements of the same results."""

import re

import pytest
from vistaflow.plans import catalog as jobs

from .oracle import assert_same

CASES = [
    (jobs.scan_image_files, jobs.SCAN_IMAGE_FILES_SQL),
    (jobs.discover_images_recursive, jobs.DISCOVER_IMAGES_RECURSIVE_SQL),
    (jobs.path_and_label_forms, jobs.PATH_AND_LABEL_FORMS_SQL),
    (jobs.decode_feature_labels, jobs.DECODE_FEATURE_LABELS_SQL),
    (jobs.images_per_class, jobs.IMAGES_PER_CLASS_SQL),
    (jobs.image_split_class_counts, jobs.IMAGE_SPLIT_CLASS_COUNTS_SQL),
    (jobs.check_corpus_nonempty, jobs.CHECK_CORPUS_NONEMPTY_SQL),
    (jobs.top_classes, jobs.TOP_CLASSES_SQL),
    (jobs.first_n_image_sample, jobs.FIRST_N_IMAGE_SAMPLE_SQL),
    (jobs.sample_images_per_class, jobs.SAMPLE_IMAGES_PER_CLASS_SQL),
    (jobs.build_image_index, jobs.BUILD_IMAGE_INDEX_SQL),
    (jobs.dataset_report, jobs.DATASET_REPORT_SQL),
    (jobs.duplicate_image_content, jobs.DUPLICATE_IMAGE_CONTENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    for job, sql in CASES:
        assert_same(job(spark, odd), odd, sql)


def test_preview_rows_are_index_rows(spark, sf001, capsys):
    preview = jobs.preview_index(spark, sf001).collect()
    index = {tuple(r) for r in jobs.build_image_index(spark, sf001).collect()}
    assert len(preview) == min(10, len(index))
    assert {tuple(r) for r in preview} <= index
    out = capsys.readouterr().out
    assert "%20" in out and "..." not in out


def test_labels_keep_awkward_folders(spark, sf001):
    labels = {r.label for r in jobs.images_per_class(spark, sf001).collect()}
    assert "red one" in labels and "a+b" in labels and "5%" in labels and "b[1]" in labels
    uri = {r.label_uri for r in jobs.path_and_label_forms(spark, sf001).collect()}
    assert "red%20one" in uri and "a+b" in uri and "5%25" in uri and "b%5B1%5D" in uri


def test_index_scan_prunes_content(spark, sf001):
    df = jobs.image_index(jobs._listing(spark, sf001), f"{jobs.R}/Training/*")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "StringStartsWith" in plan
