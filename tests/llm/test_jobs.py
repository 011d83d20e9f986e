"""Complete jobs and the pipeline on the shared tables."""

import pytest
from conftest import data_dir

import corpus_pipeline
from keyfold.llm import jobs

JOBS = {
    jobs.secret_findings: None, jobs.license_labels: "documents", jobs.near_copy_groups: "documents", jobs.toxicity: "documents",
    jobs.url_verdicts: "pages", jobs.benchmark_hits: "documents", jobs.piece_ids: "documents", jobs.pseudonymized: "documents",
    jobs.quality_verdicts: "documents", jobs.repeated_bytes: "documents",
    jobs.token_alignment: "documents", jobs.archived_pages: "pages",
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_row_per_input_row(spark, job):
    rows = job(spark, data_dir("odd"))
    rows = rows.collect()
    if table := JOBS[job]:
        assert len(rows) == spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").count()


def test_pipeline(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    last = corpus_pipeline.run(spark, data_dir("odd"))
    assert last.columns == [*docs.columns, "pieces", "segmentations"]
    assert 0 < last.count() < docs.count()
    assert last.filter("text rlike 'token = \"[0-9a-f]{40}'").count() == 0


def test_short_benchmark_items(spark, scratch):
    long = "one two three four five six seven eight nine ten eleven"
    items = [(1, "Paris"), (2, "the answer is yes"), (3, long)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["We went to Paris in May", "I think the answer is yes, but who knows it", "The answer is: yes!", f"so {long} {'more ' * 30}", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in jobs.drop_benchmarks(spark, docs, scratch).collect()) == [0, 1, 4]
